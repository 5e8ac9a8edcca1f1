"""Streaming load of the till feed into weekly sales per SKU, store and week.

Lines may be re-sent as exact copies, out of order, and weeks after their sale.
Each micro-batch

1. lands its lines below ``<table>/lines``, by planning week and load: the id of the
   stream and the number of the batch;
2. sums the weeks it touched again from all their landed lines, counting each
   ``line_id`` once, and replaces those weeks in ``<table>/weekly``.

No line is dropped for its delay, and a batch repeated after a restart replaces
what it wrote before, so nothing is counted twice.  A stream with a new checkpoint
has a new id: it adds to the lines of earlier streams and never replaces them.  The
work of a batch follows the weeks that it touches, not the length of the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import REQUIRED_COLUMNS

WEEKLY_KEYS = ["sku", "store_number", "pcal_week_key"]
WEEKLY_COLUMNS = WEEKLY_KEYS + ["units", "retail_value", "net_value", "margin_value", "lines"]

WEEKLY_SCHEMA = (
    "sku bigint, store_number int, units bigint, retail_value decimal(28,2), net_value decimal(28,2), "
    "margin_value decimal(28,2), lines bigint, pcal_week_key int")

TILL_STREAM_SCHEMA = (
    "line_id bigint, sku bigint, store_number int, sale_date date, sale_ts timestamp, "
    "promo_code string, units int, retail_value decimal(18,2), net_value decimal(18,2), "
    "margin_value decimal(18,2), loaded_at timestamp")


def till_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Till lines as a stream of Parquet files dropped into ``folder``."""
    reader = spark.readStream.schema(TILL_STREAM_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_weekly_sums(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum till lines per SKU, store and planning week (nulls as 0)."""
    days = F.broadcast(calendar.select("cal_date", "pcal_week_key").distinct())
    return _sums(lines.join(days, lines.sale_date == days.cal_date))


def _sums(dated: DataFrame) -> DataFrame:
    def total(name: str):
        return F.sum(F.coalesce(name, F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)").alias(name)

    return (dated.groupBy(*WEEKLY_KEYS)
            .agg(F.sum(F.coalesce("units", F.lit(0))).cast("bigint").alias("units"),
                 total("retail_value"), total("net_value"), total("margin_value"),
                 F.count(F.lit(1)).alias("lines")))


def start_weekly_sales_stream(spark: SparkSession, lines: DataFrame, calendar: DataFrame,
                              table_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the streaming load; returns the StreamingQuery."""
    landed, weekly = os.path.join(table_path, "lines"), os.path.join(table_path, "weekly")
    days = calendar.select("cal_date", "pcal_week_key").distinct()
    # An empty table to read, should the feed hold no line.
    spark.createDataFrame([], WEEKLY_SCHEMA).write.mode("append").partitionBy("pcal_week_key").parquet(weekly)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        load = f"{session.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        dated = (batch.join(F.broadcast(days), batch.sale_date == days.cal_date).drop("cal_date")
                 .withColumn("load", F.lit(load)))
        # At most one row per calendar week.
        weeks = sorted(r[0] for r in dated.select("pcal_week_key").distinct().collect())
        if not weeks:
            return
        # Rebalanced, a week's lines fill few files, and a busy week is not one task's work.
        (dated.hint("rebalance", "pcal_week_key").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("pcal_week_key", "load").parquet(landed))
        touched = (session.read.schema(f"{TILL_STREAM_SCHEMA}, pcal_week_key int, load string")
                   .option("basePath", landed).parquet(*[os.path.join(landed, f"pcal_week_key={w}") for w in weeks]))
        (_sums(touched.dropDuplicates(["pcal_week_key", "line_id"])).hint("rebalance", "pcal_week_key")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pcal_week_key").parquet(weekly))

    writer = (lines.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_weekly_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded table: one row per SKU, store and week."""
    return spark.read.schema(WEEKLY_SCHEMA).parquet(os.path.join(table_path, "weekly")).select(*WEEKLY_COLUMNS)


def weekly_sales_batch(till: DataFrame, calendar: DataFrame) -> DataFrame:
    """The same aggregate over the whole feed read as a batch (for reconciliation)."""
    distinct = till.dropDuplicates(["line_id"])
    sums = batch_weekly_sums(distinct, calendar)
    return sums.select(*WEEKLY_KEYS, F.col("units").cast("bigint"),
                       F.col("retail_value").cast("decimal(28,2)"),
                       F.col("net_value").cast("decimal(28,2)"),
                       F.col("margin_value").cast("decimal(28,2)"),
                       F.col("lines").cast("bigint"))


def reconcile(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """Weekly lines and units on both sides, and whether they agree; 0 where a side lacks the week."""
    def side(sums: DataFrame, is_stream: int) -> DataFrame:
        return sums.select("pcal_week_key", "lines", "units", F.lit(is_stream).alias("stream"))

    def total(name: str, is_stream: int):
        return F.sum(F.when(F.col("stream") == is_stream, F.col(name)).otherwise(F.lit(0))).cast("bigint")

    return (side(streamed, 1).unionByName(side(batch, 0)).groupBy("pcal_week_key")
            .agg(total("lines", 1).alias("stream_lines"), total("lines", 0).alias("batch_lines"),
                 total("units", 1).alias("stream_units"), total("units", 0).alias("batch_units"))
            .withColumn("matches", F.expr("stream_lines = batch_lines and stream_units = batch_units")))


__all__ = ["reconcile", "till_stream", "start_weekly_sales_stream", "read_weekly_sales",
           "weekly_sales_batch", "REQUIRED_COLUMNS"]
