"""Sinks: tables by department in versions, and plain report tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import versions


def write_by_department(df: DataFrame, path: str, sort_by: list[str] | None = None,
                        fmt: str = "parquet", departments: tuple[str, ...] | None = None) -> str:
    """Write df partitioned by dept_code, replacing the departments in scope.

    Without ``departments`` the whole table is replaced.  With them, others keep
    their rows, and a department in scope that has no rows left is emptied.  Readers
    see the new rows once all are written; a run that fails changes nothing.

    A department can hold a large share of all rows, so it is never funnelled
    into one task: the partitioning of ``df`` is kept, and each task writes its own
    file per department it holds.
    """
    spark = df.sparkSession
    before, folder = versions.current(spark, path), versions.new_folder()
    writer = (df.sortWithinPartitions("dept_code", *(sort_by or []))
              .write.partitionBy("dept_code").format(fmt))
    if fmt == "csv":
        # Compressed text for spreadsheet users; one gzip file per task and
        # department, so reading stays parallel across files.  Spaces are
        # data (colour " Grey" is its own option), so the writer keeps them.
        writer = (writer.option("header", True).option("compression", "gzip")
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
    writer.save(os.path.join(path, folder))
    kept = {}
    if departments:
        kept = dict(before.folders or {}) | {f"dept_code={d}": None for d in departments}
    written = {name: folder for name in versions.partitions(spark, os.path.join(path, folder))}
    versions.switch(spark, path, before, kept | written, df.schema)
    return path


def read_by_department(spark: SparkSession, path: str, columns: list[str],
                       fmt: str = "parquet", departments: list[str] | None = None) -> DataFrame:
    """Read a department-partitioned table back in its declared column order.

    With ``departments`` only those partitions are read, and a department that
    was never written stops the read rather than silently scoring nothing.
    """
    table = versions.current(spark, path)
    if table.folders is None:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    names = [f"dept_code={d}" for d in departments] if departments else sorted(table.folders)
    missing = [name for name in names if name not in table.folders]
    if missing:
        raise FileNotFoundError(f"{path} was never written for {', '.join(missing)}")
    parts = [os.path.join(path, table.folders[name], name) for name in names if table.folders[name]]
    if not parts:
        return spark.createDataFrame([], table.schema).select(*columns)
    reader = spark.read.schema(table.schema).option("basePath", path).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(parts).select(*columns)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a whole report table.  An empty input still writes its schema."""
    df.write.mode("overwrite").format(fmt).save(path)
    return path


# Values come back as they were: quotes doubled, blanks and line breaks kept.
CSV_REPORT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Missing values are written as nothing, empty text as two quotes; a marker that
# no text holds keeps them apart when read.
CSV_REPORT_READ = CSV_REPORT | {"multiLine": True, "nullValue": "\0"}


def write_csv_report(df: DataFrame, path: str) -> str:
    """A CSV copy of a report, each file with a header, for planners' spreadsheets."""
    df.write.mode("overwrite").options(**CSV_REPORT).csv(path)
    return path


def publish_by_department(report: DataFrame, departments: DataFrame, path: str) -> DataFrame:
    """Replace the CSV reports of ``departments`` and count the records they now hold.

    Each department has a folder ``department=<code>`` of files with all columns
    of ``report``, dept_code included.  One without rows gets a file with the
    header alone.  Folders of other departments stay.  Returns dept_code and
    data_rows for each of ``departments``, read back from the files.
    """
    def write(df, **options):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("department")
         .options(**(CSV_REPORT | options)).csv(path))

    write(report.join(departments, "dept_code", "left_semi").select(*report.columns)
          .withColumn("department", F.col("dept_code")))
    header = [F.lit(c).alias(c) for c in report.columns]
    write(departments.join(report, "dept_code", "left_anti")
          .select(F.col("dept_code").alias("department"), *header), header=False)
    fields = ", ".join(f"`{c}` string" for c in [*report.columns, "department"])
    stored = departments.sparkSession.read.schema(fields).options(**CSV_REPORT_READ).csv(path)
    counts = stored.groupBy(F.col("department").alias("dept_code")).agg(F.count(F.lit(1)).alias("data_rows"))
    return departments.join(counts, "dept_code", "left").fillna(0, ["data_rows"])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Every department's CSV report below ``path`` as text, with whatever columns it has now.

    All departments need the same header; a file with another one stops the read.
    """
    return (spark.read.options(**(CSV_REPORT_READ | {"enforceSchema": False, "recursiveFileLookup": True}))
            .csv(path))
