"""Settlement of the till feed: how much of each week's sales arrived late.

Till lines reach the warehouse days or weeks after the sale (``loaded_at``),
so a week's figures keep moving after the week has closed.  Planners read a
scoring run with more confidence when they know how much of each week was
still arriving; this report measures it per planning week of sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ScoringParams
from ..sources.tables import Warehouse
from .extracts import _date_filter, period_days, wh_dates


def late_sales_by_week(wh: Warehouse, p: ScoringParams) -> DataFrame:
    """Per week of sale: distinct till lines, units and net value, and the part
    of each loaded after the week closed (after the end of its last day).

    A line delivered twice counts once, as loaded when its first copy was.  Lines are hashed once on
    (week, line_id) for the dedup; the weekly sums are then combined map-side.
    """
    first, last, _, _ = wh_dates(wh, p)
    days = period_days(wh.calendar, p)
    week_end = days.groupBy("pcal_week_key").agg(F.max("cal_date").alias("week_end"))
    # One row per calendar day of the period: a fixed, small dimension.
    day_map = F.broadcast(days.select("cal_date", "pcal_week_key").distinct()
                          .join(week_end, "pcal_week_key"))
    lines = (wh.till.where(_date_filter("sale_date", first, last))
             .select("line_id", "sale_date", "units", "net_value", "loaded_at"))
    lines = lines.join(day_map, lines.sale_date == day_map.cal_date)
    late = (F.col("loaded_at") >= F.date_add("week_end", 1).cast("timestamp")).cast("int")
    distinct = (lines.groupBy("pcal_week_key", "line_id")
                .agg(F.max("units").alias("units"), F.max("net_value").alias("net_value"),
                     F.min(late).alias("late")))
    is_late = F.col("late") == 1
    return (distinct.groupBy("pcal_week_key")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(is_late, F.lit(1))).alias("late_lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum(F.when(is_late, F.col("units")).otherwise(F.lit(0))).cast("bigint")
                 .alias("late_units"),
                 F.sum("net_value").cast("decimal(28,2)").alias("net_value"),
                 F.sum(F.when(is_late, F.col("net_value")).otherwise(F.lit(0)))
                 .cast("decimal(28,2)").alias("late_net_value"))
            .withColumn("late_line_share",
                        (F.col("late_lines") / F.col("lines")).cast("double")))
