"""The weekly rollup and each option's selling window.

Every per-option figure reads the enriched fact through one aggregate:
``weekly_rollup`` groups it by option, week, period type and store grade, so it
holds at most 12 rows per option-week whatever the number of stores.  Launch
weeks, windows, effective weeks, gated sales and sell-through are all computed
from that rollup; the store-level fact is shuffled once.

Eligibility -- a row's store grade at least the option's grade -- is a
property of (option, store grade), so it survives the rollup exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ScoringParams
from ..functions.columns import OPTION_KEYS, exact_avg, ratio, zero_if_null
from .joins import key_join


def weekly_rollup(fact: DataFrame) -> DataFrame:
    """Row count and measure sums per option, week, period type and store grade."""
    return (fact.groupBy("option_id", *OPTION_KEYS, "pcal_week_key", "period_type", "store_grade")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(zero_if_null("sales_units")).cast("bigint").alias("units"),
                 F.sum(zero_if_null("sales_value", "decimal(28,2)")).alias("value"),
                 F.sum(zero_if_null("stock_units")).cast("bigint").alias("stock"),
                 F.sum("in_stock").cast("bigint").alias("in_stock"),
                 F.sum("any_stock").cast("bigint").alias("any_stock")).drop("option_id"))


def with_constants(rollup: DataFrame, consts: DataFrame) -> DataFrame:
    """Attach per-option constants and the eligibility flag to the rollup."""
    c = consts.select(*OPTION_KEYS, "option_grade", "launch_min", "week_min_stores")
    j = key_join(rollup, c, OPTION_KEYS)
    eligible = F.coalesce(F.col("store_grade") >= F.col("option_grade"), F.lit(False))
    return j.withColumn("eligible", eligible)


def _sum_if(cond, column):
    return F.sum(F.when(cond, F.col(column)).otherwise(F.lit(0)))


def option_weeks(r: DataFrame) -> DataFrame:
    """Per option and week: the coverage sums the window rules test.

    launch_in_stock / window_any_stock: eligible rows outside Markdown.
    st_*: eligible rows of every period type (the sell-through window).
    """
    elig, not_md = F.col("eligible"), F.col("period_type") != "Markdown"
    return (r.groupBy(*OPTION_KEYS, "pcal_week_key", "option_grade", "launch_min",
                      "week_min_stores")
            .agg(_sum_if(elig & not_md, "in_stock").alias("launch_in_stock"),
                 _sum_if(elig & not_md, "any_stock").alias("window_any_stock"),
                 _sum_if(elig, "in_stock").alias("st_in_stock"),
                 _sum_if(elig, "units").alias("st_units"),
                 _sum_if(elig, "stock").alias("st_stock")))


def launch_weeks(weeks: DataFrame) -> DataFrame:
    """First week whose eligible in-stock count reaches launch_min (null if none),
    outside Markdown (launch_week) and with Markdown rows (st_launch_week)."""
    lm = F.col("launch_min")
    first = lambda cond: F.min(F.when(lm.isNotNull() & cond, F.col("pcal_week_key")))
    return (weeks.groupBy(*OPTION_KEYS)
            .agg(first(F.col("launch_in_stock") >= lm).alias("launch_week"),
                 first(F.col("st_in_stock") >= lm).alias("st_launch_week")))


def window_from_launch(launch, merch_group, season_type, week_min: int, week_max: int,
                       p: ScoringParams):
    """(week_start, week_end) columns from a launch week and merch attributes.

    Start the week after launch (keys 0 and 1 stay); group Y with season type A
    starts at the period's first week; a missing start or one after the period
    gives (0, 0); Y ends with the period, E / W / others after e / w / s weeks.
    """
    launch = F.col(launch) if isinstance(launch, str) else launch
    mg, st = F.col(merch_group), F.col(season_type)
    after = F.when(launch.isin(0, 1), launch).otherwise(launch + 1)
    y_a = F.coalesce((mg == "Y") & (st == "A"), F.lit(False))
    start = F.when(y_a, F.lit(week_min)).otherwise(after)
    valid = start.isNotNull() & (start <= F.lit(week_max))
    end = (F.when(mg == "Y", F.lit(week_max))
           .when(mg == "E", start + p.e_weeks - 1)
           .when(mg == "W", start + p.w_weeks - 1)
           .otherwise(start + p.s_weeks - 1))
    end = F.least(end, F.lit(week_max))
    return (F.when(valid, start).otherwise(F.lit(0)).cast("int"),
            F.when(valid, end).otherwise(F.lit(0)).cast("int"))


def selling_windows(launch: DataFrame, master: DataFrame, week_min: int, week_max: int,
                    p: ScoringParams) -> DataFrame:
    """Selling window and sell-through window per option present in the fact."""
    m = master.select(*OPTION_KEYS, "merch_group", "merch_season_type")
    j = key_join(launch, m, OPTION_KEYS)
    ws, we = window_from_launch("launch_week", "merch_group", "merch_season_type",
                                week_min, week_max, p)
    ss, se = window_from_launch("st_launch_week", "merch_group", "merch_season_type",
                                week_min, week_max, p)
    return j.select(*OPTION_KEYS, "launch_week", ws.alias("week_start"), we.alias("week_end"),
                    ss.alias("st_week_start"), se.alias("st_week_end"))


def _in_window(start="week_start", end="week_end"):
    return F.col("pcal_week_key").between(F.col(start), F.col(end))


def window_week_stats(weeks: DataFrame, windows: DataFrame) -> DataFrame:
    """Effective weeks and average sell-through per option."""
    w = windows.select(*OPTION_KEYS, "week_start", "week_end", "st_week_start", "st_week_end")
    j = key_join(weeks, w, OPTION_KEYS, "inner")
    wms = F.col("week_min_stores")
    effective = _in_window() & wms.isNotNull() & (F.col("window_any_stock") >= wms)
    st_ratio = ratio("st_units", F.col("st_stock") + F.col("st_units"))
    st_counts = (_in_window("st_week_start", "st_week_end") & wms.isNotNull()
                 & (F.col("st_in_stock") >= wms) & (st_ratio > 0))
    return (j.groupBy(*OPTION_KEYS)
            .agg(F.count(F.when(effective, F.lit(1))).cast("int").alias("effective_weeks"),
                 exact_avg(F.when(st_counts, st_ratio)).alias("_avg_st"),
                 F.max("option_grade").alias("_grade"))
            .withColumn("avg_sell_through",
                        F.when(F.col("_grade") >= 1, F.col("_avg_st")))
            .drop("_avg_st", "_grade"))


def gated_weekly_sales(r: DataFrame) -> DataFrame:
    """Promo and Regular sales per option-week, zeroed unless enough eligible
    stores were in stock for that period type.

    Sums over all stores (units, value, store_weeks) and over eligible stores
    only (eligible_*) are both kept; the latter feed the grade-level ROS.
    """
    elig = F.col("eligible")
    g = (r.where(F.col("period_type") != "Markdown")
         .groupBy(*OPTION_KEYS, "pcal_week_key", "period_type", "week_min_stores")
         .agg(_sum_if(elig, "rows").alias("_eligible_rows"),
              _sum_if(elig, "in_stock").alias("_eligible_in_stock"),
              F.sum("units").alias("units"), F.sum("value").alias("value"),
              F.sum("any_stock").alias("store_weeks"),
              _sum_if(elig, "units").alias("eligible_units"),
              _sum_if(elig, "value").alias("eligible_value"),
              _sum_if(elig, "any_stock").alias("eligible_store_weeks"))
         .where(F.col("_eligible_rows") > 0))
    wms = F.col("week_min_stores")
    eff = F.when(wms.isNotNull() & (F.col("_eligible_in_stock") >= wms), 1).otherwise(0)
    g = g.withColumn("effective", eff)
    for c in ["units", "value", "store_weeks", "eligible_units", "eligible_value",
              "eligible_store_weeks"]:
        zero = F.lit(0).cast(g.schema[c].dataType)
        g = g.withColumn(c, F.when(F.col("effective") == 1, F.col(c)).otherwise(zero))
    return g.drop("_eligible_rows", "_eligible_in_stock", "week_min_stores")
