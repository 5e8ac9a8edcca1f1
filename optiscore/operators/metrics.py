"""Per-option metrics: totals, in-window measures, rates of sale, promotion and
store-mix corrections, sell-through, markdown and exclusion codes.

Inputs are the weekly rollup and option-level tables, so every shuffle here is
at option-week grain or coarser.  Department scalars (promo factor, grade
ratios) are one-row-per-department tables joined back on ``dept_code``; they
are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ScoringParams
from ..functions.columns import OPTION_KEYS, exact_avg, multi_flag, option_key, ratio, ratio_zero_if_both_zero
from .joins import key_join


def left_join(left: DataFrame, right: DataFrame, keys=OPTION_KEYS, how="left") -> DataFrame:
    """Join on option keys (null colour matching null) keeping left's key columns."""
    return key_join(left, right, list(keys), how)


def option_totals(r: DataFrame, master: DataFrame, week_max: int) -> DataFrame:
    """Totals over all fact rows, plus closing stock and Promo span, per option
    with a master row."""
    promo_week = F.when(F.col("period_type") == "Promo", F.col("pcal_week_key"))
    totals = (r.groupBy(*OPTION_KEYS)
              .agg(F.sum("units").cast("bigint").alias("sales_units"),
                   F.sum("value").cast("decimal(28,2)").alias("sales_value"),
                   F.sum("in_stock").cast("bigint").alias("in_stock_weeks"),
                   F.sum(F.when(F.col("pcal_week_key") == F.lit(week_max), F.col("stock"))
                         .otherwise(F.lit(0))).cast("bigint").alias("closing_stock_units"),
                   F.coalesce(F.min(promo_week), F.lit(0)).alias("promo_start"),
                   F.coalesce(F.max(promo_week), F.lit(0)).alias("promo_end")))
    return key_join(totals, master.select(*OPTION_KEYS), OPTION_KEYS, "left_semi")


PERIOD_MEASURES = [
    "store_weeks", "units_in_period", "value_in_period",
    "promo_store_weeks", "promo_units_in_period", "promo_value_in_period",
    "regular_store_weeks", "regular_units_in_period", "regular_value_in_period",
    "eligible_store_weeks", "eligible_units_in_period", "eligible_value_in_period"]


def period_measures(totals: DataFrame, gated: DataFrame, windows: DataFrame) -> DataFrame:
    """Sums of gated weekly sales inside the selling window, total / Promo / Regular,
    plus the eligible-store sums for grade-level ROS.  0 when nothing falls in."""
    w = windows.select(*OPTION_KEYS, "week_start", "week_end")
    g = left_join(gated, w, how="inner")
    g = g.where(F.col("pcal_week_key").between(F.col("week_start"), F.col("week_end")))
    promo, regular = F.col("period_type") == "Promo", F.col("period_type") == "Regular"

    def s(c, cond=None):
        return F.sum(c if cond is None else F.when(cond, F.col(c)).otherwise(F.lit(0)))

    sums = (g.groupBy(*OPTION_KEYS)
            .agg(s("store_weeks").alias("store_weeks"),
                 s("units").alias("units_in_period"),
                 s("value").alias("value_in_period"),
                 s("store_weeks", promo).alias("promo_store_weeks"),
                 s("units", promo).alias("promo_units_in_period"),
                 s("value", promo).alias("promo_value_in_period"),
                 s("store_weeks", regular).alias("regular_store_weeks"),
                 s("units", regular).alias("regular_units_in_period"),
                 s("value", regular).alias("regular_value_in_period"),
                 s("eligible_store_weeks").alias("eligible_store_weeks"),
                 s("eligible_units").alias("eligible_units_in_period"),
                 s("eligible_value").alias("eligible_value_in_period")))
    out = left_join(totals.select(*OPTION_KEYS), sums)
    for c in PERIOD_MEASURES:
        t = "decimal(28,2)" if "value" in c else "bigint"
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast(t))
    return out


def grade_ratios(r: DataFrame, grades: DataFrame, totals: DataFrame,
                 p: ScoringParams) -> DataFrame:
    """Per department and store grade g: mean over benchmark options of units
    (and value) per fact row in stores of grade >= g, relative to all stores.

    Benchmark options have option grade 1 and at least benchmark_units units.
    Returns one row per department and g with unit_ratio and value_ratio.
    """
    per_grade = (r.groupBy(*OPTION_KEYS, "store_grade")
                 .agg(F.sum("rows").alias("rows"), F.sum("units").alias("units"),
                      F.sum("value").alias("value")))
    aggs = []
    for g in (1, 2, 3):
        ge = F.col("store_grade") >= g
        aggs += [F.sum(F.when(ge, F.col("rows"))).alias(f"rows_{g}"),
                 F.sum(F.when(ge, F.col("units"))).alias(f"units_{g}"),
                 F.sum(F.when(ge, F.col("value"))).alias(f"value_{g}")]
    per_option = per_grade.groupBy(*OPTION_KEYS).agg(*aggs)
    bench = (totals.where(F.col("sales_units") >= p.benchmark_units).select(*OPTION_KEYS))
    bench = left_join(bench, grades.where(F.col("option_grade") == 1).select(*OPTION_KEYS),
                      how="inner")
    bench = left_join(bench, per_option, how="inner")
    means = bench.groupBy("dept_code").agg(*[
        exact_avg(ratio(f"{m}_{g}", f"rows_{g}")).alias(f"{m}_mean_{g}")
        for m in ("units", "value") for g in (1, 2, 3)])
    depts = totals.select("dept_code").distinct()
    per_grade_rows = depts.select(
        "dept_code", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("grade"))
    j = per_grade_rows.join(means, "dept_code", "left")

    def rel(m):
        base = F.col(f"{m}_mean_1")
        pick = (F.when(F.col("grade") == 2, F.col(f"{m}_mean_2"))
                .when(F.col("grade") == 3, F.col(f"{m}_mean_3")).otherwise(base))
        ok = base.isNotNull() & (base != 0)
        return F.when(ok & (F.col("grade") == 1), F.lit(1.0)).when(ok, ratio(pick, base))

    return j.select("dept_code", "grade", rel("units").alias("unit_ratio"),
                    rel("value").alias("value_ratio"))


def promo_factor(measures: DataFrame, grades: DataFrame) -> DataFrame:
    """Per department: pooled Promo ROS / pooled Regular ROS of grade-1 options.

    A zero store-week total is replaced by 1.
    """
    g1 = left_join(measures, grades.where(F.col("option_grade") == 1).select(*OPTION_KEYS),
                   how="inner")
    sums = g1.groupBy("dept_code").agg(
        F.sum("promo_units_in_period").alias("pu"), F.sum("promo_store_weeks").alias("ps"),
        F.sum("regular_units_in_period").alias("ru"), F.sum("regular_store_weeks").alias("rs"))
    one_if_zero = lambda c: F.when(F.col(c) == 0, F.lit(1)).otherwise(F.col(c))
    promo_ros = ratio("pu", one_if_zero("ps"))
    regular_ros = ratio("ru", one_if_zero("rs"))
    return sums.select("dept_code", ratio(promo_ros, regular_ros).alias("promo_factor"))


def exclusion_code(p: ScoringParams):
    """Why an option does not set cut-offs: no window (2), TV promotion (3), too few effective weeks (4); else 0."""
    length = F.col("week_end") - F.col("week_start") + 1
    return (F.when((F.col("week_start") == 0) & (F.col("week_end") == 0), F.lit(2))
            .when(F.col("tv_promo") == 1, F.lit(3))
            .when(F.coalesce(F.col("effective_weeks"), F.lit(0)) <= p.effective_share * length, F.lit(4))
            .otherwise(F.lit(0)))


def included_options(totals: DataFrame, windows: DataFrame, week_stats: DataFrame, tv: DataFrame,
                     p: ScoringParams) -> DataFrame:
    """Keys of the options that set cut-offs."""
    m = left_join(totals.select(*OPTION_KEYS), windows.select(*OPTION_KEYS, "week_start", "week_end"))
    m = left_join(m, week_stats.select(*OPTION_KEYS, "effective_weeks"))
    m = left_join(m, tv.select(*OPTION_KEYS).distinct().withColumn("tv_promo", F.lit(1)))
    return m.where(exclusion_code(p) == 0).select(*OPTION_KEYS)


def option_metrics(totals: DataFrame, measures: DataFrame, windows: DataFrame,
                   week_stats: DataFrame, master: DataFrame, grades: DataFrame,
                   ratios: DataFrame, factor: DataFrame, markdown: DataFrame,
                   tv: DataFrame, p: ScoringParams) -> DataFrame:
    """All option-level figures of a scoring run in one row per option.

    Carries the master attributes the scoring stage needs, so rescoring can
    start from this table alone.
    """
    m = left_join(totals, measures)
    m = left_join(m, windows.select(*OPTION_KEYS, "week_start", "week_end"))
    m = left_join(m, week_stats)
    attrs = master.select(*OPTION_KEYS, "sku_name", "class_name", "subclass_code",
                          "merch_group", "merch_season_type", "merch_to_season", "merch_type",
                          "initial_retail_price", "sales_margin", "vat")
    m = left_join(m, attrs)
    m = left_join(m, grades)
    m = m.join(factor, "dept_code", "left")
    m = m.join(ratios.where(F.col("grade").isin(2, 3))
               .select("dept_code", F.col("grade").alias("option_grade"),
                       "unit_ratio", "value_ratio"),
               ["dept_code", "option_grade"], "left")
    md = markdown.select(*OPTION_KEYS, F.col("markdown_value").alias("_md_value"))
    m = left_join(m, md)
    tvk = tv.select(*OPTION_KEYS).distinct().withColumn("_tv", F.lit(1))
    m = left_join(m, tvk)

    grade = F.col("option_grade")
    raw_ros = ratio_zero_if_both_zero("units_in_period", "store_weeks")
    raw_ros_value = ratio_zero_if_both_zero("value_in_period", "store_weeks")
    e_ros = ratio_zero_if_both_zero("eligible_units_in_period", "eligible_store_weeks")
    e_ros_value = ratio_zero_if_both_zero("eligible_value_in_period", "eligible_store_weeks")
    e_ok = e_ros.isNotNull() & (e_ros > 0)
    grade_ros = (F.when(grade == 1, raw_ros)
                 .when(grade.isin(2, 3) & e_ok, e_ros))
    grade_ros_value = (F.when(grade == 1, raw_ros_value)
                       .when(grade.isin(2, 3) & e_ok, e_ros_value))

    f = F.col("promo_factor")
    f_ok = f.isNotNull() & (f != 0)
    adj = lambda promo, regular: F.when(
        f_ok, ratio(F.col(promo).cast("double") / f + F.col(regular).cast("double"),
                    "store_weeks"))
    no_promo = F.col("promo_units_in_period") == 0
    pa_ros = F.when(no_promo, F.col("grade_ros")).otherwise(
        adj("promo_units_in_period", "regular_units_in_period"))
    pa_ros_value = F.when(no_promo, F.col("grade_ros_value")).otherwise(
        adj("promo_value_in_period", "regular_value_in_period"))

    final = lambda base, rc: F.when(grade.isin(2, 3), ratio(base, rc)).otherwise(F.col(base))

    md = F.coalesce((-F.col("_md_value")).cast("decimal(28,2)").cast("bigint"), F.lit(0).cast("bigint"))
    md_ratio = (F.when(F.col("md") <= 0, F.lit(0.0))
                .when(F.col("sales_value") <= 0, F.lit(1.0))
                .otherwise(ratio("md", "sales_value")))

    m = (m.withColumn("option", option_key())
         .withColumn("multi", multi_flag())
         .withColumn("effective_weeks", F.coalesce(F.col("effective_weeks"), F.lit(0)))
         .withColumn("pct_total_sales_value",
                     ratio_zero_if_both_zero("value_in_period", "sales_value"))
         .withColumn("pct_total_sales_units",
                     ratio_zero_if_both_zero("units_in_period", "sales_units"))
         .withColumn("raw_ros", raw_ros).withColumn("raw_ros_value", raw_ros_value)
         .withColumn("grade_ros", grade_ros).withColumn("grade_ros_value", grade_ros_value)
         .withColumn("promo_ros", ratio("promo_units_in_period", "promo_store_weeks"))
         .withColumn("nonpromo_ros", ratio("regular_units_in_period", "regular_store_weeks"))
         .withColumn("promo_adjusted_ros", pa_ros)
         .withColumn("promo_adjusted_ros_value", pa_ros_value)
         .withColumn("ros_final", final("promo_adjusted_ros", "unit_ratio"))
         .withColumn("ros_value_final", final("promo_adjusted_ros_value", "value_ratio"))
         .withColumn("sell_through_in_period",
                     ratio("units_in_period",
                           F.col("units_in_period") + F.col("closing_stock_units")))
         .withColumn("sell_through_total",
                     ratio("sales_units", F.col("sales_units") + F.col("closing_stock_units")))
         .withColumn("md", md)
         .withColumn("md_ratio", md_ratio)
         .withColumn("tv_promo", F.coalesce(F.col("_tv"), F.lit(0)))
         .withColumn("exclusion_code", exclusion_code(p))
         .withColumn("ros_margin_value",
                     ratio("ros_value_final", "vat") * F.col("sales_margin"))
         .drop("_md_value", "_tv"))
    return m


OPTION_METRICS_COLUMNS = [
    "dept_code", "option", "week_start", "week_end", "sales_units", "sales_value",
    "units_in_period", "value_in_period", "promo_units_in_period", "promo_value_in_period",
    "closing_stock_units", "raw_ros", "raw_ros_value", "grade_ros", "grade_ros_value",
    "promo_adjusted_ros", "promo_adjusted_ros_value", "ros_final", "ros_value_final",
    "avg_sell_through", "sell_through_in_period", "sell_through_total", "md", "md_ratio",
    "tv_promo", "effective_weeks", "exclusion_code", "multi"]

# Everything the scoring stage and the summary need, saved as the checkpoint.
CHECKPOINT_COLUMNS = OPTION_METRICS_COLUMNS + [
    "plu", "colour", "class_name", "subclass_code", "sku_name", "merch_group",
    "merch_season_type", "merch_to_season", "merch_type", "initial_retail_price",
    "option_grade", "sales_margin", "vat", "promo_start", "promo_end",
    "pct_total_sales_value", "pct_total_sales_units", "nonpromo_ros", "promo_ros",
    "ros_margin_value", "promo_store_weeks", "regular_units_in_period",
    "regular_value_in_period", "regular_store_weeks", "store_weeks", "in_stock_weeks"]
