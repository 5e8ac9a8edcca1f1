"""Tiering, cut-offs, scores and HIT / MID / KIT labels.

The scoring stage reads only option-level metrics and the per-class plan
figures, so it runs the same way in a full run and in a planner rescoring.
Cut-offs are exact order statistics of each group's ranked options; one
shared function computes them for ROS, margin ROS and sell-through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (clothing_label, clothing_total, hardline_label,
                                 hardline_total, is_hardline, ratio, score_against)
from .ranking import count_in_groups, rank_in_groups

# Tier shares and multipliers by performance band: (above +5%, middle, otherwise).
HARDLINE_CLASS_SHARES = ((0.3, 0.6, 0.8), (0.25, 0.5, 0.75), (0.2, 0.4, 0.7))
CLOTHING_CLASS_SHARES = ((0.4, 0.8), (0.3, 0.65), (0.2, 0.5))
SELL_THROUGH_SHARES = ((0.4, 0.8), (0.3, 0.65), (0.2, 0.5))
MARKDOWN_MULTIPLIERS = ((0.8, 1.5), (0.6, 1.2), (0.4, 0.9))
BAND_TOP, BAND_LOW = 0.05, -0.05

# Points for reaching tier 1, 2, 3 of the ROS and margin cut-offs.
HARDLINE_ROS_POINTS = (1.5, 1.0, 0.5)
CLOTHING_ROS_POINTS = (1.0, 0.5)
SELL_THROUGH_POINTS = (1.0, 0.5)

VERY_LARGE = float("inf")


def _bands(perf, strict_middle: bool, table):
    top = perf > BAND_TOP
    mid = (perf > BAND_LOW) if strict_middle else (perf >= BAND_LOW)
    top_v, mid_v, low_v = table
    return [F.when(top, F.lit(t)).when(mid, F.lit(m)).otherwise(F.lit(lo)).cast("double")
            for t, m, lo in zip(top_v, mid_v, low_v)]


def _perf_over(num, den):
    """num / den - 1; a zero or null den gives +inf when num > 0, else null."""
    q = ratio(num, den)
    return (F.when(q.isNotNull(), q - 1)
            .when(F.col(num) > 0, F.lit(VERY_LARGE)))


def _hardline_plan():
    """Planned sales, scaled by the share of planned intake that arrived."""
    return ratio(F.col("sales_retail_ap").cast("double") * F.col("inflows_act").cast("double"), "intake_ap")


def class_tiers_hardline(cpa: DataFrame) -> DataFrame:
    """perf = sales / (plan x inflows / intake) - 1 and three tier shares per class."""
    c = cpa.where(is_hardline()).withColumn("_den", _hardline_plan())
    perf = _perf_over("sales_retail_act", "_den")
    c = c.withColumn("perf", perf)
    t1, t2, t3 = _bands(F.col("perf"), True, HARDLINE_CLASS_SHARES)
    return c.select("dept_code", "class_name", "perf", t1.alias("tier1"),
                    t2.alias("tier2"), t3.alias("tier3"))


def class_tiers_clothing(cpa: DataFrame) -> DataFrame:
    """perf = sales / plan - 1 and two tier shares per class."""
    c = cpa.where(~is_hardline()).withColumn("perf", _perf_over("sales_retail_act", "sales_retail_ap"))
    t1, t2 = _bands(F.col("perf"), True, CLOTHING_CLASS_SHARES)
    return c.select("dept_code", "class_name", "perf", t1.alias("tier1"), t2.alias("tier2"))


def class_tiers(cpa: DataFrame) -> DataFrame:
    """Both divisions in one table; tier3 is null in clothing."""
    hl = class_tiers_hardline(cpa)
    cl = class_tiers_clothing(cpa).withColumn("tier3", F.lit(None).cast("double"))
    return hl.unionByName(cl)


def _dept_sums(cpa: DataFrame) -> DataFrame:
    return cpa.groupBy("dept_code").agg(
        *[F.sum(c).alias(c) for c in ["sales_retail_act", "markdown_act", "sales_retail_ap",
                                       "markdown_ap", "inflows_act", "intake_ap"]])


def sell_through_tiers(cpa: DataFrame, hardline_plan: bool = False) -> DataFrame:
    """Department perf from summed class figures and two sell-through shares.

    Hardline keeps the planning model's divisor plan x inflows / intake - 1; a
    zero intake or a divisor <= 0 is replaced by 1.  With ``hardline_plan`` it is compared
    with plan as hardline classes are.
    """
    d = _dept_sums(cpa)
    hl_den = _hardline_plan() - 1
    hl_den = F.when((F.col("intake_ap") == 0) | hl_den.isNull() | (hl_den <= 0), F.lit(1.0)).otherwise(hl_den)
    hl_perf = ratio("sales_retail_act", hl_den)
    if hardline_plan:
        d = d.withColumn("_den", _hardline_plan())
        hl_perf = _perf_over("sales_retail_act", "_den")
    cl_perf = _perf_over("sales_retail_act", "sales_retail_ap")
    d = d.withColumn("perf", F.when(is_hardline(), hl_perf).otherwise(cl_perf))
    t1, t2 = _bands(F.col("perf"), False, SELL_THROUGH_SHARES)
    return d.select("dept_code", "perf", t1.alias("tier1"), t2.alias("tier2"))


def markdown_tiers(cpa: DataFrame) -> DataFrame:
    """perf = 1 - markdown / planned markdown and two markdown multipliers."""
    d = _dept_sums(cpa)
    d = d.withColumn("perf", 1 - ratio("markdown_act", "markdown_ap"))
    m1, m2 = _bands(F.col("perf"), False, MARKDOWN_MULTIPLIERS)
    return d.select("dept_code", "perf", m1.alias("m1"), m2.alias("m2"))


def peer_counts(metrics: DataFrame, tiers: DataFrame) -> DataFrame:
    """Options with class tier shares and peer group, and counts of
    non-excluded options per class and per peer group.  Options whose class
    has no plan figures drop out."""
    m = metrics.join(tiers.select("dept_code", "class_name", "tier1", "tier2", "tier3"),
                     ["dept_code", "class_name"])
    m = m.withColumn("peer_group",
                     F.when(F.col("merch_type") == "Y", F.lit("Y")).otherwise(F.lit("NonY")))
    active = F.col("exclusion_code") == 0
    m = count_in_groups(m, ["dept_code", "class_name"], active, "n_class")
    m = count_in_groups(m, ["dept_code", "peer_group"], active, "n_peer")
    return (m.withColumn("n_class", F.when(active, F.col("n_class")))
            .withColumn("n_peer", F.when(active, F.col("n_peer"))))


def rank_cutoffs(df: DataFrame, group: list[str], metric: str, shares: list[str],
                 prefix: str) -> DataFrame:
    """Exact rank cut-offs per group.

    Options with exclusion code 0 are ranked by ``metric`` descending, nulls
    last (and counted).  An option falls in the first tier k whose bound
    ceil(share_k x n) its rank does not exceed; the cut-off of tier k is the
    smallest non-null value in it, null for an empty tier.  Returns one row
    per group with columns ``<prefix>1..k``.
    """
    active = df.where(F.col("exclusion_code") == 0)
    ranked = rank_in_groups(active.select(*group, metric, "option", *shares), group, metric, ["option"])
    tier = None
    for k, s in enumerate(shares, start=1):
        cond = F.col("_rank") <= F.ceil(F.col(s) * F.col("_n"))
        tier = F.when(cond, F.lit(k)) if tier is None else tier.when(cond, F.lit(k))
    ranked = ranked.withColumn("_tier", tier)
    cuts = ranked.groupBy(*group).agg(*[
        F.min(F.when(F.col("_tier") == k, F.col(metric))).alias(f"{prefix}{k}")
        for k in range(1, len(shares) + 1)])
    return cuts


def ros_thresholds(pc: DataFrame) -> DataFrame:
    """ROS cut-offs per class: three tiers in hardline, two in clothing."""
    hl = rank_cutoffs(pc.where(is_hardline()), ["dept_code", "class_name"], "ros_value_final",
                      ["tier1", "tier2", "tier3"], "cut")
    cl = (rank_cutoffs(pc.where(~is_hardline()), ["dept_code", "class_name"], "ros_value_final",
                       ["tier1", "tier2"], "cut")
          .withColumn("cut3", F.lit(None).cast("double")))
    return hl.unionByName(cl)


def margin_thresholds(pc: DataFrame) -> DataFrame:
    """Margin ROS cut-offs per hardline class."""
    return rank_cutoffs(pc.where(is_hardline()), ["dept_code", "class_name"], "ros_margin_value",
                        ["tier1", "tier2", "tier3"], "m_cut")


def sell_through_thresholds(pc: DataFrame, st_tiers: DataFrame) -> DataFrame:
    """Average sell-through cut-offs per department and peer group."""
    shares = st_tiers.select("dept_code", F.col("tier1").alias("st_share1"),
                             F.col("tier2").alias("st_share2"))
    j = pc.drop("tier1", "tier2", "tier3").join(shares, "dept_code")
    return rank_cutoffs(j, ["dept_code", "peer_group"], "avg_sell_through",
                        ["st_share1", "st_share2"], "st_cut")


def markdown_thresholds(pc: DataFrame, md_tiers: DataFrame) -> DataFrame:
    """Clothing: pooled md / sales of non-excluded options x the two multipliers."""
    c = pc.where(~is_hardline() & (F.col("exclusion_code") == 0))
    pooled = c.groupBy("dept_code", "peer_group").agg(
        F.sum("md").alias("md_sum"), F.sum("sales_value").alias("sales_sum"))
    r = ratio("md_sum", "sales_sum")
    j = pooled.join(md_tiers.select("dept_code", "m1", "m2"), "dept_code", "left")
    return j.select("dept_code", "peer_group", (r * F.col("m1")).alias("md_cut1"),
                    (r * F.col("m2")).alias("md_cut2"))


def score_options(pc: DataFrame, ros_cuts: DataFrame, margin_cuts: DataFrame,
                  st_cuts: DataFrame, md_cuts: DataFrame) -> DataFrame:
    """Scores, total and label for every option of the scoring input.

    Excluded options are scored too (against cut-offs set without them); an
    excluded clothing option's markdown ratio is taken as 0.
    """
    s = (pc.join(ros_cuts, ["dept_code", "class_name"], "left")
         .join(margin_cuts, ["dept_code", "class_name"], "left")
         .join(st_cuts, ["dept_code", "peer_group"], "left")
         .join(md_cuts, ["dept_code", "peer_group"], "left"))
    hl = is_hardline()
    ros_hl = score_against("ros_value_final", [F.col("cut1"), F.col("cut2"), F.col("cut3")],
                           HARDLINE_ROS_POINTS)
    ros_cl = score_against("ros_value_final", [F.col("cut1"), F.col("cut2")], CLOTHING_ROS_POINTS)
    margin = score_against("ros_margin_value", [F.col("m_cut1"), F.col("m_cut2"), F.col("m_cut3")],
                           HARDLINE_ROS_POINTS)
    st = score_against("avg_sell_through", [F.col("st_cut1"), F.col("st_cut2")], SELL_THROUGH_POINTS)
    md_ratio = F.when(F.col("exclusion_code") != 0, F.lit(0.0)).otherwise(F.col("md_ratio"))
    c1, c2 = F.col("md_cut1"), F.col("md_cut2")
    md_score = (F.when(md_ratio == 0, F.lit(1.0))
                .when(c1.isNotNull() & (md_ratio <= c1), F.lit(1.0))
                .when(c2.isNotNull() & (md_ratio <= c2), F.lit(0.5))
                .otherwise(F.lit(0.0)))
    s = (s.withColumn("ros_score", F.when(hl, ros_hl).otherwise(ros_cl))
         .withColumn("ros_margin_score", F.when(hl, margin))
         .withColumn("sell_through_score", st)
         .withColumn("md_score", F.when(~hl, md_score)))
    total = F.when(hl, hardline_total("ros_score", "ros_margin_score", "sell_through_score",
                                      "merch_type")).otherwise(
        clothing_total("ros_score", "md_score", "sell_through_score"))
    s = s.withColumn("total_score", total)
    label = F.when(hl, hardline_label("total_score", "merch_type")).otherwise(
        clothing_label("total_score"))
    return s.withColumn("label", label)


def class_threshold_table(ros_cuts: DataFrame, margin_cuts: DataFrame) -> DataFrame:
    """ROS (and hardline margin) cut-offs per class with empty manual columns."""
    hl = ros_cuts.where(is_hardline()).join(margin_cuts, ["dept_code", "class_name"])
    cl = (ros_cuts.where(~is_hardline())
          .withColumn("m_cut1", F.lit(None).cast("double"))
          .withColumn("m_cut2", F.lit(None).cast("double"))
          .withColumn("m_cut3", F.lit(None).cast("double")))
    t = hl.unionByName(cl)
    none = F.lit(None).cast("double")
    return t.select(
        "dept_code", "class_name",
        F.col("cut1").alias("ros_v_tier1"), F.col("cut2").alias("ros_v_tier2"),
        F.col("cut3").alias("ros_v_tier3"), F.col("m_cut1").alias("ros_m_tier1"),
        F.col("m_cut2").alias("ros_m_tier2"), F.col("m_cut3").alias("ros_m_tier3"),
        *[none.alias(f"{c}_man") for c in
          ["ros_v_tier1", "ros_v_tier2", "ros_v_tier3", "ros_m_tier1", "ros_m_tier2",
           "ros_m_tier3"]])


def peer_threshold_table(st_cuts: DataFrame, md_cuts: DataFrame) -> DataFrame:
    """Sell-through (and clothing markdown) cut-offs per peer group, empty manual columns."""
    t = st_cuts.join(md_cuts, ["dept_code", "peer_group"], "left")
    none = F.lit(None).cast("double")
    return t.select(
        "dept_code", "peer_group",
        F.col("st_cut1").alias("st_tier1"), F.col("st_cut2").alias("st_tier2"),
        F.when(~is_hardline(), F.col("md_cut1")).alias("md_tier1"),
        F.when(~is_hardline(), F.col("md_cut2")).alias("md_tier2"),
        *[none.alias(f"{c}_man") for c in ["st_tier1", "st_tier2", "md_tier1", "md_tier2"]])


SUMMARY_COMMON = [
    "dept_code", "class_name", "subclass_code", "option", "sku_name", "multi", "merch_group",
    "merch_season_type", "merch_to_season", "merch_type", "initial_price", "grade",
    "sales_margin_pct", "promo_start", "promo_end", "week_start", "week_end", "sales_value",
    "sales_units", "sales_value_in_period", "sales_units_in_period", "pct_total_sales_value",
    "pct_total_sales_units", "promo_sales_value_in_period", "promo_sales_units_in_period",
    "raw_ros", "nonpromo_ros", "promo_ros", "promo_adjusted_ros", "ros_final", "raw_ros_value",
    "promo_adjusted_ros_value", "ros_value_final", "ros_score", "closing_stock_units",
    "avg_sell_through", "sell_through_score"]
SUMMARY_HARDLINE = SUMMARY_COMMON + [
    "ros_margin_value", "ros_margin_score", "total_score", "label", "item_excl"]
SUMMARY_CLOTHING = SUMMARY_COMMON + [
    "md_retail", "md_pct_sls", "md_score", "total_score", "label", "item_excl"]


def summary_columns(scored: DataFrame) -> DataFrame:
    """Rename scored metrics to the report's column names (both divisions)."""
    return (scored
            .withColumn("initial_price", F.col("initial_retail_price"))
            .withColumn("grade", F.col("option_grade"))
            .withColumn("sales_margin_pct", F.col("sales_margin"))
            .withColumn("sales_value_in_period", F.col("value_in_period"))
            .withColumn("sales_units_in_period", F.col("units_in_period"))
            .withColumn("promo_sales_value_in_period", F.col("promo_value_in_period"))
            .withColumn("promo_sales_units_in_period", F.col("promo_units_in_period"))
            .withColumn("raw_ros", F.col("grade_ros"))
            .withColumn("raw_ros_value", F.col("grade_ros_value"))
            .withColumn("md_retail", F.col("md"))
            .withColumn("md_pct_sls", F.col("md_ratio"))
            .withColumn("item_excl", F.col("exclusion_code")))


def hardline_summary(scored: DataFrame) -> DataFrame:
    return summary_columns(scored.where(is_hardline())).select(*SUMMARY_HARDLINE)


def clothing_summary(scored: DataFrame) -> DataFrame:
    return summary_columns(scored.where(~is_hardline())).select(*SUMMARY_CLOTHING)
