"""Planner overrides: item exclusions, multi-flag clears and manual cut-offs.

Edits live in their own tables and are applied by joins, so both kinds of
edit compose with a saved run without touching the weekly fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (clothing_label, clothing_total, hardline_label,
                                 hardline_total, is_hardline)
from .scoring import CLOTHING_ROS_POINTS, HARDLINE_ROS_POINTS, SELL_THROUGH_POINTS

# Cells of the published cut-off tables: (level, metric, column prefix, tiers,
# division the cell exists in: None = both, True = hardline, False = clothing).
CLASS_CELLS = [("class", "ROS_V", "ros_v_tier", (1, 2), None),
               ("class", "ROS_V", "ros_v_tier", (3,), True),
               ("class", "ROS_M", "ros_m_tier", (1, 2, 3), True)]
PEER_CELLS = [("peer", "ST", "st_tier", (1, 2), None),
              ("peer", "MD", "md_tier", (1, 2), False)]


def item_overrides_apply(metrics: DataFrame, overrides: DataFrame) -> DataFrame:
    """Exclusion 1 sets exclusion code 1; multi 0 clears the multi flag.

    Edits match on department and exact option text; several edits of one
    option resolve to the largest exclusion and the smallest multi value.
    """
    edits = (overrides.groupBy("dept_code", "option")
             .agg(F.max("item_exclusion").alias("_excl"),
                  F.min("multi_overwrite").alias("_multi")))
    j = metrics.join(edits, ["dept_code", "option"], "left")
    return (j.withColumn("exclusion_code",
                         F.when(F.col("_excl") == 1, F.lit(1)).otherwise(F.col("exclusion_code")))
            .withColumn("multi", F.when(F.col("_multi") == 0, F.lit(0)).otherwise(F.col("multi")))
            .drop("_excl", "_multi"))


def _cells(table: DataFrame, group_col: str, specs) -> DataFrame:
    """One row per cut-off cell of a published table, for cells its division has."""
    facts = {f"{prefix}{tier}": (level, metric, tier, division)
             for level, metric, prefix, tiers, division in specs for tier in tiers}
    cell = F.create_map(*[x for name, (level, metric, tier, division) in facts.items() for x in (F.lit(name), F.struct(
        F.lit(level).alias("level"), F.lit(metric).alias("metric"), F.lit(tier).alias("tier"),
        F.lit(division).cast("boolean").alias("hardline")))])
    long = (table.select("dept_code", F.col(group_col).alias("group_key"), *[F.col(c).cast("double") for c in facts])
            .unpivot(["dept_code", "group_key"], list(facts), "cell", "computed")
            .withColumn("cell", cell[F.col("cell")]))
    return (long.where(F.coalesce(F.col("cell.hardline") == is_hardline(), F.lit(True)))
            .select("dept_code", F.col("cell.level").alias("edit_level"), "group_key", "cell.metric", "cell.tier",
                    "computed"))


def latest_edits(edits: DataFrame) -> DataFrame:
    """The edit that counts per cut-off cell: latest edited_at, then largest edit_id."""
    w = Window.partitionBy("dept_code", "edit_level", "group_key", "metric", "tier").orderBy(
        F.col("edited_at").desc(), F.col("edit_id").desc())
    return (edits.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("dept_code", "edit_level", "group_key", "metric", "tier",
                    F.col("manual_value").alias("manual")))


def threshold_overrides(class_table: DataFrame, peer_table: DataFrame,
                        edits: DataFrame) -> DataFrame:
    """Effective cut-offs: a manual value >= 0 replaces the computed one."""
    cells = _cells(class_table, "class_name", CLASS_CELLS).unionByName(
        _cells(peer_table, "peer_group", PEER_CELLS))
    keys = ["dept_code", "edit_level", "group_key", "metric", "tier"]
    j = cells.join(latest_edits(edits), keys, "left")
    manual = F.col("manual")
    return j.select(*keys, "computed", "manual",
                    F.when(manual.isNotNull() & (manual >= 0), manual)
                    .otherwise(F.col("computed")).alias("effective"))


def _pivot_cuts(effective: DataFrame, level: str, group_col: str) -> DataFrame:
    e = effective.where(F.col("edit_level") == level)
    e = e.withColumn("cell", F.concat(F.col("metric"), F.lit("_"), F.col("tier").cast("string")))
    names = (["ROS_V_1", "ROS_V_2", "ROS_V_3", "ROS_M_1", "ROS_M_2", "ROS_M_3"]
             if level == "class" else ["ST_1", "ST_2", "MD_1", "MD_2"])
    return (e.groupBy("dept_code", F.col("group_key").alias(group_col))
            .pivot("cell", names).agg(F.first("effective")))


def _score_or_zero(value, cuts, points):
    v = F.col(value)
    expr = None
    for cut, pts in zip(cuts, points):
        c = F.col(cut)
        cond = c.isNotNull() & v.isNotNull() & (v >= c)
        expr = F.when(cond, F.lit(float(pts))) if expr is None else expr.when(cond, F.lit(float(pts)))
    return expr.otherwise(F.lit(0.0))


def _attach_cuts(summary: DataFrame, effective: DataFrame) -> DataFrame:
    cls = _pivot_cuts(effective, "class", "class_name")
    peer = _pivot_cuts(effective, "peer", "peer_group")
    s = summary.withColumn(
        "peer_group", F.when(F.col("merch_type") == "Y", F.lit("Y")).otherwise(F.lit("NonY")))
    return (s.join(cls, ["dept_code", "class_name"], "left")
            .join(peer, ["dept_code", "peer_group"], "left"))


def rescore_hardline(summary: DataFrame, effective: DataFrame) -> DataFrame:
    """Recompute ROS, margin and sell-through scores from effective cut-offs,
    without re-ranking; a group without cut-offs scores 0."""
    s = _attach_cuts(summary, effective)
    s = (s.withColumn("ros_score", _score_or_zero(
            "ros_value_final", ["ROS_V_1", "ROS_V_2", "ROS_V_3"], HARDLINE_ROS_POINTS))
         .withColumn("ros_margin_score", _score_or_zero(
             "ros_margin_value", ["ROS_M_1", "ROS_M_2", "ROS_M_3"], HARDLINE_ROS_POINTS))
         .withColumn("sell_through_score", _score_or_zero(
             "avg_sell_through", ["ST_1", "ST_2"], SELL_THROUGH_POINTS)))
    s = s.withColumn("total_score", hardline_total("ros_score", "ros_margin_score",
                                                   "sell_through_score", "merch_type"))
    s = s.withColumn("label", hardline_label("total_score", "merch_type"))
    return s.select(*summary.columns)


def rescore_clothing(summary: DataFrame, effective: DataFrame) -> DataFrame:
    """As rescore_hardline for clothing, with markdown scored by the saved
    model's reversed test (md_pct_sls >= cut-off earns points)."""
    s = _attach_cuts(summary, effective)
    s = (s.withColumn("ros_score", _score_or_zero(
            "ros_value_final", ["ROS_V_1", "ROS_V_2"], CLOTHING_ROS_POINTS))
         .withColumn("md_score", _score_or_zero("md_pct_sls", ["MD_1", "MD_2"], (1.0, 0.5)))
         .withColumn("sell_through_score", _score_or_zero(
             "avg_sell_through", ["ST_1", "ST_2"], SELL_THROUGH_POINTS)))
    s = s.withColumn("total_score", clothing_total("ros_score", "md_score", "sell_through_score"))
    s = s.withColumn("label", clothing_label("total_score"))
    return s.select(*summary.columns)


def _filled_cuts(sheet: DataFrame, group: str, cells: list[str]) -> DataFrame:
    """Cut-offs of a published table as planners left it: a value of 0 or more in
    a cell's ``_man`` column replaces the computed one.  Of repeated rows the one with
    the largest ``cutoff_row`` counts; in tables without that column, the last."""
    def number(name):
        return F.when(~F.isnan(name), F.col(name))

    row = F.col("cutoff_row") if "cutoff_row" in sheet.columns else F.col("_line")
    last = sheet.withColumn("_line", F.monotonically_increasing_id()).groupBy("dept_code", group).agg(F.max_by(F.struct(
        *[F.when(number(f"{c}_man") >= 0, F.col(f"{c}_man")).otherwise(number(c)).alias(f"_{c}") for c in cells]),
        row).alias("_cuts"))
    return last.select("dept_code", F.col(group).alias(f"_{group}"), "_cuts.*")


def rescore_sheet(summary: DataFrame, class_sheet: DataFrame, peer_sheet: DataFrame) -> DataFrame:
    """A planner's summary sheet, all rows and columns, scored against filled-in cut-off tables.

    Missing figures and cut-offs earn nothing.  Margin is scored for hardline only,
    markdown for clothing only.
    """
    tiers = {m: [f"_{m}_tier{t}" for t in n] for m, n in
             {"ros_v": (1, 2, 3), "ros_m": (1, 2, 3), "st": (1, 2), "md": (1, 2)}.items()}
    classes = _filled_cuts(class_sheet, "class_name", [c[1:] for m in ("ros_v", "ros_m") for c in tiers[m]])
    peers = _filled_cuts(peer_sheet, "peer_group", [c[1:] for m in ("st", "md") for c in tiers[m]])
    measures = {"ros_v": "ros_value_final", "ros_m": "ros_margin_value", "st": "avg_sell_through", "md": "md_pct_sls"}
    s = summary.withColumns({f"_{m}": F.when(~F.isnan(c), F.col(c)) for m, c in measures.items()})
    s = s.withColumn("_peer_group", F.when(F.col("merch_type") == "Y", F.lit("Y")).otherwise(F.lit("NonY")))
    s = s.withColumn("_class_name", F.col("class_name"))
    s = s.join(classes, ["dept_code", "_class_name"], "left").join(peers, ["dept_code", "_peer_group"], "left")

    def score(measure, points):
        return _score_or_zero(f"_{measure}", tiers[measure], points)

    hard = is_hardline()
    s = s.withColumns({
        "ros_score": F.when(hard, score("ros_v", HARDLINE_ROS_POINTS)).otherwise(score("ros_v", CLOTHING_ROS_POINTS)),
        "ros_margin_score": F.when(hard, score("ros_m", HARDLINE_ROS_POINTS)),
        "sell_through_score": score("st", SELL_THROUGH_POINTS),
        "md_score": F.when(~hard, score("md", (1.0, 0.5)))})
    s = s.withColumn("total_score", F.when(
        hard, hardline_total("ros_score", "ros_margin_score", "sell_through_score", "merch_type"))
        .otherwise(clothing_total("ros_score", "md_score", "sell_through_score")))
    s = s.withColumn("label", F.when(hard, hardline_label("total_score", "merch_type"))
                     .otherwise(clothing_label("total_score")))
    scores = ["ros_score", "ros_margin_score", "sell_through_score", "md_score", "total_score", "label"]
    return s.select(*[c for c in summary.columns if c not in scores], *scores)
