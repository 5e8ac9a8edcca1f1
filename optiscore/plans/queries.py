"""Named reports, one function per report: ``(spark, warehouse_folder) -> DataFrame``.

Each function scores the warehouse at ``warehouse_folder`` with the default
parameters and returns one intermediate or final table of the scoring run,
with a fixed column list.  Reports that are jobs in their own right (the
weekly extract, full scoring runs, rescoring, the streaming load) write their
tables below the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, HIT
from ..functions.columns import OPTION_KEYS, is_hardline
from ..operators import clean, enrich, extracts, feed, forecast, overrides, reviews, scoring
from ..operators.metrics import OPTION_METRICS_COLUMNS
from ..session import is_folder, materialize, new_work_dir
from ..sources.tables import Warehouse, table_path
from ..streaming import weekly_sales as stream
from . import jobs, scenarios
from .run import Scoring, ScoringRun, scoring_for

FACT_KEYS = OPTION_KEYS + ["store_number", "pcal_week_key"]


def _run(spark: SparkSession, folder: str, **params) -> ScoringRun:
    p = DEFAULT_PARAMS.with_(**params) if params else DEFAULT_PARAMS
    return ScoringRun(Warehouse(spark, folder), p)


def _scoring(spark: SparkSession, folder: str) -> Scoring:
    return scoring_for(_run(spark, folder))


# ------------------------------------------------------------------ extracts

def calendar_weeks(spark, folder):
    return _run(spark, folder).calendar_weeks


def period_bounds(spark, folder):
    return _run(spark, folder).period_bounds


def comparable_stores(spark, folder):
    return _run(spark, folder).comparable_stores


def qualifying_options(spark, folder):
    return _run(spark, folder).qualifying_options.select(*OPTION_KEYS, "units")


def store_dept_sales(spark, folder):
    return _run(spark, folder).store_dept_sales


def hierarchy_paths(spark, folder):
    return extracts.hierarchy_paths(Warehouse(spark, folder), DEFAULT_PARAMS)


def option_master(spark, folder):
    return _run(spark, folder).option_master


def option_markdown(spark, folder):
    return _run(spark, folder).option_markdown


def availability_wide(spark, folder):
    return _run(spark, folder).availability_wide


def promo_weeks(spark, folder):
    return _run(spark, folder).promo_weeks


def tv_promo_options(spark, folder):
    return _run(spark, folder).tv_promo_options


def subclass_option_totals(spark, folder):
    return _run(spark, folder).subclass_option_totals


def class_plan_actual(spark, folder):
    return _run(spark, folder).class_plan_actual


def supplier_lookup(spark, folder):
    return extracts.supplier_lookup(Warehouse(spark, folder))


def late_sales_by_week(spark, folder):
    """Per week of sale, how much of the till feed arrived after the week closed."""
    return feed.late_sales_by_week(Warehouse(spark, folder), DEFAULT_PARAMS)


def weekly_inventory(spark, folder):
    """Extract job: write the partitioned weekly table and read it back."""
    path = new_work_dir(spark, "weekly_inventory")
    jobs.run_extract(spark, folder, path)
    return jobs.read_extract(spark, path)


# -------------------------------------------------------------------- clean

def option_key(spark, folder):
    return clean.option_keys(Warehouse(spark, folder).raw("product_skus"))


def multi_flag(spark, folder):
    return clean.multi_flags(Warehouse(spark, folder).raw("product_skus"))


def option_dedup(spark, folder):
    return _run(spark, folder).option_dedup


def option_grade_clean(spark, folder):
    return _run(spark, folder).option_grades


def availability_long(spark, folder):
    return _run(spark, folder).availability_long


# -------------------------------------------------------------- enrichment

def store_grade_by_count(spark, folder):
    return enrich.store_grade_by_count(_run(spark, folder).store_dept_sales, DEFAULT_PARAMS)


def store_grade_by_value(spark, folder):
    return enrich.store_grade_by_value(_run(spark, folder).store_dept_sales, DEFAULT_PARAMS)


def attach_store_grade(spark, folder):
    return _run(spark, folder).graded_inventory.select(
        *OPTION_KEYS, "store_number", "pl_year", "pl_week", "store_grade", "store_company")


def attach_week_key(spark, folder):
    return _run(spark, folder).keyed_inventory.drop("option_id")


def attach_availability(spark, folder):
    run = _run(spark, folder)
    return enrich.attach_availability(run.keyed_inventory, run.availability_long).select(
        *FACT_KEYS, "available")


def unit_price(spark, folder):
    return enrich.unit_price_columns(_run(spark, folder).keyed_inventory).select(
        *FACT_KEYS, "unit_price", "price_sign")


def period_type(spark, folder):
    return _run(spark, folder).enriched_fact.select(*FACT_KEYS, "period_type")


def promo_span(spark, folder):
    return enrich.promo_span(_run(spark, folder).enriched_fact)


def stock_flags(spark, folder):
    run = _run(spark, folder)
    return enrich.stock_flag_columns(run.keyed_inventory, run.p).select(*FACT_KEYS, "in_stock", "any_stock")


def expected_stores(spark, folder):
    return _run(spark, folder).expected_stores


def coverage_thresholds(spark, folder):
    return _run(spark, folder).coverage_thresholds


# ------------------------------------------------------------------ windows

def launch_week(spark, folder):
    return _run(spark, folder).launch_weeks.select(*OPTION_KEYS, "launch_week")


def selling_window(spark, folder):
    return _run(spark, folder).selling_windows.select(*OPTION_KEYS, "week_start", "week_end")


def effective_weeks(spark, folder):
    return _run(spark, folder).window_week_stats.select(*OPTION_KEYS, "effective_weeks")


def gated_weekly_sales(spark, folder):
    return _run(spark, folder).gated_weekly_sales.select(
        *OPTION_KEYS, "pcal_week_key", "period_type", "effective", "units", "value",
        "store_weeks")


# ------------------------------------------------------------------ metrics

def _metrics(spark, folder, *cols):
    return _run(spark, folder).option_metrics.select(*OPTION_KEYS, *cols)


def option_totals(spark, folder):
    return _run(spark, folder).option_totals.select(
        *OPTION_KEYS, "sales_units", "sales_value", "in_stock_weeks")


def period_measures(spark, folder):
    return _run(spark, folder).period_measures.select(
        *OPTION_KEYS, "store_weeks", "units_in_period", "value_in_period",
        "promo_store_weeks", "promo_units_in_period", "promo_value_in_period",
        "regular_store_weeks", "regular_units_in_period", "regular_value_in_period")


def closing_stock(spark, folder):
    return _run(spark, folder).option_totals.select(*OPTION_KEYS, "closing_stock_units")


def period_share(spark, folder):
    return _metrics(spark, folder, F.col("pct_total_sales_value").alias("pct_value"),
                    F.col("pct_total_sales_units").alias("pct_units"))


def raw_ros(spark, folder):
    return _metrics(spark, folder, "raw_ros", "raw_ros_value")


def grade_ros(spark, folder):
    return _metrics(spark, folder, "grade_ros", "grade_ros_value")


def promo_split_ros(spark, folder):
    return _metrics(spark, folder, "promo_ros", "nonpromo_ros")


def promo_factor(spark, folder):
    return _run(spark, folder).promo_factor


def promo_adjusted_ros(spark, folder):
    return _metrics(spark, folder, "promo_adjusted_ros", "promo_adjusted_ros_value")


def grade_ratio_units(spark, folder):
    return _run(spark, folder).grade_ratios.select(
        "dept_code", "grade", F.col("unit_ratio").alias("ratio"))


def grade_ratio_value(spark, folder):
    return _run(spark, folder).grade_ratios.select(
        "dept_code", "grade", F.col("value_ratio").alias("ratio"))


def final_ros(spark, folder):
    return _metrics(spark, folder, "ros_final", "ros_value_final")


def avg_sell_through(spark, folder):
    return _metrics(spark, folder, "avg_sell_through")


def sell_through(spark, folder):
    return _metrics(spark, folder, "sell_through_in_period", "sell_through_total")


def markdown_ratio(spark, folder):
    return _metrics(spark, folder, "md", "md_ratio")


def tv_promo_flag(spark, folder):
    return _metrics(spark, folder, "tv_promo")


def exclusion_code(spark, folder):
    return _metrics(spark, folder, "exclusion_code")


def ros_margin(spark, folder):
    return _metrics(spark, folder, "ros_margin_value")


# ------------------------------------------------------------------ scoring

def class_tiers_hardline(spark, folder):
    return scoring.class_tiers_hardline(_run(spark, folder).class_plan_actual)


def class_tiers_clothing(spark, folder):
    return scoring.class_tiers_clothing(_run(spark, folder).class_plan_actual)


def sell_through_tiers(spark, folder):
    return scoring.sell_through_tiers(_run(spark, folder).class_plan_actual)


def markdown_tiers(spark, folder):
    return scoring.markdown_tiers(_run(spark, folder).class_plan_actual)


def peer_counts(spark, folder):
    return _scoring(spark, folder).peer_counts.select(
        "dept_code", "option", "class_name", "peer_group", "exclusion_code", "n_class",
        "n_peer")


def ros_thresholds(spark, folder):
    return _scoring(spark, folder).ros_thresholds.select(
        "dept_code", "class_name", "cut1", "cut2", "cut3")


def ros_score(spark, folder):
    return _scoring(spark, folder).scored.select("dept_code", "option", "ros_score")


def margin_score(spark, folder):
    sc = _scoring(spark, folder)
    return (sc.scored.where(is_hardline())
            .select("dept_code", "option", "class_name", "m_cut1", "m_cut2", "m_cut3",
                    "ros_margin_score"))


def sell_through_thresholds(spark, folder):
    return _scoring(spark, folder).sell_through_thresholds.select(
        "dept_code", "peer_group", "st_cut1", "st_cut2")


def sell_through_score(spark, folder):
    return _scoring(spark, folder).scored.select("dept_code", "option", "sell_through_score")


def markdown_thresholds(spark, folder):
    return _scoring(spark, folder).markdown_thresholds.select(
        "dept_code", "peer_group", "md_cut1", "md_cut2")


def markdown_score(spark, folder):
    return (_scoring(spark, folder).scored.where(~is_hardline())
            .select("dept_code", "option", "md_score"))


def classify_hardline(spark, folder):
    return (_scoring(spark, folder).scored.where(is_hardline())
            .select("dept_code", "option", "total_score", "label"))


def classify_clothing(spark, folder):
    return (_scoring(spark, folder).scored.where(~is_hardline())
            .select("dept_code", "option", "total_score", "label"))


def class_threshold_table(spark, folder):
    return _scoring(spark, folder).class_threshold_table


def peer_threshold_table(spark, folder):
    return _scoring(spark, folder).peer_threshold_table


# -------------------------------------------------------------- full runs

def _scoring_job(spark, folder) -> dict[str, str]:
    return jobs.run_scoring(spark, folder, new_work_dir(spark, "scoring"))


def summary_hardline(spark, folder):
    """Full scoring run; returns the hardline summary it wrote."""
    paths = _scoring_job(spark, folder)
    return spark.read.parquet(paths["summary_hardline"]).select(*scoring.SUMMARY_HARDLINE)


def summary_clothing(spark, folder):
    """Full scoring run; returns the clothing summary it wrote."""
    paths = _scoring_job(spark, folder)
    return spark.read.parquet(paths["summary_clothing"]).select(*scoring.SUMMARY_CLOTHING)


def option_metrics(spark, folder):
    """Scoring run; returns the saved option metrics checkpoint."""
    paths = _scoring_job(spark, folder)
    metrics, _ = jobs.read_checkpoint(spark, os.path.dirname(paths["option_metrics"]))
    return metrics.select(*OPTION_METRICS_COLUMNS)


def label_mix_by_class(spark, folder):
    """Options, excluded options and sales value per class and label of a run."""
    sc = _scoring(spark, folder)
    rows = sc.summary_hardline.select("dept_code", "class_name", "label", "item_excl",
                                      "sales_value").unionByName(
        sc.summary_clothing.select("dept_code", "class_name", "label", "item_excl",
                                   "sales_value"))
    return (rows.groupBy("dept_code", "class_name", "label")
            .agg(F.count(F.lit(1)).alias("options"),
                 F.count(F.when(F.col("item_excl") != 0, F.lit(1))).alias("excluded"),
                 F.sum("sales_value").cast("decimal(38,2)").alias("sales_value")))


# --------------------------------------------------------------- overrides

def item_overrides_apply(spark, folder):
    run = _run(spark, folder)
    return overrides.item_overrides_apply(run.option_metrics, run.wh.item_overrides).select(
        "dept_code", "option", "exclusion_code", "multi")


def threshold_overrides(spark, folder):
    sc = _scoring(spark, folder)
    wh = Warehouse(spark, folder)
    return overrides.threshold_overrides(sc.class_threshold_table, sc.peer_threshold_table,
                                         wh.threshold_edits)


RESCORE_COLUMNS = ["dept_code", "option", "ros_score", "sell_through_score",
                   "ros_margin_score", "md_score", "total_score", "label", "item_excl", "multi"]


def rescore_after_exclusion(spark, folder):
    """Scoring run, then planner item edits applied to its checkpoint and rescored."""
    run_dir = os.path.dirname(_scoring_job(spark, folder)["option_metrics"])
    edits = Warehouse(spark, folder).item_overrides
    out = jobs.run_item_rescoring(spark, run_dir, edits, new_work_dir(spark, "rescore"))
    if out is None:
        return spark.createDataFrame(
            [], "dept_code string, option string, ros_score double, sell_through_score double, "
                "ros_margin_score double, md_score double, total_score double, label string, "
                "item_excl int, multi int")
    hl = spark.read.parquet(out["summary_hardline"]).withColumn(
        "md_score", F.lit(None).cast("double"))
    cl = spark.read.parquet(out["summary_clothing"]).withColumn(
        "ros_margin_score", F.lit(None).cast("double"))
    return hl.select(*RESCORE_COLUMNS).unionByName(cl.select(*RESCORE_COLUMNS))


def _threshold_rescore(spark, folder):
    run_dir = os.path.dirname(_scoring_job(spark, folder)["option_metrics"])
    edits = Warehouse(spark, folder).threshold_edits
    return jobs.run_threshold_rescoring(spark, run_dir, edits, new_work_dir(spark, "kpi"))


def rescore_hardline(spark, folder):
    out = _threshold_rescore(spark, folder)
    return spark.read.parquet(out["summary_hardline"]).select(
        "dept_code", "option", "ros_score", "ros_margin_score", "sell_through_score",
        "total_score", "label")


def rescore_clothing(spark, folder):
    out = _threshold_rescore(spark, folder)
    return spark.read.parquet(out["summary_clothing"]).select(
        "dept_code", "option", "ros_score", "md_score", "sell_through_score",
        "total_score", "label")


# ---------------------------------------------------------------- streaming

def weekly_sales_stream(spark, folder):
    """Stream the till feed through the weekly loader and read the table back."""
    work = new_work_dir(spark, "weekly_sales")
    feed = table_path(folder, "till_sales")
    if is_folder(spark, feed):
        lines = stream.till_stream(spark, feed)
    else:
        lines = stream.till_stream(spark, folder, file_glob=os.path.basename(feed))
    calendar = Warehouse(spark, folder).calendar
    q = stream.start_weekly_sales_stream(spark, lines, calendar,
                                         os.path.join(work, "table"),
                                         os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return stream.read_weekly_sales(spark, os.path.join(work, "table"))


def weekly_sales_reconcile(spark, folder):
    """Lines and units per week in the streamed table and in the feed itself."""
    streamed = weekly_sales_stream(spark, folder)
    wh = Warehouse(spark, folder)
    batch = stream.weekly_sales_batch(spark.read.parquet(table_path(folder, "till_sales")), wh.calendar)
    return stream.reconcile(streamed, batch)


def option_sku_conflicts(spark, folder):
    """Options whose SKUs disagree on initial price or store grade."""
    return clean.option_sku_conflicts(Warehouse(spark, folder).skus)


# ------------------------------------------------------------------ reviews

EARLIER, LATER = {"start_week": 1001, "end_week": 1052}, {"start_week": 1027, "end_week": 1078}


def class_label_drift(spark, folder):
    """Options whose label differs between two saved runs of overlapping periods."""
    columns = ["dept_code", "class_name", "option", "label", "total_score"]
    runs = []
    for period in (EARLIER, LATER):
        out = new_work_dir(spark, "scoring")
        jobs.run_scoring(spark, folder, out, DEFAULT_PARAMS.with_(**period))
        hardline, clothing = jobs.read_summaries(spark, out)
        runs.append(hardline.select(*columns).unionByName(clothing.select(*columns)))
    return reviews.label_drift(*runs)


def store_grade_moves(spark, folder):
    """Each store's grade, company and format in two periods."""
    wh = Warehouse(spark, folder)
    history = wh.raw("store_history")
    runs = [ScoringRun(wh, DEFAULT_PARAMS.with_(**period)) for period in (EARLIER, LATER)]
    return reviews.store_grade_moves(
        *[enrich.store_grade_by_value(run.store_dept_sales, run.p) for run in runs],
        *[reviews.store_attributes(wh.stores, history, run.bounds[1]) for run in runs])


def sales_scoring_coverage(spark, folder):
    """Where each department's till lines end up: scored, or left out and why."""
    run = _run(spark, folder)
    return reviews.sales_scoring_coverage(run.wh, run.skus, run.comparable_stores, run.qualifying_options,
                                          run.weekly_inventory, run.p)


def markdown_response(spark, folder):
    """Units and net sales of each option around its head-office price cuts."""
    run = _run(spark, folder)
    return reviews.markdown_response(run.wh, run.skus, run.p)


def publish_reports(spark, folder):
    """Full scoring run, published as CSV reports per department; their record counts."""
    run_dir = os.path.dirname(_scoring_job(spark, folder)["option_metrics"])
    return jobs.publish_reports(spark, run_dir, Warehouse(spark, folder).skus, new_work_dir(spark, "reports"))


def planner_sheet_rescore(spark, folder):
    """A planner's summary sheet rescored with the cut-off tables as filled in."""
    wh = Warehouse(spark, folder)
    rescored = jobs.rescore_planner_sheets(wh.raw("planner_summary"), wh.raw("class_cutoff_sheet"),
                                           wh.raw("peer_cutoff_sheet"), new_work_dir(spark, "sheet"))
    if rescored is None:
        return spark.createDataFrame(
            [], "sheet_row bigint, dept_code string, option string, ros_score double, ros_margin_score double, "
                "sell_through_score double, md_score double, total_score double, label string")
    return rescored.select("sheet_row", "dept_code", "option", "ros_score", "ros_margin_score",
                           "sell_through_score", "md_score", "total_score", "label")


def planner_edit_audit(spark, folder):
    """Which planner edits take effect in a scoring run, and why others do not."""
    sc, wh = _scoring(spark, folder), Warehouse(spark, folder)
    cutoffs = overrides.threshold_overrides(sc.class_threshold_table, sc.peer_threshold_table, wh.threshold_edits)
    return reviews.planner_edit_audit(sc.metrics, cutoffs, wh.raw("item_overrides"), wh.raw("threshold_edits"))


def hit_stock_gaps(spark, folder):
    """Selling weeks in which stores meant to carry a hit had none of it."""
    run = _run(spark, folder)
    hits = scoring_for(run).scored.where((F.col("label") == HIT) & ((F.col("week_start") != 0) | (F.col("week_end") != 0)))
    hits = hits.select(*OPTION_KEYS, "option_grade", "week_start", "week_end", "grade_ros", "grade_ros_value")
    facts = extracts.weekly_facts(run.wh, run.till_weekly, run.skus, run.comparable_stores, hits, run.p)
    return reviews.hit_stock_gaps(reviews.due_stores(hits, run.availability_long, run.store_grades), facts)


def scoring_scenarios(spark, folder):
    """Options that change label if one disputed choice in the scoring is made the other way."""
    return scenarios.label_moves(_run(spark, folder))


def early_hit_forecast(spark, folder):
    """Whether each option will be a hit, forecast from its first two selling weeks."""
    run = _run(spark, folder)
    early = materialize(forecast.early_figures(run.option_metrics, run.rollup), "early_figures")
    return forecast.train(early, scoring_for(run).scored, new_work_dir(spark, "hit_model"))
