"""Batch jobs: the weekly extract, the full scoring run and the two planner
rescoring runs.

Each job reads the warehouse (or a previous job's tables), writes its outputs
to a folder given by the caller and returns the paths it wrote.  Jobs hand
work to each other only through those tables:

* ``run_extract`` -> ``<out>`` weekly inventory, partitioned by department.
* ``run_scoring`` -> ``<out>/option_metrics`` (checkpoint, by department),
  ``<out>/class_plan`` (per-class plan figures, by department),
  ``<out>/summary_hardline``, ``<out>/summary_clothing``,
  ``<out>/class_thresholds``, ``<out>/peer_thresholds``.
* ``run_item_rescoring`` reads a scoring run's checkpoint and class plan,
  never the weekly fact.
* ``run_threshold_rescoring`` reads a scoring run's summaries and threshold
  tables only.

The outputs of a run go to a new folder below ``<out>``, and readers turn to it
once all are complete (``sources/versions.py``).  These four remove their intermediate
tables once their outputs are written.
"""

from __future__ import annotations

import os
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, ScoringParams
from ..functions.columns import is_hardline
from ..operators import extracts, overrides, scoring
from ..operators.metrics import CHECKPOINT_COLUMNS, OPTION_METRICS_COLUMNS
from ..session import materialize, temporary_work_dirs
from ..sources import versions
from ..sources.exports import typed_column
from ..sources.sinks import (publish_by_department, read_by_department, read_published, write_by_department,
                             write_csv_report, write_table)
from ..sources.tables import Warehouse
from .run import Scoring, ScoringRun

CLASS_PLAN_COLUMNS = ["dept_code", "class_name", "sales_retail_act", "markdown_act",
                      "sales_retail_ap", "markdown_ap", "inflows_act", "intake_ap"]


@temporary_work_dirs()
def run_extract(spark: SparkSession, warehouse: str, out_path: str,
                params: ScoringParams = DEFAULT_PARAMS, fmt: str = "parquet") -> str:
    """Write the weekly inventory extract, one partition per department.

    ``fmt="csv"`` writes gzip-compressed CSV with a header instead of Parquet,
    for teams that open the extract in spreadsheet tools.
    """
    run = ScoringRun(Warehouse(spark, warehouse), params)
    # Laid out by option already: each option's rows are in one file.
    return write_by_department(run.weekly_inventory.select(*extracts.WEEKLY_INVENTORY_COLUMNS), out_path,
                               sort_by=["pl_year", "pl_week", "plu", "colour", "store_number"], fmt=fmt,
                               departments=params.departments)


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet",
                 departments: list[str] | None = None) -> DataFrame:
    """The weekly extract, typed; with ``departments``, a missing one stops the read."""
    return read_by_department(spark, path, extracts.WEEKLY_INVENTORY_COLUMNS, fmt, departments)


RUN_TABLES = ["option_metrics", "class_plan", "summary_hardline", "summary_clothing",
              "class_thresholds", "peer_thresholds"]


def run_paths(spark: SparkSession, run_dir: str) -> dict[str, str]:
    """Where the tables of the latest complete run in ``run_dir`` lie.

    The folder of one version is a run too.
    """
    folders = versions.current(spark, run_dir).folders
    if folders is None:
        return {name: os.path.join(run_dir, name) for name in RUN_TABLES}
    return {name: os.path.join(run_dir, folder, name) for name, folder in folders.items()}


@contextmanager
def _new_version(spark: SparkSession, run_dir: str, names: list[str]):
    """Paths to write a run's tables to; readers turn to them after the block."""
    before, folder = versions.current(spark, run_dir), versions.new_folder()
    yield {name: os.path.join(run_dir, folder, name) for name in names}
    versions.switch(spark, run_dir, before, (before.folders or {}) | dict.fromkeys(names, folder))


def write_scoring_outputs(sc: Scoring, paths: dict[str, str]) -> None:
    write_table(sc.summary_hardline, paths["summary_hardline"])
    write_table(sc.summary_clothing, paths["summary_clothing"])
    write_table(sc.class_threshold_table, paths["class_thresholds"])
    write_table(sc.peer_threshold_table, paths["peer_thresholds"])


@temporary_work_dirs()
def run_scoring(spark: SparkSession, warehouse: str, out_dir: str,
                params: ScoringParams = DEFAULT_PARAMS,
                inventory_path: str | None = None,
                inventory_format: str = "parquet") -> dict[str, str]:
    """Full scoring run: metrics checkpoint, summaries and threshold tables.

    With ``inventory_path`` the run reads a written weekly extract instead of
    recomputing it from the till and stock feeds; when the run names its
    departments, each must be present in the extract.
    """
    wh = Warehouse(spark, warehouse)
    inventory = (read_extract(spark, inventory_path, inventory_format,
                              list(params.departments) if params.departments else None)
                 if inventory_path else None)
    run = ScoringRun(wh, params, inventory=inventory)
    metrics, class_plan = run.option_metrics.select(*CHECKPOINT_COLUMNS), run.class_plan_actual
    if params.departments and versions.current(spark, out_dir).folders is not None:
        # Departments out of scope keep what the last run saved for them.
        others = ~F.col("dept_code").isin(list(params.departments))
        saved_metrics, saved_plan = read_checkpoint(spark, out_dir)
        metrics = metrics.unionByName(saved_metrics.where(others))
        class_plan = class_plan.select(*CLASS_PLAN_COLUMNS).unionByName(saved_plan.where(others))
    with _new_version(spark, out_dir, RUN_TABLES) as paths:
        write_by_department(metrics, paths["option_metrics"])
        write_by_department(class_plan, paths["class_plan"])
        # Score from the saved checkpoint, exactly as a rescoring run will.
        sc = Scoring(read_by_department(spark, paths["option_metrics"], CHECKPOINT_COLUMNS),
                     read_by_department(spark, paths["class_plan"], CLASS_PLAN_COLUMNS), params)
        write_scoring_outputs(sc, paths)
    return paths


def read_checkpoint(spark: SparkSession, run_dir: str) -> tuple[DataFrame, DataFrame]:
    paths = run_paths(spark, run_dir)
    return (read_by_department(spark, paths["option_metrics"], CHECKPOINT_COLUMNS),
            read_by_department(spark, paths["class_plan"], CLASS_PLAN_COLUMNS))


@temporary_work_dirs()
def run_item_rescoring(spark: SparkSession, run_dir: str, item_edits: DataFrame,
                       out_dir: str) -> dict[str, str] | None:
    """Apply item exclusions and multi-flag clears to a saved run and rescore.

    Saved ROS, promo factor, grade ratios and windows are kept; cut-offs are
    re-ranked over the options still included.  Returns None, writing
    nothing, when the checkpoint or the edits are empty.  The checkpoint
    itself is never rewritten.
    """
    metrics, class_plan = read_checkpoint(spark, run_dir)
    if metrics.isEmpty() or item_edits.isEmpty():
        return None
    edited = overrides.item_overrides_apply(metrics, item_edits)
    with _new_version(spark, out_dir, RUN_TABLES[2:]) as paths:
        write_scoring_outputs(Scoring(edited, class_plan), paths)
    return paths


def read_summaries(spark: SparkSession, run_dir: str) -> tuple[DataFrame, DataFrame]:
    paths = run_paths(spark, run_dir)
    return (spark.read.parquet(paths["summary_hardline"]).select(*scoring.SUMMARY_HARDLINE),
            spark.read.parquet(paths["summary_clothing"]).select(*scoring.SUMMARY_CLOTHING))


def effective_thresholds(spark: SparkSession, run_dir: str,
                         threshold_edits: DataFrame) -> DataFrame:
    paths = run_paths(spark, run_dir)
    return overrides.threshold_overrides(spark.read.parquet(paths["class_thresholds"]),
                                         spark.read.parquet(paths["peer_thresholds"]),
                                         threshold_edits)


@temporary_work_dirs()
def run_threshold_rescoring(spark: SparkSession, run_dir: str, threshold_edits: DataFrame,
                            out_dir: str) -> dict[str, str]:
    """Apply manual cut-offs to a saved run's summaries and rescore without re-ranking."""
    hardline, clothing = read_summaries(spark, run_dir)
    effective = effective_thresholds(spark, run_dir, threshold_edits)
    with _new_version(spark, out_dir, ["summary_hardline", "summary_clothing"]) as paths:
        write_table(overrides.rescore_hardline(hardline, effective), paths["summary_hardline"])
        write_table(overrides.rescore_clothing(clothing, effective), paths["summary_clothing"])
    return paths


def rescore_planner_sheets(summary: DataFrame, class_sheet: DataFrame, peer_sheet: DataFrame,
                           out_path: str) -> DataFrame | None:
    """Rescore a planner's summary sheet, publish it as CSV and return it.

    The sheets themselves stay as they are.  Returns None, writing nothing, when
    the summary or both cut-off tables are empty.
    """
    if summary.isEmpty() or (class_sheet.isEmpty() and peer_sheet.isEmpty()):
        return None
    rescored = materialize(overrides.rescore_sheet(summary, class_sheet, peer_sheet), "planner_sheet")
    write_csv_report(rescored, out_path)
    return rescored


def rescore_published(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Rescore published summaries with the cut-offs as planners left them in the CSV reports.

    Takes the folder that ``publish_reports`` wrote.  Planners may have filled in
    ``*_man`` columns and added columns of their own to the summaries, which are kept in
    place.  Each summary with rows and a cut-off to go by is published again in
    place of the earlier one; other reports stay as they are.  Returns the rows of these
    summaries: dept_code, option, label_before, the new scores and label, and ``own``,
    a map of planners' columns.
    """
    def typed(report: DataFrame, keys: list[str]) -> DataFrame:
        return report.select(*[typed_column(c, "string" if c in keys else "double") for c in report.columns])

    classes = typed(read_published(spark, os.path.join(reports_dir, "class_cutoffs")), ["dept_code", "class_name"])
    peers = typed(read_published(spark, os.path.join(reports_dir, "peer_cutoffs")), ["dept_code", "peer_group"])
    scope = classes.select("dept_code").unionByName(peers.select("dept_code")).distinct()
    scores = ["ros_score", "ros_margin_score", "sell_through_score", "md_score", "total_score", "label"]
    measures = ["ros_value_final", "ros_margin_value", "avg_sell_through", "md_pct_sls"]
    results = []
    for division, columns in (("hardline", scoring.SUMMARY_HARDLINE), ("clothing", scoring.SUMMARY_CLOTHING)):
        path = os.path.join(reports_dir, f"summary_{division}")
        summary = read_published(spark, path).join(scope, "dept_code", "left_semi")
        # The rows as published, next to the figures that scoring needs as numbers.
        figures = summary.select(
            F.struct(*summary.columns).alias("published"), "dept_code", "option", "class_name", "merch_type",
            *[typed_column(m, "double") if m in summary.columns else F.lit(None).cast("double").alias(m)
              for m in measures])
        # Saved, as its files are about to be replaced.
        rescored = materialize(overrides.rescore_sheet(figures, classes, peers), "published_summary")
        departments = rescored.select("dept_code").distinct()
        report = rescored.select(*[F.col(c) if c in scores else F.col("published")[c].alias(c) for c in summary.columns])
        publish_by_department(report, departments, path)
        own = [x for c in summary.columns if c not in columns for x in (F.lit(c), F.col("published")[c])]
        results.append(rescored.select(
            "dept_code", "option", F.col("published.label").alias("label_before"), *scores,
            F.create_map(*own).cast("map<string,string>").alias("own")))
    return results[0].unionByName(results[1])


def publish_reports(spark: SparkSession, run_dir: str, departments: DataFrame, out_dir: str) -> DataFrame:
    """Publish a saved run as four CSV reports per department, below ``out_dir``.

    Returns dept_code, report and data_rows, the records read back.  Earlier
    reports of these departments are replaced, also when nothing is left.
    """
    paths = run_paths(spark, run_dir)
    hardline, clothing = read_summaries(spark, run_dir)
    departments = departments.select("dept_code").distinct()
    metrics = read_checkpoint(spark, run_dir)[0].select(*OPTION_METRICS_COLUMNS)
    published = [publish_by_department(report, scope, os.path.join(out_dir, name)).withColumn("report", F.lit(name))
                 for name, report, scope in (
                     ("metrics", metrics, departments),
                     ("class_cutoffs", spark.read.parquet(paths["class_thresholds"]), departments),
                     ("peer_cutoffs", spark.read.parquet(paths["peer_thresholds"]), departments))]
    # The divisions have summaries with different columns.
    for division, report, scope in (("hardline", hardline, is_hardline()), ("clothing", clothing, ~is_hardline())):
        done = publish_by_department(report, departments.where(scope), os.path.join(out_dir, f"summary_{division}"))
        published.append(done.withColumn("report", F.lit("summary")))
    return reduce(DataFrame.unionByName, published).select("dept_code", "report", "data_rows")


__all__ = ["run_extract", "run_scoring", "run_item_rescoring", "run_threshold_rescoring",
           "read_extract", "read_checkpoint", "read_summaries", "effective_thresholds",
           "rescore_planner_sheets", "publish_reports", "rescore_published", "F"]
