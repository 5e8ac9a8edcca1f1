"""A scoring run: every intermediate of the pipeline, built lazily.

``ScoringRun`` wires the operators together.  Each property is a DataFrame
(nothing runs until an action), built once per run object, so a job that
asks for several outputs shares their common subplans.  All departments are
scored together; every group, window and join carries ``dept_code``.

Flow::

    till, stock -> till_weekly, weekly_inventory           (extract)
       sales_totals, promoted_sales, stores and options in scope  (small, saved once)
    -> grades, week keys, period types, stock flags        (enrichment)
    -> weekly_rollup -> windows, gated sales, sell-through (option-week grain)
    -> option_metrics                                      (option grain, checkpoint)
    -> tiers, cut-offs, scores, labels                     (scoring)
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, ScoringParams
from ..functions.columns import OPTION_KEYS, option_id
from ..operators import clean, enrich, extracts, metrics, scoring, windows
from ..session import materialize
from ..sources.tables import Warehouse


class ScoringRun:
    def __init__(self, wh: Warehouse, params: ScoringParams = DEFAULT_PARAMS,
                 inventory: DataFrame | None = None):
        """``inventory`` may be a previously written weekly extract; by default
        the extract is computed from the till and stock feeds."""
        self.wh = wh
        self.p = params
        self._inventory = inventory

    def variant(self, shared: list[str], **changes) -> ScoringRun:
        """The run with changed parameters, which reuses the steps named in ``shared``."""
        other = ScoringRun(self.wh, self.p.with_(**changes), self._inventory)
        # cached_property keeps what it has built under its own name.
        other.__dict__.update({name: getattr(self, name) for name in shared})
        return other

    # ---------------------------------------------------------- extracts
    @cached_property
    def bounds(self):
        return extracts.wh_dates(self.wh, self.p)

    @property
    def week_min(self):
        return self.bounds[2]

    @property
    def week_max(self):
        return self.bounds[3]

    @cached_property
    def calendar_weeks(self) -> DataFrame:
        return extracts.calendar_weeks(self.wh.calendar, self.p)

    @cached_property
    def period_bounds(self) -> DataFrame:
        return extracts.period_bounds(self.wh.calendar, self.p)

    @cached_property
    def week_labels(self) -> DataFrame:
        return extracts.week_labels(self.wh.calendar, self.p)

    @cached_property
    def skus(self) -> DataFrame:
        return self.wh.skus

    @cached_property
    def till_weekly(self) -> DataFrame:
        return materialize(extracts.till_weekly(self.wh, self.p), "till_weekly")

    # The three tables below, the extract and nothing else read the weekly till
    # rollup.  They and what follows from them are small, and most steps need them.
    @cached_property
    def sales_totals(self) -> DataFrame:
        return materialize(extracts.sku_store_totals(self.till_weekly), "sales_totals")

    @cached_property
    def promoted_sales(self) -> DataFrame:
        return materialize(extracts.promoted_sales(self.till_weekly, self.wh), "promoted_sales")

    @cached_property
    def comparable_stores(self) -> DataFrame:
        return materialize(extracts.comparable_stores(self.wh, self.sales_totals, self.p), "comparable_stores")

    @cached_property
    def qualifying_options(self) -> DataFrame:
        return materialize(extracts.qualifying_options(self.sales_totals, self.skus, self.p), "qualifying_options")

    @cached_property
    def store_dept_sales(self) -> DataFrame:
        return extracts.store_dept_sales(self.wh, self.sales_totals, self.skus,
                                         self.comparable_stores, self.p)

    @cached_property
    def weekly_inventory(self) -> DataFrame:
        """The store-week fact.  Not cut here: its one consumer in a run is the
        weekly rollup, which is cut, and the extract job writes it itself, so
        the largest intermediate is written once, not twice."""
        if self._inventory is not None:
            saved = extracts.in_departments(self._inventory, self.p)
            return saved.withColumn("option_id", option_id()).repartition("option_id")
        return extracts.weekly_inventory(
            self.wh, self.till_weekly, self.skus, self.comparable_stores,
            self.qualifying_options, self.p)

    @cached_property
    def option_master(self) -> DataFrame:
        return extracts.option_master(self.sales_totals, self.skus, self.qualifying_options,
                                      self.p)

    @cached_property
    def option_markdown(self) -> DataFrame:
        return extracts.option_markdown(self.wh, self.skus, self.qualifying_options, self.p)

    @cached_property
    def availability_wide(self) -> DataFrame:
        return extracts.availability_wide(self.wh, self.qualifying_options)

    @cached_property
    def promo_weeks(self) -> DataFrame:
        return extracts.promo_weeks(self.wh, self.promoted_sales, self.skus,
                                    self.qualifying_options, self.p)

    @cached_property
    def tv_promo_options(self) -> DataFrame:
        return extracts.tv_promo_options(self.wh, self.promoted_sales, self.skus,
                                         self.qualifying_options, self.p)

    @cached_property
    def subclass_option_totals(self) -> DataFrame:
        return extracts.subclass_option_totals(self.wh, self.sales_totals, self.skus, self.p)

    @cached_property
    def class_plan_actual(self) -> DataFrame:
        return extracts.class_plan_actual(self.wh, self.sales_totals, self.skus, self.p)

    # ------------------------------------------------------------- clean
    @cached_property
    def option_dedup(self) -> DataFrame:
        return materialize(clean.option_dedup(self.option_master), "option_dedup")

    @cached_property
    def option_grades(self) -> DataFrame:
        return clean.option_grades(self.option_dedup)

    @cached_property
    def availability_long(self) -> DataFrame:
        return clean.availability_long(self.availability_wide)

    # ------------------------------------------------------------ enrich
    @cached_property
    def store_grades(self) -> DataFrame:
        return materialize(enrich.store_grades(self.store_dept_sales, self.p), "store_grades")

    @cached_property
    def graded_inventory(self) -> DataFrame:
        return enrich.attach_store_grade(self.weekly_inventory, self.store_grades)

    @cached_property
    def keyed_inventory(self) -> DataFrame:
        return enrich.attach_week_key(self.graded_inventory, self.week_labels)

    @cached_property
    def expected_stores(self) -> DataFrame:
        return enrich.expected_stores(self.store_grades, self.availability_long,
                                      self.option_grades, self.p)

    @cached_property
    def coverage_thresholds(self) -> DataFrame:
        return materialize(enrich.coverage_thresholds(self.expected_stores,
                                                      self.option_grades, self.p), "coverage_thresholds")

    @cached_property
    def option_facts(self) -> DataFrame:
        return materialize(enrich.option_facts(self.option_dedup, self.promo_weeks), "option_facts")

    @cached_property
    def enriched_fact(self) -> DataFrame:
        """Store-week fact with unit price, period type and stock flags."""
        f = enrich.unit_price_columns(self.keyed_inventory)
        f = enrich.period_type_columns(f, self.option_facts, self.p)
        return enrich.stock_flag_columns(f, self.p)

    # ----------------------------------------------------------- windows
    @cached_property
    def option_constants(self) -> DataFrame:
        return self.coverage_thresholds

    @cached_property
    def rollup(self) -> DataFrame:
        r = windows.weekly_rollup(self.enriched_fact)
        return materialize(windows.with_constants(r, self.option_constants), "rollup")

    @cached_property
    def option_weeks(self) -> DataFrame:
        return windows.option_weeks(self.rollup)

    @cached_property
    def launch_weeks(self) -> DataFrame:
        return windows.launch_weeks(self.option_weeks)

    @cached_property
    def selling_windows(self) -> DataFrame:
        return materialize(windows.selling_windows(self.launch_weeks, self.option_dedup,
                                                   self.week_min, self.week_max, self.p), "selling_windows")

    @cached_property
    def window_week_stats(self) -> DataFrame:
        return windows.window_week_stats(self.option_weeks, self.selling_windows)

    @cached_property
    def gated_weekly_sales(self) -> DataFrame:
        return windows.gated_weekly_sales(self.rollup)

    # ----------------------------------------------------------- metrics
    @cached_property
    def option_totals(self) -> DataFrame:
        return metrics.option_totals(self.rollup, self.option_dedup, self.week_max)

    @cached_property
    def period_measures(self) -> DataFrame:
        return metrics.period_measures(self.option_totals, self.gated_weekly_sales,
                                       self.selling_windows)

    @cached_property
    def benchmark_grades(self) -> DataFrame:
        """Grades of the options that set promo factors and grade ratios."""
        if self.p.excluded_set_factors:
            return self.option_grades
        return extracts.semi_join(self.option_grades, metrics.included_options(
            self.option_totals, self.selling_windows, self.window_week_stats, self.tv_promo_options, self.p), OPTION_KEYS)

    @cached_property
    def grade_ratios(self) -> DataFrame:
        return metrics.grade_ratios(self.rollup, self.benchmark_grades, self.option_totals, self.p)

    @cached_property
    def promo_factor(self) -> DataFrame:
        return metrics.promo_factor(self.period_measures, self.benchmark_grades)

    @cached_property
    def option_metrics(self) -> DataFrame:
        """Every option-level figure plus the attributes scoring needs."""
        return materialize(metrics.option_metrics(
            self.option_totals, self.period_measures, self.selling_windows,
            self.window_week_stats, self.option_dedup, self.option_grades,
            self.grade_ratios, self.promo_factor, self.option_markdown,
            self.tv_promo_options, self.p), "option_metrics")

    # ----------------------------------------------------------- scoring
    @cached_property
    def class_tiers(self) -> DataFrame:
        return scoring.class_tiers(self.class_plan_actual)


class Scoring:
    """The scoring stage over option metrics and per-class plan figures.

    Used by a full run (over freshly computed or checkpointed metrics) and by
    planner rescoring (over edited metrics).
    """

    def __init__(self, option_metrics: DataFrame, class_plan_actual: DataFrame,
                 params: ScoringParams = DEFAULT_PARAMS):
        self.metrics = option_metrics
        self.p = params
        self.cpa = class_plan_actual

    @cached_property
    def class_tiers(self) -> DataFrame:
        return scoring.class_tiers(self.cpa)

    @cached_property
    def sell_through_tiers(self) -> DataFrame:
        return scoring.sell_through_tiers(self.cpa, self.p.hardline_plan)

    @cached_property
    def markdown_tiers(self) -> DataFrame:
        return scoring.markdown_tiers(self.cpa)

    @cached_property
    def peer_counts(self) -> DataFrame:
        return materialize(scoring.peer_counts(self.metrics, self.class_tiers), "peer_counts")

    @cached_property
    def ros_thresholds(self) -> DataFrame:
        return scoring.ros_thresholds(self.peer_counts)

    @cached_property
    def margin_thresholds(self) -> DataFrame:
        return scoring.margin_thresholds(self.peer_counts)

    @cached_property
    def sell_through_thresholds(self) -> DataFrame:
        return scoring.sell_through_thresholds(self.peer_counts, self.sell_through_tiers)

    @cached_property
    def markdown_thresholds(self) -> DataFrame:
        return scoring.markdown_thresholds(self.peer_counts, self.markdown_tiers)

    @cached_property
    def scored(self) -> DataFrame:
        return materialize(scoring.score_options(
            self.peer_counts, self.ros_thresholds, self.margin_thresholds,
            self.sell_through_thresholds, self.markdown_thresholds), "scored")

    @cached_property
    def class_threshold_table(self) -> DataFrame:
        return scoring.class_threshold_table(self.ros_thresholds, self.margin_thresholds)

    @cached_property
    def peer_threshold_table(self) -> DataFrame:
        return scoring.peer_threshold_table(self.sell_through_thresholds,
                                            self.markdown_thresholds)

    @cached_property
    def summary_hardline(self) -> DataFrame:
        return scoring.hardline_summary(self.scored)

    @cached_property
    def summary_clothing(self) -> DataFrame:
        return scoring.clothing_summary(self.scored)


def scoring_for(run: ScoringRun) -> Scoring:
    return Scoring(run.option_metrics, run.class_plan_actual, run.p)


__all__ = ["ScoringRun", "Scoring", "scoring_for", "OPTION_KEYS", "F"]
