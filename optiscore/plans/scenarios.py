"""What-if runs: how many options change label if one disputed choice is made the other way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import reviews
from .run import ScoringRun, scoring_for

FEED = ["bounds", "till_weekly", "sales_totals", "promoted_sales", "comparable_stores", "qualifying_options",
        "option_dedup"]
WINDOWS = [*FEED, "store_grades", "rollup", "selling_windows"]

# Each choice with the steps of the base run that it leaves as they are.
SCENARIOS = {
    "count_grading": ({"grading": "Count"}, FEED),
    "excluded_apart": ({"excluded_set_factors": False}, WINDOWS),
    "planned_markdown": ({"planned_markdown": True}, [*WINDOWS, "option_metrics"]),
    "hardline_plan": ({"hardline_plan": True}, [*WINDOWS, "option_metrics"]),
}


def label_moves(run: ScoringRun) -> DataFrame:
    """Options and sales value per scenario, department, label in ``run`` and label in the scenario."""
    before = scoring_for(run).scored
    moves = [reviews.label_moves(before, scoring_for(run.variant(shared, **changes)).scored)
             .select(F.lit(name).alias("scenario"), "*") for name, (changes, shared) in SCENARIOS.items()]
    return reduce(DataFrame.unionByName, moves)
