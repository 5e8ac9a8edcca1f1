"""Run parameters for assortment scoring.

Every parameter of a scoring run lives in one frozen dataclass so a run is
reproducible from its arguments alone.  Defaults are the planning team's
standard settings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ScoringParams:
    # Scope: inclusive range of consecutive planning week keys and the
    # departments to score (None = every department in the product table).
    start_week: int = 1001
    end_week: int = 1078
    departments: tuple[str, ...] | None = None

    # An option enters the run if its period unit sales are strictly above this.
    min_units: int = 100

    # Store grading: "Count" ranks stores by position, anything else by
    # cumulative share of sales value.  g3 and g2 are the cumulative cut-offs
    # and double as the share of stores a grade-3 / grade-2 option should reach.
    grading: str = "Value"
    g2: float = 0.7
    g3: float = 0.4

    # A store is "in stock" if it sold something or holds more than this.
    min_store_stock: int = 10
    # Share of expected stores that starts the selling window, and that makes
    # a window week count.
    launch_share: float = 0.6
    week_share: float = 0.35
    # Window length in weeks for merch groups E, W and every other non-Y group.
    e_weeks: int = 6
    w_weeks: int = 10
    s_weeks: int = 13
    # Grade-1 options with at least this many units set the grade ratios.
    benchmark_units: int = 1000

    # A unit price below this share of the initial price marks a Markdown week.
    regular_price_share: float = 0.85
    # An option whose effective weeks are at most this share of its window is
    # left out of setting cut-offs.
    effective_share: float = 0.4

    # Choices that planners dispute; ``plans/scenarios.py`` shows what each one moves.
    # Whether options that are left out of setting cut-offs still set promo factors
    # and grade ratios.
    excluded_set_factors: bool = True
    # Whether planned markdown is the plan's own figure instead of actual markdown.
    planned_markdown: bool = False
    # Whether hardline departments are compared with plan as their classes are.
    hardline_plan: bool = False

    def with_(self, **changes) -> "ScoringParams":
        return replace(self, **changes)


DEFAULT_PARAMS = ScoringParams()

# Planner promotion types that make a Promo week, and the type that marks a
# TV-supported promotion (which removes an option from setting cut-offs).
PROMO_TYPES = ("HSP", "P", "PW")
TV_PROMO_TYPE = "TV"

# Labels, best first.
HIT, MID, KIT = "01_HIT", "02_MID", "03_KIT"
