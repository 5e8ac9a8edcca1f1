"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Division never raises: a zero divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import HIT, KIT, MID

OPTION_KEYS = ["dept_code", "plu", "colour"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den as double; null when den is 0 or either side is null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_zero_if_both_zero(num, den) -> Column:
    """num / den, 0 when both are 0, null when only den is 0."""
    n, d = col(num), col(den)
    return F.when((n == 0) & (d == 0), F.lit(0.0)).otherwise(ratio(n, d))


def zero_if_null(c, type_name: str | None = None) -> Column:
    c = col(c)
    zero = F.lit(0) if type_name is None else F.lit(0).cast(type_name)
    return F.coalesce(c, zero)


def option_key(plu="plu", colour="colour") -> Column:
    """Text key of an option: the PLU, a space, and the colour as stored.

    A null colour leaves the PLU text alone.
    """
    return F.concat_ws(" ", col(plu).cast("string"), col(colour))


def option_id() -> Column:
    """One text that names an option within all departments and is never null.

    Tables that share it are joined on it alone, whatever else they hold, so that the
    weekly fact is laid out by it once.
    """
    return F.concat_ws(" ", "dept_code", option_key())


def multi_flag(colour="colour") -> Column:
    """1 for colours starting with the five characters 'Multi' (case-sensitive)."""
    return F.when(col(colour).startswith("Multi"), F.lit(1)).otherwise(F.lit(0))


def clean_grade(grade_text="store_grade") -> Column:
    """Option grade: text '1', '2', '3' to that integer, anything else 0."""
    g = col(grade_text)
    return F.when(g.isin("1", "2", "3"), g.cast("int")).otherwise(F.lit(0))


def is_hardline(dept_code="dept_code") -> Column:
    """Hardline departments have '2' as third character of their code."""
    return F.substring(col(dept_code), 3, 1) == F.lit("2")


def score_against(value, cuts: list[Column], points: list[float]) -> Column:
    """First cut-off reached (value >= cut) gives its points, otherwise 0.

    Null cut-offs are never reached.  When every cut-off is null the score is
    null (a group without cut-offs cannot score).
    """
    v = col(value)
    expr = None
    for cut, pts in zip(cuts, points):
        cond = cut.isNotNull() & v.isNotNull() & (v >= cut)
        expr = F.when(cond, F.lit(float(pts))) if expr is None else expr.when(cond, F.lit(float(pts)))
    expr = expr.otherwise(F.lit(0.0))
    flags = [c.isNotNull().cast("int") for c in cuts]
    any_cut = (F.greatest(*flags) if len(flags) > 1 else flags[0]) == 1
    return F.when(any_cut, expr).otherwise(F.lit(None).cast("double"))


def hardline_label(total, merch_type) -> Column:
    t = col(total)
    hit_line = F.when(col(merch_type) == F.lit("Y"), F.lit(2.5)).otherwise(F.lit(3.0))
    return (F.when(t.isNotNull() & (t >= hit_line), F.lit(HIT))
            .when(t.isNotNull() & (t >= 1.5), F.lit(MID))
            .otherwise(F.lit(KIT)))


def clothing_label(total) -> Column:
    t = col(total)
    return (F.when(t.isNotNull() & (t > 2), F.lit(HIT))
            .when(t.isNotNull() & (t > 1), F.lit(MID))
            .otherwise(F.lit(KIT)))


def hardline_total(ros, margin, st, merch_type) -> Column:
    """ROS + margin + sell-through score; sell-through left out for merch type Y."""
    base = col(ros) + col(margin)
    return F.when(col(merch_type) == F.lit("Y"), base).otherwise(base + col(st))


def clothing_total(ros, md, st) -> Column:
    return col(ros) + col(md) + col(st)


def exact_avg(c) -> Column:
    """Mean of a double column that does not depend on row order.

    Values are summed as decimal(38,18), which is exact and associative, so
    the result is the same however Spark splits and merges partial sums.
    """
    v = col(c).cast("decimal(38,18)")
    return (F.sum(v) / F.count(v)).cast("double")
