"""Joins on option keys where a null colour is a real key value.

SQL equality never matches nulls, but a product without a colour is still an
option, so option keys are compared with null-safe equality.  The right side's
key columns are renamed first; the join stays an equi-join (Spark plans
null-safe equality as a hash or sort-merge key) and never becomes ambiguous
when both sides derive from the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with nulls matching nulls; the result keeps left's keys."""
    tag = "__rk_"
    others = [c for c in right.columns if c not in keys]
    r = right.select(*[F.col(k).alias(tag + k) for k in keys], *others)
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(tag + k)) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return out
    return out.drop(*[tag + k for k in keys])
