"""Exact ranks within groups without sending a group to one task.

A window ``row_number() OVER (PARTITION BY group ORDER BY metric)`` sorts each
group inside a single task, so one class or peer group holding a large share
of all options becomes one long task.  ``rank_in_groups`` gives the same
ranks with work spread over many tasks:

1. range-partition the rows on (group, metric, ties) and sort each partition, so a
   large group spans several partitions in order;
2. number the rows of each partition (consecutive ids, one run per group);
3. count each group's rows per partition (a table of groups x partitions)
   and add up the rows in earlier partitions as the group's offset there;
4. rank = offset + position inside the partition.

The numbered rows are written below the shared checkpoint folder before they
are used twice, so the ids cannot change between the count and the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .joins import key_join


def rank_in_groups(df: DataFrame, group: list[str], metric: str, ties: list[str],
                   running: str | None = None) -> DataFrame:
    """df with ``_rank`` (1-based position in its group by ``metric`` descending,
    nulls last) and ``_n`` (rows in the group).

    Tied values are ranked by the columns ``ties``, which also spread a group of
    equal or missing values over several partitions.  With ``running``, ``_running``
    is that column's sum up to and including the row, and ``_total`` its sum over
    the group.
    """
    order = [F.col(metric).desc_nulls_last(), *ties]
    numbered = (df.repartitionByRange(*[F.col(g) for g in group], *order)
                .sortWithinPartitions(*group, *order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id()))
    numbered = materialize(numbered, "ranked")
    value = F.coalesce(running, F.lit(0)) if running else F.lit(0)
    per_part = (numbered.groupBy(*group, "_part")
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_row").alias("_first"), F.sum(value).alias("_sum")))
    earlier = (Window.partitionBy(*group).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    every = Window.partitionBy(*group)
    offsets = per_part.select(
        *group, "_part", "_first",
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_c").over(every).alias("_n"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(every).alias("_total"))
    ranked = (key_join(numbered, offsets, [*group, "_part"], "inner")
              .withColumn("_rank", F.col("_before") + F.col("_row") - F.col("_first") + 1))
    if running:
        # A window of one partition's share of the group.
        so_far = (Window.partitionBy(*group, "_part").orderBy("_row")
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = ranked.withColumn("_running", F.col("_sum_before") + F.sum(value).over(so_far))
    else:
        ranked = ranked.drop("_total")
    return ranked.drop("_part", "_row", "_first", "_before", "_sum_before")


def count_in_groups(df: DataFrame, group: list[str], condition, name: str) -> DataFrame:
    """df with ``name``: the number of rows of its group meeting ``condition``.

    An aggregate joined back, so the count is combined map-side instead of
    buffering each group in one task as an unordered window would.
    """
    counts = df.groupBy(*group).agg(F.count(F.when(condition, F.lit(1))).alias(name))
    return key_join(df, counts, group, "left")
