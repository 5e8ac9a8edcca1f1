"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from optiscore.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has columns a and b.  Returns node and root for every node with a
    link to another; the root itself is included.  Each pass ties every node's
    neighbours to the smallest among them, first the larger neighbours and then
    the smaller ones, which keeps the number of links from growing and ends, after
    a logarithmic number of passes, with one star per component.
    """
    def saved(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        table = materialize(pairs.where("a > b").distinct(), "links")
        state = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(state)

    pairs, state = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        pairs, after = saved(smaller)
        if after == state:
            roots = pairs.select("b").distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
        state = after
