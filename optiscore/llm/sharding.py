"""Shuffled shards without a shuffle table.

Rows get gapless global numbers in key order; a keyed Feistel permutation of
those numbers gives every row its place in a reproducible random order.  Shard
and slot follow from the place by arithmetic, so any row's home can be computed
again from its number alone, and shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from optiscore.session import materialize

ROUNDS = 6
# A walk outside the table takes fewer steps than the square root of its rows;
# beyond 4,096 rows, 64 steps in a row outside it have a chance below 1e-100.
WALK_STEPS = 64


def number_rows(df: DataFrame, order: list[str], name: str = "row") -> DataFrame:
    """Save df and number its rows 0, 1, 2, ... in the given order.

    Rows are range-partitioned and sorted; only one count per partition is
    summed up, so no task ever sees the whole table.  Rows that tie in every
    order column may take each other's number.
    """
    sorted_rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_at", F.monotonically_increasing_id()))
    saved = materialize(sorted_rows, "numbered").withColumn("_part", F.shiftright("_at", 33))
    # One row per partition: small however large the table is.
    sizes = saved.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (saved.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_start", "_at"))


def permuted(row: str, n_rows: int, seed: int) -> Column:
    """Place of row number ``row`` in a random order of 0 .. n_rows - 1.

    The numbers form a grid of wide x high cells, the smallest near-square one
    that holds them all.  Each round shifts one coordinate by a hash of the
    other, which can be undone, so no two rows share a place.  Places beyond
    the last row are permuted again until they fall inside (cycle walking).
    """
    wide = max(1, math.isqrt(max(n_rows, 1) - 1) + 1)
    high = max(1, -(-n_rows // wide))

    def shuffle(value: str) -> str:
        rounds = ", ".join(str(i) for i in range(ROUNDS))
        return (f"aggregate(array({rounds}), {value}, (x, i) -> if(i % 2 = 0,"
                f" ((x div {wide} + pmod(xxhash64(x % {wide}, i, {seed}L), {high}L)) % {high}L) * {wide}L + x % {wide}L,"
                f" (x div {wide}) * {wide}L + (x % {wide} + pmod(xxhash64(x div {wide}, i, {seed}L), {wide}L)) % {wide}L))")

    walk = (f"aggregate(sequence(1, {WALK_STEPS}), {shuffle(row)},"
            f" (v, step) -> if(v < {n_rows}L, v, {shuffle('v')}))")
    return F.expr(walk)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 17, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Shard and slot of every row of ``docs``, with its size and checksum.

    Returns key, size (UTF-8 bytes of the text plus 16), text_crc32, place,
    shard (0 .. n_shards - 1) and slot (0, 1, 2, ... within the shard).  A null
    text counts as empty; repeated rows each get a place of their own; an empty
    table gives an empty result.  The text itself is never shuffled.
    """
    slim = docs.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"))
    numbered = number_rows(slim, ["key", "text_crc32", "size"])
    n_rows = numbered.count()
    return (numbered.withColumn("place", permuted("row", n_rows, seed))
            .select(F.col("key").alias(key), "size", "text_crc32", "place",
                    (F.col("place") % n_shards).cast("int").alias("shard"),
                    F.expr(f"place div {n_shards}").alias("slot")))
