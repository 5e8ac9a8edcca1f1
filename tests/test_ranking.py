"""Distributed group ranks agree with a plain sort of each group."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from optiscore.operators.ranking import count_in_groups, rank_in_groups


def _skewed_rows():
    rng = random.Random(7)
    rows = []
    # One group holds three quarters of the rows; values repeat (ties) and
    # some are missing.  A null group key is a group of its own.
    for group, size in (("A", 1500), ("B", 400), (None, 100), ("C", 1)):
        for i in range(size):
            v = None if rng.random() < 0.05 else float(rng.randint(0, 50))
            rows.append(("d1", group, v, i % 3 == 0))
    return rows


def test_ranks_match_a_sort_of_each_group(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = _skewed_rows()
        df = spark.createDataFrame(rows, "dept string, grp string, v double, flag boolean")
        ranked = rank_in_groups(df, ["dept", "grp"], "v", ["flag"])
        parts = df.repartitionByRange(8, "dept", "grp", F.col("v").desc_nulls_last())
        assert parts.select(F.spark_partition_id()).distinct().count() > 2
        got = defaultdict(list)
        for r in ranked.collect():
            got[(r["dept"], r["grp"])].append((r["_rank"], r["v"], r["_n"]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = defaultdict(list)
    for d, g, v, _ in rows:
        want[(d, g)].append(v)
    assert set(got) == set(want)
    for key, values in want.items():
        ordered = sorted(values, key=lambda x: (x is None, -(x or 0.0)))
        by_rank = sorted(got[key])
        assert [r for r, _, _ in by_rank] == list(range(1, len(values) + 1))
        assert [v for _, v, _ in by_rank] == ordered
        assert {n for _, _, n in by_rank} == {len(values)}


def test_group_counts_match_a_count_of_each_group(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "dept string, grp string, v double, flag boolean")
    counted = count_in_groups(df, ["dept", "grp"], F.col("flag"), "n_flag")
    assert counted.count() == len(rows)
    want = defaultdict(int)
    for d, g, _, flag in rows:
        want[(d, g)] += int(flag)
    got = {(r["dept"], r["grp"]): r["n_flag"] for r in counted.distinct().select("dept", "grp", "n_flag").collect()}
    assert got == dict(want)
