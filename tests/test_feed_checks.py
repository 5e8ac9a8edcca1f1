"""Load-health and master-data checks on rows made up for the tests."""

from optiscore.operators.clean import option_sku_conflicts
from optiscore.streaming.weekly_sales import reconcile


def test_conflicts_list_each_value_with_its_skus(spark):
    rows = [("d", 1, None, 1, "9.99", "1"), ("d", 1, None, 2, "9.99", None), ("d", 1, None, 2, "9.99", None),
            ("d", 1, None, 3, "10.99", "1"), ("d", 2, "Red", 4, "5.00", "2"), ("d", 2, " Red", 5, "6.00", "2")]
    skus = spark.createDataFrame(rows, "dept_code string, plu long, colour string, sku long, price string,"
                                       " store_grade string").selectExpr(
        "dept_code", "plu", "colour", "sku", "cast(price as decimal(18,2)) initial_retail_price", "store_grade")
    found = {(r.plu, r.attribute, r.value): r.sku_count for r in option_sku_conflicts(skus).collect()}
    assert found == {(1, "initial_retail_price", "9.99"): 2, (1, "initial_retail_price", "10.99"): 1,
                     (1, "store_grade", "1"): 2, (1, "store_grade", None): 1}


def test_a_lost_line_makes_its_week_differ(spark):
    schema = "pcal_week_key int, lines long, units long"
    batch = spark.createDataFrame([(1, 2, 5), (1, 1, -1), (2, 1, 1)], schema)
    streamed = spark.createDataFrame([(1, 3, 4), (3, 1, 1)], schema)
    found = {r.pcal_week_key: tuple(r)[1:] for r in reconcile(streamed, batch).collect()}
    assert found == {1: (3, 3, 4, 4, True), 2: (0, 1, 0, 1, False), 3: (1, 0, 1, 0, False)}
