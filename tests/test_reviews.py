"""Reviews, planner sheets and published reports, on rows made up for the tests
and on the smallest sample warehouse."""

import os
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from optiscore import session
from optiscore.config import DEFAULT_PARAMS
from optiscore.operators import enrich, extracts, reviews
from optiscore.operators.overrides import rescore_sheet
from optiscore.plans import jobs, queries
from optiscore.sources.sinks import CSV_REPORT_READ, publish_by_department
from optiscore.sources.tables import REQUIRED_COLUMNS, Warehouse, table_path


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Plans as for tables that are too large to broadcast, with 50 rows a task."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shuffles(df, capsys, column):
    """In how many parts the plan shuffles by a column first, once for each shuffle."""
    capsys.readouterr()
    df.explain()
    return [int(n) for n in re.findall(rf"hashpartitioning\({column}#[^)]*, (\d+)\)", capsys.readouterr().out)]


def sheet(spark, name, *rows):
    """Rows given as dictionaries; what they leave out is null."""
    columns = REQUIRED_COLUMNS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows],
                                 ", ".join(f"{c} {t}" for c, t in columns.items()))


def test_only_changed_labels_are_reported(spark):
    schema = "dept_code string, class_name string, option string, label string, total_score double"
    before = spark.createDataFrame([("d", "old", "1 Red", "01_HIT", 3.0), ("d", "c", "2", "02_MID", 2.0),
                                    ("d", "c", "3", "03_KIT", 0.0)], schema)
    after = spark.createDataFrame([("d", "new", "1 Red", "03_KIT", None), ("d", "c", "2", "02_MID", 1.5),
                                   ("d", "c", "3 ", "01_HIT", 3.0)], schema)
    assert [tuple(r) for r in reviews.label_drift(before, after).collect()] == [
        ("d", "new", "1 Red", "01_HIT", "03_KIT", 3.0, None)]
    assert reviews.label_drift(after, after).count() == 0


def test_store_attributes_are_those_of_the_day(spark):
    stores = spark.createDataFrame([(1, "A", "big"), (2, "A", "big")],
                                   "store_number int, store_company string, store_format string")
    history = sheet(spark, "store_history", *[
        {"change_id": i, "store_number": 1, "store_company": c, "store_format": "small", "valid_from": date(2024, 1, d)}
        for i, c, d in ((5, "B", 2), (4, "C", 2), (1, "D", 1), (9, "E", 4))])
    rows = reviews.store_attributes(stores, history, date(2024, 1, 3)).collect()
    assert {r.store_number: (r.company, r.format) for r in rows} == {1: ("B", "small"), 2: ("A", "big")}


def test_unchanged_grades_do_not_move(spark):
    schema = "dept_code string, store_number int, store_grade int"
    one = spark.createDataFrame([("d", 1, 3), ("d", 2, 1)], schema)
    two = spark.createDataFrame([("d", 1, 3), ("e", 2, 1)], schema)
    stores = spark.createDataFrame([(1, "A", "big"), (2, "A", "big")], "store_number int, company string, format string")
    rows = reviews.store_grade_moves(one, two, stores, stores).collect()
    assert {tuple(r)[:5] for r in rows} == {("d", 1, 3, 3, False), ("d", 2, 1, 0, True), ("e", 2, 0, 1, True)}
    assert {tuple(r)[5:] for r in rows} == {("A", "A", "big", "big")}


def test_filled_cut_offs_decide_the_planners_sheet(spark):
    nan = float("nan")
    summary = sheet(
        spark, "planner_summary",
        {"sheet_row": 1, "dept_code": "1-2", "class_name": "c", "option": "a", "ros_value_final": 6.0,
         "ros_margin_value": 1.0, "avg_sell_through": 0.5},
        {"sheet_row": 2, "dept_code": "1-2", "class_name": "c", "option": "a", "merch_type": "Y",
         "ros_value_final": nan, "ros_margin_value": 9.0},
        {"sheet_row": 3, "dept_code": "1-1", "class_name": "c", "option": "b", "ros_value_final": 6.0,
         "avg_sell_through": 0.5, "md_pct_sls": 0.3})
    tiers = {"ros_v_tier1": 9.0, "ros_v_tier2": 5.0, "ros_m_tier1": 8.0, "ros_m_tier2": nan, "ros_m_tier3": 1.0}
    classes = sheet(
        spark, "class_cutoff_sheet",
        {"cutoff_row": 1, "dept_code": "1-2", "class_name": "c", "ros_v_tier1": 0.0},
        {"cutoff_row": 2, "dept_code": "1-2", "class_name": "c", **tiers, "ros_v_tier1_man": 6.0},
        {"cutoff_row": 3, "dept_code": "1-1", "class_name": "c", **tiers, "ros_v_tier1_man": -1.0})
    peers = sheet(spark, "peer_cutoff_sheet", *[
        {"cutoff_row": i, "dept_code": d, "peer_group": "NonY", "st_tier1": 0.9, "st_tier2": 0.6, "st_tier2_man": 0.5,
         "md_tier1": 0.2} for i, d in enumerate(("1-2", "1-1"))])
    rows = {r.sheet_row: r for r in rescore_sheet(summary, classes, peers).collect()}

    def scores(r):
        return r.ros_score, r.ros_margin_score, r.sell_through_score, r.md_score, r.total_score, r.label

    assert scores(rows[1]) == (1.5, 0.5, 0.5, None, 2.5, "02_MID")
    assert scores(rows[2]) == (0.0, 1.5, 0.0, None, 1.5, "02_MID")
    assert scores(rows[3]) == (0.5, None, 0.5, 1.0, 2.0, "02_MID")


def test_nothing_is_published_without_cut_offs(spark, tmp_out):
    summary = sheet(spark, "planner_summary", {"sheet_row": 1})
    none = sheet(spark, "class_cutoff_sheet"), sheet(spark, "peer_cutoff_sheet")
    out = os.path.join(tmp_out, "sheet")
    assert jobs.rescore_planner_sheets(summary, *none, out) is None and not os.path.exists(out)


def test_published_reports_keep_values_and_are_replaced(spark, tmp_out):
    values = ['a,b', ' 5"" x ', 'two\nlines', 'two\r\nlines', 'é', None, '', '#', '\\', 'tail\\"', ' ']
    report = spark.createDataFrame([("1-1-1", i, v) for i, v in enumerate(values)], "dept_code string, n int, v string")
    departments = spark.createDataFrame([("1-1-1",), ("1-1-2",)], "dept_code string")
    out = os.path.join(tmp_out, "report")
    counts = publish_by_department(report, departments, out).collect()
    assert {tuple(r) for r in counts} == {("1-1-1", len(values)), ("1-1-2", 0)}
    back = (spark.read.schema("dept_code string, n int, v string").options(**CSV_REPORT_READ)
            .csv(os.path.join(out, "department=1-1-1")))
    assert {r.n: r.v for r in back.collect()} == dict(enumerate(values))
    empty = [f for f in os.listdir(os.path.join(out, "department=1-1-2")) if f.endswith(".csv")]
    with open(os.path.join(out, "department=1-1-2", empty[0])) as file:
        assert len(empty) == 1 and file.read() == "dept_code,n,v\n"
    again = publish_by_department(report.limit(0), departments.where("dept_code = '1-1-1'"), out).collect()
    assert [tuple(r) for r in again] == [("1-1-1", 0)]


def test_every_till_line_has_one_fate(spark, sample):
    rows = queries.sales_scoring_coverage(spark, sample).collect()
    till = spark.read.parquet(os.path.join(sample, "till_sales.parquet"))
    assert sum(r.lines for r in rows) == till.select("line_id").distinct().count()
    totals = queries.weekly_inventory(spark, sample).groupBy("dept_code").agg(
        F.sum("sales_units").alias("units"), F.sum("sales_value").alias("value")).collect()
    scored = {r.dept_code: (r.units, r.retail_value) for r in rows if r.fate == "scored"}
    assert scored and scored == {r.dept_code: (r.units, r.value) for r in totals if r.units is not None}


def test_price_cuts_are_not_sent_to_every_executor(spark, sample, capsys):
    queries.markdown_response(spark, sample).explain()
    joins = [x for x in capsys.readouterr().out.split("\n") if "Join" in x and "store_number" in x]
    assert joins and all("SortMergeJoin" in x for x in joins)


def test_cuts_meet_the_sales_of_exactly_four_weeks_on_each_side(spark, tmp_out):
    days = [date(2026, 1, 1) + timedelta(i) for i in range(140)]
    place = {"sku": 1, "store_number": 1}
    # Cuts: too early, on the first possible day, two in one span of four weeks, on the last day, too late.
    tables = {
        "calendar_days": [{"cal_date": d, "pcal_week_key": 1001} for d in days],
        "till_sales": [place | {"line_id": i, "sale_date": d, "units": 1, "net_value": Decimal(1)}
                       for i, d in enumerate(days)],
        "price_changes": [place | {"effective_date": days[i], "change_type": "HO", "old_price": Decimal(9),
                                   "new_price": Decimal(5)} for i in (27, 28, 57, 60, 112, 113)]}
    for name, rows in tables.items():
        sheet(spark, name, *rows).write.parquet(table_path(tmp_out, name))
    skus = sheet(spark, "product_skus", {"sku": 1, "dept_code": "d", "plu": 10})
    row, = reviews.markdown_response(Warehouse(spark, tmp_out), skus, DEFAULT_PARAMS).collect()
    assert (row.cuts, row.units_before, row.units_after, row.net_before) == (4, 112, 112, 112)


def test_tasks_of_the_coverage_get_a_bounded_number_of_lines(spark, sample, monkeypatch, capsys):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    wh = Warehouse(spark, sample)
    none = spark.createDataFrame([], "dept_code string, plu long, colour string, store_number int, pl_year int, pl_week int")
    reviews.sales_scoring_coverage(wh, wh.skus, none, none, none, DEFAULT_PARAMS).explain()
    n = 1 + wh.till.count() // 50
    assert n > 20 and f", {n}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_tasks_of_the_weekly_rollup_get_a_bounded_number_of_lines(spark, sample, monkeypatch, capsys):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    wh = Warehouse(spark, sample)
    extracts.till_weekly(wh, DEFAULT_PARAMS).explain()
    n = 1 + wh.till.count() // 50
    assert n > 20 and f", {n}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_tasks_of_the_store_totals_get_a_bounded_number_of_weeks(spark, monkeypatch, capsys):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    weeks = spark.range(2000).selectExpr(
        "id % 10 AS sku", "int(id % 4) AS store_number", "1L AS units",
        *[f"CAST(id AS decimal(28,2)) AS {v}" for v in ("retail_value", "net_value", "margin_value")])
    totals = extracts.sku_store_totals(weeks)
    totals.explain()
    assert ", 41), REPARTITION_BY_NUM" in capsys.readouterr().out
    found = {(r.sku, r.store_number): (r.units, r.retail_value) for r in totals.collect()}
    assert len(found) == 20 and found[3, 1] == (100, sum(i for i in range(2000) if i % 10 == 3 and i % 4 == 1))


def test_tasks_of_the_weekly_stock_get_a_bounded_number_of_counts(spark, tmp_out, monkeypatch, capsys):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    monday, week = date(2025, 6, 2), DEFAULT_PARAMS.start_week
    days = [{"cal_date": monday + timedelta(d), "pcal_week_key": week} for d in range(7)]
    # Two counts in the week for each of 500 SKUs; the later one holds.
    counts = [{"sku": sku, "store_number": 1, "snapshot_date": monday + timedelta(d),
               "snapshot_ts": datetime(2025, 6, 2 + d, 12), "stock_units": sku + d, "stock_value": Decimal(d)}
              for sku in range(500) for d in (5, 2)]
    sheet(spark, "calendar_days", *days).write.parquet(table_path(tmp_out, "calendar_days"))
    sheet(spark, "stock_snapshots", *counts).write.parquet(table_path(tmp_out, "stock_snapshots"))
    weekly = extracts.stock_weekly(Warehouse(spark, tmp_out), DEFAULT_PARAMS)
    weekly.explain()
    assert ", 21), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted((r.sku, r.stock_units, r.stock_value) for r in weekly.collect()) == [(s, s + 5, 5) for s in range(500)]


def test_tasks_that_look_up_products_get_a_bounded_number_of_weeks(spark, tmp_out, large_tables, capsys):
    monday, week = date(2025, 6, 2), DEFAULT_PARAMS.start_week
    tables = {"calendar_days": [{"cal_date": monday, "pcal_week_key": week}],
              "stock_snapshots": [{"sku": sku, "store_number": sku % 2, "snapshot_date": monday, "stock_units": 3,
                                   "snapshot_ts": datetime(2025, 6, 2, 12)} for sku in range(500)],
              # Two SKUs for each option, each of them sent twice.
              "product_skus": [{"sku": sku, "dept_code": "d", "plu": sku // 4} for sku in range(500)] * 2}
    for name, rows in tables.items():
        sheet(spark, name, *rows).write.parquet(table_path(tmp_out, name))
    wh = Warehouse(spark, tmp_out)
    sales = spark.range(500).selectExpr(
        "id AS sku", "int(id % 2) AS store_number", f"{week} AS pcal_week_key", "2L AS units",
        "CAST(id AS decimal(28,2)) AS retail_value", "CAST(1 AS decimal(28,2)) AS margin_value")
    options = wh.skus.where("plu < 100").select("dept_code", "plu", "colour").distinct()
    stores = spark.createDataFrame([(1,)], "store_number int")
    facts = extracts.weekly_facts(wh, sales, wh.skus, stores, options, DEFAULT_PARAMS)
    # Weeks and products meet in 21 parts; only products are shuffled in fewer, to drop copies.
    assert sorted(shuffles(facts, capsys, "sku"))[-2:] == [21, 21]
    assert shuffles(facts, capsys, "store_number") == []
    assert sorted((r.plu, r.store_number, r.sales_units, r.sales_value, r.stock_units) for r in facts.collect()) == [
        (p, 1, 4, 8 * p + 4, 6) for p in range(100)]


def test_store_grades_leave_the_weekly_fact_laid_out_by_option(spark, large_tables, capsys):
    weekly = spark.range(100).selectExpr("string(id % 5) AS option_id", "string(id div 100) AS dept_code",
                                          "int(id % 3) AS store_number")
    grades = spark.createDataFrame([("0", 1, 3, "A"), ("0", 2, 1, "B")],
                                   "dept_code string, store_number int, store_grade int, store_company string")
    graded = enrich.attach_store_grade(weekly.repartition(30, "option_id"), grades)
    assert shuffles(graded, capsys, "option_id") == [30] and shuffles(graded, capsys, "dept_code") == []
    assert {tuple(r) for r in graded.select("store_number", "store_grade", "store_company").collect()} == {
        (0, 0, None), (1, 3, "A"), (2, 1, "B")}


def test_tasks_of_the_department_sales_get_a_bounded_number_of_totals(spark, tmp_out, large_tables, capsys):
    sheet(spark, "product_skus", *[{"sku": sku, "dept_code": "de"[sku % 2]} for sku in range(500)] * 2).write.parquet(
        table_path(tmp_out, "product_skus"))
    sheet(spark, "store_master", *[{"store_number": s, "store_company": "A"} for s in range(4)]).write.parquet(
        table_path(tmp_out, "store_master"))
    wh = Warehouse(spark, tmp_out)
    totals = spark.range(2000).selectExpr("id % 500 AS sku", "int(id / 500) AS store_number", "CAST(1 AS decimal(28,2)) AS retail_value")
    sales = extracts.store_dept_sales(wh, totals, wh.skus, wh.stores.where("store_number > 1"), DEFAULT_PARAMS)
    assert sorted(shuffles(sales, capsys, "sku"))[-2:] == [41, 41]
    assert {tuple(r) for r in sales.collect()} == {(d, s, "A", 250) for d in "de" for s in (2, 3)}


def test_every_planner_edit_is_accounted_for(spark):
    options = spark.createDataFrame([("d", "10 Red"), ("d", "10 red"), ("e", "10 Blue"), ("d", "11 Red")],
                                    "dept_code string, option string")
    cells = spark.createDataFrame([("d", "class", "Mugs", "ROS_V", 1), ("d", "class", "Mugs", "ROS_V", 2)],
                                  "dept_code string, edit_level string, group_key string, metric string, tier int")
    day = [datetime(2026, 1, d) for d in (1, 2)]
    items = spark.createDataFrame(
        [("d", o, e, m, str(i), day[0]) for i, (o, e, m) in enumerate([
            ("10 Red", 1, None), ("10 Red", None, 0), ("11 Red", 0, 1), ("11 Red", None, None), (" 10 RED ", 1, 1),
            ("10 Blue", 1, 1), ("11 Red", 0, 0)])],
        "dept_code string, option string, item_exclusion int, multi_overwrite int, planner string, edited_at timestamp")
    cutoffs = spark.createDataFrame(
        [(i, "d", "class", g, "ROS_V", t, v, str(i), d) for i, (g, t, v, d) in enumerate([
            ("Mugs", 1, 5.0, day[0]), ("Mugs", 1, -1.0, day[1]), ("Mugs", 2, 0.0, day[0]), ("mugs ", 2, 1.0, day[0]),
            ("mugs", 3, 1.0, day[0])])],
        "edit_id long, dept_code string, edit_level string, group_key string, metric string, tier int, "
        "manual_value double, planner string, edited_at timestamp")
    rows = reviews.planner_edit_audit(options, cells, items, cutoffs).collect()
    assert sorted((r.source, r.planner, r.effect, r.suggestion) for r in rows) == [
        ("cutoff", "0", "replaced", None), ("cutoff", "1", "no_value", None), ("cutoff", "2", "used", None),
        ("cutoff", "3", "no_target", "Mugs"), ("cutoff", "4", "no_target", None),
        ("item", "0", "used", None), ("item", "1", "used", None), ("item", "2", "no_value", None),
        ("item", "3", "no_value", None), ("item", "4", "no_target", "10 Red"), ("item", "5", "no_target", None),
        ("item", "6", "used", None)]


def test_gaps_of_hits_by_store(spark):
    hits = spark.createDataFrame([("d", 10, None, 2, 1005, 1008, 1.5, None)],
                                 "dept_code string, plu long, colour string, option_grade int, week_start int, "
                                 "week_end int, grade_ros double, grade_ros_value double")
    offered = spark.createDataFrame([(10, None, "AAA", 1), (10, None, "BBB", 0), (10, "", "BBB", 1)],
                                    "plu long, colour string, store_company string, available int")
    grades = spark.createDataFrame([("d", 1, "AAA", 3), ("d", 2, "AAA", 2), ("d", 3, "AAA", 1), ("d", 4, "BBB", 3),
                                    ("d", 5, "AAA", 2), ("e", 6, "AAA", 3)],
                                   "dept_code string, store_number int, store_company string, store_grade int")
    facts = [(1, 1004, None, 0, 1), (1, 1005, 2, None, 0), (1, 1006, None, 0, 1), (1, 1007, 0, -3, 2), (1, 1009, None, 0, 1),
             *[(2, week, None, 4, 1) for week in range(1005, 1009)], (3, 1005, None, 0, 1)]
    facts = spark.createDataFrame([("d", 10, None, *f) for f in facts],
                                  "dept_code string, plu long, colour string, store_number int, pcal_week_key int, "
                                  "sales_units long, stock_units long, stock_rows long")
    rows = reviews.hit_stock_gaps(reviews.due_stores(hits, offered, grades), facts).collect()
    assert sorted(tuple(r)[3:] for r in rows) == [(1, 1, 2, 1, 3.0, None), (5, 0, 0, 4, 0.0, None)]


def test_scenarios_cover_the_run_and_leave_the_other_division_alone(spark, sample):
    rows = queries.scoring_scenarios(spark, sample).collect()
    sizes = {}
    for r in rows:
        sizes.setdefault(r.scenario, {}).setdefault(r.dept_code, [0, 0])
        sizes[r.scenario][r.dept_code][0] += r.options
        sizes[r.scenario][r.dept_code][1] += r.sales_value
    assert len(sizes) == 4 and len({str(sorted(s.items())) for s in sizes.values()}) == 1
    moved = {(r.scenario, r.dept_code[2]) for r in rows if r.label_before != r.label_after}
    assert not moved & {("planned_markdown", "2"), ("hardline_plan", "1")}
