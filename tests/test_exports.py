"""Planner sheets and cube exports read as typed tables; the extract as gzip CSV."""

import os

import pytest

from optiscore.plans import jobs
from optiscore.sources.exports import normalize_column_names, read_planner_table
from optiscore.sources.tables import MissingColumnsError


def test_bracketed_headers_become_bare_names(spark):
    df = spark.createDataFrame([(1, "a", 2)], "`Sales[Units]` int, plu string, ` Store[Store Number] ` int")
    assert normalize_column_names(df).columns == ["Units", "plu", "Store Number"]


def test_headers_that_collide_after_renaming_stop_the_read(spark):
    df = spark.createDataFrame([(1, 2)], "`A[units]` int, `B[units]` int")
    with pytest.raises(ValueError):
        normalize_column_names(df)


def test_planner_sheet_is_typed_like_the_warehouse_table(spark, tmp_out):
    # A made-up planner sheet, saved from a spreadsheet tool with its index
    # column, cube-style headers, whole numbers written as 1.0 and one
    # unreadable value.
    path = os.path.join(tmp_out, "overrides.csv")
    with open(path, "w") as f:
        f.write("Unnamed: 0,item_overrides[option],dept_code,item_exclusion,"
                "multi_overwrite,planner,edited_at\n")
        f.write("0,1000000002 Red,1-2-1,1.0,,ann,2026-01-05 10:00:00\n")
        f.write("1,1000000003 Blue,1-2-1,x,0,bob,2026-01-06 11:30:00\n")
    df = read_planner_table(spark, path, "item_overrides")
    assert df.columns == ["option", "dept_code", "item_exclusion", "multi_overwrite"]
    assert dict(df.dtypes)["item_exclusion"] == "int"
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("1000000002 Red", "1-2-1", 1, None), ("1000000003 Blue", "1-2-1", None, 0)]


def test_planner_sheet_without_a_needed_column_stops_the_read(spark, tmp_out):
    path = os.path.join(tmp_out, "thin.csv")
    with open(path, "w") as f:
        f.write("option,dept_code\n1000000002 Red,1-2-1\n")
    with pytest.raises(MissingColumnsError):
        read_planner_table(spark, path, "item_overrides")


def test_csv_extract_round_trips_the_parquet_extract(spark, data_dir, tmp_out):
    wh = os.path.join(data_dir, "sf0.001")
    pq, csv = os.path.join(tmp_out, "pq"), os.path.join(tmp_out, "csv")
    jobs.run_extract(spark, wh, pq)
    jobs.run_extract(spark, wh, csv, fmt="csv")
    a, b = jobs.read_extract(spark, pq), jobs.read_extract(spark, csv, fmt="csv")
    assert a.dtypes == b.dtypes
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert any(n.endswith(".csv.gz") for _, _, fs in os.walk(csv) for n in fs)


def test_reading_a_department_that_was_never_extracted_fails(spark, data_dir, tmp_out):
    wh = os.path.join(data_dir, "sf0.001")
    path = os.path.join(tmp_out, "inv")
    jobs.run_extract(spark, wh, path)
    depts = sorted(r[0] for r in jobs.read_extract(spark, path).select("dept_code").distinct().collect())
    assert jobs.read_extract(spark, path, departments=depts[:1]).select("dept_code").distinct().count() == 1
    with pytest.raises(Exception):
        jobs.read_extract(spark, path, departments=["9-9-9"]).count()
