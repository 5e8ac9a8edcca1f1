"""Each report equals its independent DuckDB statement on the sample warehouses."""

import os

import pytest

from compare import diff_rows, duck_connection
from optiscore.plans import queries
from optiscore.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(request, data_dir):
    folder = os.path.join(data_dir, request.param) if request.param != "odd" else \
        os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"no warehouse at {folder}")
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, warehouse, name):
    folder, con = warehouse
    cur = con.execute(SQL[name])
    cols = [c[0] for c in cur.description]
    expected = cur.fetchall()
    df = getattr(queries, name)(spark, folder)
    assert set(df.columns) == set(cols)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    assert diff_rows(got, expected, cols) == []
