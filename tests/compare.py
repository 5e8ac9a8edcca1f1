"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["calendar_days", "store_master", "product_hierarchy", "promo_codes", "product_skus",
          "availability_flags", "till_sales", "stock_snapshots", "price_changes", "merch_plan",
          "item_overrides", "threshold_edits"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v)))
                 for v in row)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def diff_rows(spark_rows, duck_rows, columns, limit=5):
    """Return a list of human-readable differences (empty when equal)."""
    s = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    d = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    out = []
    if len(s) != len(d):
        out.append(f"row count spark={len(s)} duckdb={len(d)}")
    for i, (a, b) in enumerate(zip(s, d)):
        bad = [c for c, x, y in zip(columns, a, b) if not _close(x, y)]
        if bad:
            out.append(f"row {i}: {bad}: spark={a} duckdb={b}")
            if len(out) >= limit:
                break
    return out
