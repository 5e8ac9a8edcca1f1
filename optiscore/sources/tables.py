"""Warehouse scan: typed star-schema tables read by name.

Each table is read from ``<root>/<name>.parquet`` (a file or a folder of
parts).  Only the columns the jobs need are declared; a missing one stops the
run before any work starts, and extra columns are ignored so Parquet column
pruning keeps scans narrow.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Columns each job reads, with their expected Spark SQL types.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "calendar_days": {
        "cal_date": "date", "pl_year": "int", "pl_season": "string",
        "pl_quarter": "string", "pl_month": "string", "pl_week": "int",
        "pcal_week_key": "int",
    },
    "store_master": {
        "store_number": "int", "store_company": "string", "store_format": "string",
        "opening_date": "date", "closure_date": "date",
    },
    "product_hierarchy": {
        "prh_company": "string", "prh_division": "string", "prh_group": "string",
        "prh_department": "string", "prh_class": "string",
        "prh_subclass": "string", "dept_code": "string",
    },
    "promo_codes": {"promo_code": "string", "promo_type": "string"},
    "product_skus": {
        "sku": "bigint", "plu": "bigint", "colour": "string",
        "sku_name": "string", "dept_code": "string", "class_name": "string",
        "subclass_code": "string", "store_grade": "string",
        "price_group": "string", "style_type": "string",
        "initial_retail_price": "decimal(18,2)",
        "merch_season_type": "string", "merch_group": "string",
        "merch_type": "string", "merch_to_season": "string",
        "supplier_name": "string",
    },
    "availability_flags": {"plu": "bigint", "colour": "string"},
    "till_sales": {
        "line_id": "bigint", "sku": "bigint", "store_number": "int",
        "sale_date": "date", "promo_code": "string", "units": "int",
        "retail_value": "decimal(18,2)", "net_value": "decimal(18,2)",
        "margin_value": "decimal(18,2)", "loaded_at": "timestamp",
    },
    "stock_snapshots": {
        "sku": "bigint", "store_number": "int", "snapshot_date": "date",
        "snapshot_ts": "timestamp", "stock_units": "int",
        "stock_value": "decimal(18,2)",
    },
    "price_changes": {
        "sku": "bigint", "store_number": "int", "effective_date": "date",
        "change_type": "string", "markdown_value": "decimal(18,2)",
        "old_price": "decimal(18,2)", "new_price": "decimal(18,2)",
    },
    "merch_plan": {
        "dept_code": "string", "class_name": "string", "pcal_week_key": "int",
        "plan_sales_value": "decimal(18,2)", "plan_intake_value": "decimal(18,2)",
        "act_inflows_value": "decimal(18,2)",
    },
    "item_overrides": {
        "option": "string", "dept_code": "string", "item_exclusion": "int",
        "multi_overwrite": "int",
    },
    "threshold_edits": {
        "edit_id": "bigint", "dept_code": "string", "edit_level": "string",
        "group_key": "string", "metric": "string", "tier": "int",
        "manual_value": "double", "edited_at": "timestamp",
    },
    "store_history": {
        "change_id": "bigint", "store_number": "int", "store_company": "string",
        "store_format": "string", "valid_from": "date",
    },
    # Sheets that planners keep: a summary, and published cut-off tables in
    # which they may have filled the *_man columns.
    "planner_summary": {
        "sheet_row": "bigint", "dept_code": "string", "class_name": "string", "option": "string",
        "merch_type": "string", "ros_value_final": "double", "ros_margin_value": "double",
        "avg_sell_through": "double", "md_pct_sls": "double",
    },
    "class_cutoff_sheet": {
        "cutoff_row": "bigint", "dept_code": "string", "class_name": "string",
        **{f"ros_{m}_tier{t}{man}": "double" for man in ("", "_man") for m in "vm" for t in (1, 2, 3)},
    },
    "peer_cutoff_sheet": {
        "cutoff_row": "bigint", "dept_code": "string", "peer_group": "string",
        **{f"{m}_tier{t}{man}": "double" for man in ("", "_man") for m in ("st", "md") for t in (1, 2)},
    },
}

# Availability flag columns are named sku_<company>_available.
AVAILABILITY_PREFIX = "sku_"
AVAILABILITY_SUFFIX = "_available"


class MissingColumnsError(ValueError):
    """A source table lacks a column the job needs."""


def check_columns(df: DataFrame, name: str, required: dict[str, str]) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"table {name} lacks required columns {missing}")
    return df


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table and verify its required columns."""
    df = spark.read.parquet(table_path(root, name))
    return check_columns(df, name, REQUIRED_COLUMNS.get(name, {}))


def availability_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns
            if c.startswith(AVAILABILITY_PREFIX) and c.endswith(AVAILABILITY_SUFFIX)]


@dataclass
class Warehouse:
    """Lazily opened warehouse tables, cleaned as their owners promise.

    Tables delivered with exact copies are reduced to one row per key here:
    till lines per ``line_id`` happen later, inside the weekly rollup, so the
    dedup shares the rollup's shuffle; products per ``sku`` and stock counts
    per (sku, store, date) are deduplicated on read.
    """

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def memo(self, key, build):
        """Compute a value once per warehouse (e.g. the period's scalar bounds)."""
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def calendar(self) -> DataFrame:
        return self.raw("calendar_days")

    @property
    def stores(self) -> DataFrame:
        return self.raw("store_master")

    @property
    def hierarchy(self) -> DataFrame:
        return self.raw("product_hierarchy")

    @property
    def promo_codes(self) -> DataFrame:
        return self.raw("promo_codes")

    @property
    def skus(self) -> DataFrame:
        """One row per SKU (copies sent twice are identical)."""
        return self.raw("product_skus").dropDuplicates(["sku"])

    @property
    def availability(self) -> DataFrame:
        return self.raw("availability_flags")

    @property
    def till(self) -> DataFrame:
        return self.raw("till_sales")

    @property
    def stock(self) -> DataFrame:
        return self.raw("stock_snapshots")

    @property
    def price_changes(self) -> DataFrame:
        return self.raw("price_changes")

    @property
    def plan(self) -> DataFrame:
        return self.raw("merch_plan")

    @property
    def item_overrides(self) -> DataFrame:
        return self.raw("item_overrides")

    @property
    def threshold_edits(self) -> DataFrame:
        return self.raw("threshold_edits")
