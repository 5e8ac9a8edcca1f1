"""Star-schema extracts: the period, the stores and options in scope, and the
weekly facts every later step reads.

The till feed is the largest table.  It is read once per run into
``till_weekly`` -- one row per SKU, store, week and promotion code with the
period's distinct lines summed -- and every extract aggregates that rollup
instead of the raw lines.  Copies of a line (same ``line_id``) are removed in
the same stage: the lines are hash-partitioned by (sku, store, week) once, and
both the per-line dedup and the weekly sum run on that partitioning, so the
feed is shuffled exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PROMO_TYPES, TV_PROMO_TYPE, ScoringParams
from ..functions.columns import OPTION_KEYS, option_id, ratio, zero_if_null
from ..session import partitions_for
from ..sources.tables import Warehouse, availability_columns
from .joins import key_join

OPEN_STORE_DATE = dt.date(1900, 1, 1)  # closure date meaning "still open"
WEEK_KEYS = ["sku", "store_number", "pcal_week_key"]


def semi_join(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows of df whose keys appear in keys_df, null keys matching."""
    return key_join(df, keys_df.select(*keys), keys, "left_semi")


def in_departments(df: DataFrame, p: ScoringParams, column: str = "dept_code") -> DataFrame:
    if p.departments is None:
        return df
    return df.where(F.col(column).isin(list(p.departments)))


# ---------------------------------------------------------------- calendar

def period_days(calendar: DataFrame, p: ScoringParams) -> DataFrame:
    return calendar.where(F.col("pcal_week_key").between(p.start_week, p.end_week))


def calendar_weeks(calendar: DataFrame, p: ScoringParams) -> DataFrame:
    """Distinct planning weeks of the period (a month-split week gives two rows)."""
    return (period_days(calendar, p)
            .select("pl_year", "pl_season", "pl_quarter", "pl_month", "pl_week",
                    "pcal_week_key")
            .distinct())


def period_bounds(calendar: DataFrame, p: ScoringParams) -> DataFrame:
    """One row: first and last date and smallest and largest week key."""
    return period_days(calendar, p).agg(
        F.min("cal_date").alias("first_date"),
        F.max("cal_date").alias("last_date"),
        F.min("pcal_week_key").alias("week_min"),
        F.max("pcal_week_key").alias("week_max"))


def period_dates(calendar: DataFrame, p: ScoringParams):
    """The period bounds as Python scalars.

    The calendar is a small fixed dimension, so this one-row aggregate is cheap;
    having the dates as literals lets the date filters reach the Parquet scans
    of the large fact tables (row-group skipping, partition pruning).
    """
    row = period_bounds(calendar, p).first()
    return row["first_date"], row["last_date"], row["week_min"], row["week_max"]


def wh_dates(wh: Warehouse, p: ScoringParams):
    """period_dates, computed once per warehouse and period."""
    return wh.memo(("period", p.start_week, p.end_week),
                   lambda: period_dates(wh.calendar, p))


def day_to_week(calendar: DataFrame, p: ScoringParams) -> DataFrame:
    """Day -> week key for the period; a bounded dimension, broadcast in joins."""
    return period_days(calendar, p).select("cal_date", "pcal_week_key").distinct()


def week_labels(calendar: DataFrame, p: ScoringParams) -> DataFrame:
    """(pl_year, pl_week) -> week key for the period, one row per week."""
    return (period_days(calendar, p)
            .select("pl_year", "pl_week", "pcal_week_key").distinct())


def _date_filter(column: str, first, last):
    if first is None:
        return F.lit(False)
    return F.col(column).between(F.lit(first), F.lit(last))


# ------------------------------------------------------------ till rollup

def till_weekly(wh: Warehouse, p: ScoringParams) -> DataFrame:
    """Distinct till lines of the period summed per SKU, store, week and promo code.

    Measures: units, retail_value, net_value, margin_value (nulls as 0) and the
    number of distinct lines.
    """
    first, last, _, _ = wh_dates(wh, p)
    lines = (wh.till
             .where(_date_filter("sale_date", first, last))
             .select("line_id", "sku", "store_number", "sale_date", "promo_code",
                     "units", "retail_value", "net_value", "margin_value"))
    days = F.broadcast(day_to_week(wh.calendar, p))
    lines = lines.join(days, lines.sale_date == days.cal_date).drop("cal_date", "sale_date")
    # One shuffle: both aggregations below are clustered on these keys.
    lines = lines.repartition(partitions_for(wh.spark, wh.till.count()), *WEEK_KEYS)
    distinct_lines = (lines
                      .groupBy(*WEEK_KEYS, "promo_code", "line_id")
                      .agg(F.max("units").alias("units"),
                           F.max("retail_value").alias("retail_value"),
                           F.max("net_value").alias("net_value"),
                           F.max("margin_value").alias("margin_value")))
    return (distinct_lines
            .groupBy(*WEEK_KEYS, "promo_code")
            .agg(F.sum(zero_if_null("units")).cast("bigint").alias("units"),
                 F.sum(zero_if_null("retail_value", "decimal(18,2)")).alias("retail_value"),
                 F.sum(zero_if_null("net_value", "decimal(18,2)")).alias("net_value"),
                 F.sum(zero_if_null("margin_value", "decimal(18,2)")).alias("margin_value"),
                 F.count(F.lit(1)).alias("lines")))


def sku_store_totals(tw: DataFrame) -> DataFrame:
    """Period totals per SKU and store: all that figures without weeks need of the feed."""
    # A SKU has few rows in a store, one for each week and promotion code.
    rows = tw.repartition(partitions_for(tw.sparkSession, tw.count()), "sku", "store_number")
    return (rows.groupBy("sku", "store_number")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 *[F.sum(v).cast("decimal(28,2)").alias(v) for v in ("retail_value", "net_value", "margin_value")]))


def promoted_sales(tw: DataFrame, wh: Warehouse) -> DataFrame:
    """Weekly sales under the promotions that scoring looks at."""
    return _promo_lines(tw, wh, (*PROMO_TYPES, TV_PROMO_TYPE))


def sku_totals(tw: DataFrame) -> DataFrame:
    """Period totals per SKU over all stores (pre-aggregated before any product join)."""
    return (tw.groupBy("sku")
            .agg(F.sum("units").alias("units"),
                 F.sum("retail_value").alias("retail_value"),
                 F.sum("net_value").alias("net_value"),
                 F.sum("margin_value").alias("margin_value")))


def sku_options(skus: DataFrame, p: ScoringParams) -> DataFrame:
    """SKU -> department and option, for the departments in scope."""
    return in_departments(skus, p).select("sku", "dept_code", "plu", "colour")


def with_products(rows: DataFrame, products: DataFrame, parts: int) -> DataFrame:
    """Join weekly or store rows to their products in ``parts`` partitions."""
    # Both sides are dealt out: Spark would adopt the partitions that the products already have.
    return rows.repartition(parts, "sku").join(products.repartition(parts, "sku"), "sku")


# ------------------------------------------------------- stores and options

def comparable_stores(wh: Warehouse, tw: DataFrame, p: ScoringParams) -> DataFrame:
    """Stores open over the whole period with positive period sales (all departments)."""
    first, last, _, _ = wh_dates(wh, p)
    if first is None:
        return wh.stores.select("store_number").where(F.lit(False))
    selling = (tw.groupBy("store_number")
               .agg(F.sum("retail_value").alias("sales"))
               .where(F.col("sales") > 0))
    open_all_period = (F.col("opening_date") <= F.lit(first)) & (
        (F.col("closure_date") >= F.lit(last)) | (F.col("closure_date") == F.lit(OPEN_STORE_DATE)))
    return (wh.stores.where(open_all_period).select("store_number")
            .join(selling.select("store_number"), "store_number", "left_semi"))


def qualifying_options(tw: DataFrame, skus: DataFrame, p: ScoringParams) -> DataFrame:
    """Options of each department whose period units exceed min_units."""
    per_sku = sku_totals(tw).select("sku", "units")
    return (per_sku.join(sku_options(skus, p), "sku")
            .groupBy(*OPTION_KEYS).agg(F.sum("units").alias("units"))
            .where(F.col("units") > p.min_units))


def store_dept_sales(wh: Warehouse, tw: DataFrame, skus: DataFrame,
                     comparable: DataFrame, p: ScoringParams) -> DataFrame:
    """Department sales value per comparable store, with the store's company."""
    sales = tw.select("sku", "store_number", "retail_value")
    by_dept = (with_products(sales, sku_options(skus, p).select("sku", "dept_code"),
                             partitions_for(wh.spark, tw.count()))
               .groupBy("dept_code", "store_number")
               .agg(F.sum("retail_value").alias("dept_sales_value")))
    return (by_dept.join(comparable, "store_number", "left_semi")
            .join(wh.stores.select("store_number", "store_company"), "store_number")
            .select("dept_code", "store_number", "store_company", "dept_sales_value"))


# ------------------------------------------------------------ weekly stock

def stock_weekly(wh: Warehouse, p: ScoringParams) -> DataFrame:
    """Each SKU's last count of the week per store (latest snapshot_ts).

    No carry-forward: a week without a count has no row.
    """
    first, last, _, _ = wh_dates(wh, p)
    snaps = (wh.stock.where(_date_filter("snapshot_date", first, last))
             .select("sku", "store_number", "snapshot_date", "snapshot_ts",
                     "stock_units", "stock_value"))
    days = F.broadcast(day_to_week(wh.calendar, p))
    snaps = snaps.join(days, snaps.snapshot_date == days.cal_date)
    # Most weeks have a single count, so nothing is gained by grouping before the shuffle.
    snaps = snaps.repartition(partitions_for(wh.spark, wh.stock.count()), *WEEK_KEYS)
    last_count = F.max_by(F.struct("stock_units", "stock_value"), "snapshot_ts")
    return (snaps.groupBy(*WEEK_KEYS).agg(last_count.alias("c"))
            .select(*WEEK_KEYS, F.col("c.stock_units").alias("stock_units"),
                    F.col("c.stock_value").alias("stock_value")))


WEEKLY_INVENTORY_COLUMNS = [
    "dept_code", "plu", "colour", "store_number", "pl_year", "pl_week",
    "sales_units", "sales_value", "sales_margin", "stock_units", "stock_value"]


def weekly_facts(wh: Warehouse, tw: DataFrame, skus: DataFrame, comparable: DataFrame,
                 options: DataFrame, p: ScoringParams) -> DataFrame:
    """Weekly sales, margin and closing stock of ``options`` per comparable store and week key.

    A measure side without rows is null (a stock-only week has null sales);
    ``stock_rows`` counts the option's SKUs that were counted in the week.  Rows are laid
    out by ``option_id``, and joins and groupings on it need no further shuffle.  An
    option has at most one row per SKU, store and week here, so none is too large.
    """
    sales = tw.select(
        *WEEK_KEYS, F.col("units").alias("s_units"),
        F.col("retail_value").alias("s_value"), F.col("margin_value").alias("s_margin"))
    # Sales and stock are stacked, not joined: the one grouping below brings them
    # together.  Only SKUs of these options are looked up.
    scope = semi_join(sku_options(skus, p), options, OPTION_KEYS).withColumn("option_id", option_id())
    parts = partitions_for(wh.spark, tw.count() + wh.stock.count())
    # Stores are few, and a shuffle by store would leave large groups.
    facts = (sales.unionByName(stock_weekly(wh, p), allowMissingColumns=True)
             .join(F.broadcast(comparable), "store_number"))
    facts = with_products(facts, scope, parts).repartition(parts, "option_id")
    weekly = (facts.groupBy("option_id", *OPTION_KEYS, "store_number", "pcal_week_key")
              .agg(F.sum("s_units").cast("bigint").alias("sales_units"),
                   F.sum("s_value").alias("sales_value"),
                   F.sum("s_margin").alias("sales_margin"),
                   F.sum("stock_units").cast("bigint").alias("stock_units"),
                   F.sum(zero_if_null("stock_value", "decimal(18,2)")).alias("stock_value_raw"),
                   F.count("stock_units").alias("stock_rows")))
    return weekly.withColumn(
        "stock_value",
        F.when(F.col("stock_rows") > 0, F.col("stock_value_raw")).cast("decimal(28,2)")).drop("stock_value_raw")


def weekly_inventory(wh: Warehouse, tw: DataFrame, skus: DataFrame,
                     comparable: DataFrame, qualifying: DataFrame,
                     p: ScoringParams) -> DataFrame:
    """Weekly sales, margin and closing stock per option, comparable store and week.

    A row is kept when its five measures, null as 0, add up to more than 0.  Besides
    WEEKLY_INVENTORY_COLUMNS the rows have the ``option_id`` that they are laid out by.
    """
    weekly = weekly_facts(wh, tw, skus, comparable, qualifying, p)
    total = (zero_if_null("sales_units").cast("decimal(38,2)")
             + zero_if_null("sales_value") + zero_if_null("sales_margin")
             + zero_if_null("stock_units").cast("decimal(38,2)") + zero_if_null("stock_value"))
    weekly = weekly.where(total > 0)
    labels = F.broadcast(week_labels(wh.calendar, p))
    return (weekly.join(labels, "pcal_week_key")
            .select(*WEEKLY_INVENTORY_COLUMNS, "option_id"))


# ----------------------------------------------------------- option master

MASTER_ATTRIBUTES = [
    "sku_name", "store_grade", "subclass_code", "class_name", "price_group",
    "style_type", "initial_retail_price", "merch_season_type", "merch_group",
    "merch_type", "merch_to_season"]


def option_master(tw: DataFrame, skus: DataFrame, qualifying: DataFrame,
                  p: ScoringParams) -> DataFrame:
    """Attributes of qualifying options with margin rate and tax ratio.

    One row per distinct attribute combination of the option's selling SKUs.
    """
    per_sku = sku_totals(tw)
    attrs = in_departments(skus, p).select("sku", "dept_code", "plu", "colour",
                                           *MASTER_ATTRIBUTES)
    rows = semi_join(per_sku.join(attrs, "sku"), qualifying, OPTION_KEYS)
    return (rows.groupBy(*OPTION_KEYS, *MASTER_ATTRIBUTES)
            .agg(F.sum("margin_value").alias("margin"), F.sum("net_value").alias("net"),
                 F.sum("retail_value").alias("retail"))
            .select(*OPTION_KEYS, *MASTER_ATTRIBUTES,
                    ratio("margin", "net").alias("sales_margin"),
                    ratio("retail", "net").alias("vat")))


def option_markdown(wh: Warehouse, skus: DataFrame, qualifying: DataFrame,
                    p: ScoringParams) -> DataFrame:
    """Head-office markdown value per qualifying option over the period."""
    first, last, _, _ = wh_dates(wh, p)
    per_sku = (wh.price_changes
               .where((F.col("change_type") == "HO") & _date_filter("effective_date", first, last))
               .groupBy("sku")
               .agg(F.sum(zero_if_null("markdown_value", "decimal(18,2)")).alias("markdown_value")))
    rows = semi_join(per_sku.join(sku_options(skus, p), "sku"), qualifying, OPTION_KEYS)
    return rows.groupBy(*OPTION_KEYS).agg(F.sum("markdown_value").alias("markdown_value"))


def availability_wide(wh: Warehouse, qualifying: DataFrame) -> DataFrame:
    """Distinct (option, 16 raw flag texts) rows of qualifying options."""
    avail = wh.availability
    flags = availability_columns(avail)
    options = qualifying.select("plu", "colour").distinct()
    return semi_join(avail.select("plu", "colour", *flags), options,
                     ["plu", "colour"]).distinct()


def _promo_lines(tw: DataFrame, wh: Warehouse, types) -> DataFrame:
    codes = F.broadcast(wh.promo_codes.where(F.col("promo_type").isin(*types))
                        .select("promo_code").distinct())
    return tw.join(codes, "promo_code", "left_semi")


def promo_weeks(wh: Warehouse, tw: DataFrame, skus: DataFrame,
                qualifying: DataFrame, p: ScoringParams) -> DataFrame:
    """Units per qualifying option, company, promo code and week for HSP/P/PW codes."""
    lines = _promo_lines(tw, wh, PROMO_TYPES)
    lines = lines.join(wh.stores.select("store_number", "store_company"), "store_number", "left")
    rows = semi_join(lines.join(sku_options(skus, p), "sku"), qualifying, OPTION_KEYS)
    return (rows.groupBy(*OPTION_KEYS, "store_company", "promo_code", "pcal_week_key")
            .agg(F.sum("units").alias("units")))


def tv_promo_options(wh: Warehouse, tw: DataFrame, skus: DataFrame,
                     qualifying: DataFrame, p: ScoringParams) -> DataFrame:
    """Qualifying options sold under a TV promotion, with their units."""
    lines = _promo_lines(tw, wh, (TV_PROMO_TYPE,))
    per_sku = lines.groupBy("sku").agg(F.sum("units").alias("units"))
    rows = semi_join(per_sku.join(sku_options(skus, p), "sku"), qualifying, OPTION_KEYS)
    return rows.groupBy(*OPTION_KEYS).agg(F.sum("units").alias("units"))


def subclass_option_totals(wh: Warehouse, tw: DataFrame, skus: DataFrame,
                           p: ScoringParams) -> DataFrame:
    """Sales, units, total markdown and margin per option and subclass, no unit floor."""
    first, last, _, _ = wh_dates(wh, p)
    keys = ["sku", "dept_code", "plu", "colour", "subclass_code"]
    prod = in_departments(skus, p).select(*keys)
    sales = (sku_totals(tw).join(prod, "sku")
             .select("dept_code", "plu", "colour", "subclass_code",
                     F.col("retail_value").alias("sales_value"),
                     F.col("units").alias("sales_units"),
                     F.lit(None).cast("decimal(28,2)").alias("markdown_value"),
                     F.col("margin_value").alias("sales_margin")))
    md = (wh.price_changes.where(_date_filter("effective_date", first, last))
          .groupBy("sku")
          .agg(F.sum(zero_if_null("markdown_value", "decimal(18,2)")).alias("markdown_value"))
          .join(prod, "sku")
          .select("dept_code", "plu", "colour", "subclass_code",
                  F.lit(None).cast("decimal(28,2)").alias("sales_value"),
                  F.lit(None).cast("bigint").alias("sales_units"),
                  "markdown_value",
                  F.lit(None).cast("decimal(28,2)").alias("sales_margin")))
    return (sales.unionByName(md)
            .groupBy("dept_code", "plu", "colour", "subclass_code")
            .agg(F.sum("sales_value").alias("sales_value"),
                 F.sum("sales_units").alias("sales_units"),
                 F.sum("markdown_value").alias("markdown_value"),
                 F.sum("sales_margin").alias("sales_margin")))


def class_plan_actual(wh: Warehouse, tw: DataFrame, skus: DataFrame,
                      p: ScoringParams) -> DataFrame:
    """Actual and planned sales, markdown, inflows and intake per class.

    Planned markdown repeats actual markdown, as the planning model does, unless the
    run asks for the plan's own figure.
    """
    first, last, _, _ = wh_dates(wh, p)
    cls = in_departments(skus, p).select("sku", "dept_code", "class_name")
    null_dec = F.lit(None).cast("decimal(28,2)")

    def shaped(df, **cols):
        names = ["sales_retail_act", "markdown_act", "sales_retail_ap", "inflows_act", "intake_ap", "markdown_plan"]
        return df.select("dept_code", "class_name",
                         *[cols.get(n, null_dec).cast("decimal(28,2)").alias(n) for n in names])

    sales = shaped(sku_totals(tw).join(cls, "sku"), sales_retail_act=F.col("retail_value"))
    md = shaped(wh.price_changes.where(_date_filter("effective_date", first, last))
                .groupBy("sku")
                .agg(F.sum(zero_if_null("markdown_value", "decimal(18,2)")).alias("md"))
                .join(cls, "sku"),
                markdown_act=F.col("md"))
    plan = shaped(in_departments(wh.plan, p)
                  .where(F.col("pcal_week_key").between(p.start_week, p.end_week)),
                  sales_retail_ap=zero_if_null("plan_sales_value", "decimal(18,2)"),
                  inflows_act=zero_if_null("act_inflows_value", "decimal(18,2)"),
                  intake_ap=zero_if_null("plan_intake_value", "decimal(18,2)"),
                  markdown_plan=-zero_if_null("plan_markdown_value", "decimal(18,2)"))
    out = (sales.unionByName(md).unionByName(plan)
           .groupBy("dept_code", "class_name")
           .agg(*[F.sum(c).alias(c) for c in
                  ["sales_retail_act", "markdown_act", "sales_retail_ap", "inflows_act", "intake_ap", "markdown_plan"]]))
    return out.select("dept_code", "class_name", "sales_retail_act", "markdown_act", "sales_retail_ap",
                      F.col("markdown_plan" if p.planned_markdown else "markdown_act").alias("markdown_ap"),
                      "inflows_act", "intake_ap")


def supplier_lookup(wh: Warehouse) -> DataFrame:
    """Distinct product name, PLU, style type and supplier (no scope filter)."""
    return (wh.raw("product_skus")
            .select("sku_name", "plu", "style_type", "supplier_name").distinct())


def hierarchy_paths(wh: Warehouse, p: ScoringParams) -> DataFrame:
    """Distinct six-level hierarchy paths with a non-blank subclass."""
    h = in_departments(wh.hierarchy, p)
    return (h.where(F.col("prh_subclass").isNotNull() & (F.col("prh_subclass") != ""))
            .select("prh_company", "prh_division", "prh_group", "prh_department",
                    "prh_class", "prh_subclass").distinct())
