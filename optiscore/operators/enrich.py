"""Store grading and enrichment of the weekly fact.

Stores are ranked within their department across tasks (``ranking.py``), over one
row per department and store, never over the fact.  The fact is enriched with left joins that never add or drop rows, except the join to the
period's weeks, which drops weeks outside the period by design.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ScoringParams
from ..functions.columns import OPTION_KEYS, option_id, ratio, zero_if_null
from .joins import key_join
from .ranking import rank_in_groups

FACT_KEYS = OPTION_KEYS + ["store_number", "pcal_week_key"]


def _grade_from_position(p_col, p: ScoringParams):
    return (F.when(p_col < p.g3, F.lit(3)).when(p_col < p.g2, F.lit(2))
            .otherwise(F.lit(1)))


def store_grade_by_count(sales: DataFrame, p: ScoringParams) -> DataFrame:
    """Grade 3/2/1 from rank position / number of stores in the department."""
    ranked = rank_in_groups(sales, ["dept_code"], "dept_sales_value", ["store_number"])
    return ranked.select("dept_code", "store_number", "store_company",
                         _grade_from_position(F.col("_rank") / F.col("_n"), p).alias("store_grade"))


def store_grade_by_value(sales: DataFrame, p: ScoringParams) -> DataFrame:
    """Grade 3/2/1 from the running share of department sales value.

    The running sum includes the store itself; ties are ordered by store
    number.  A department whose total is 0 grades every store 1.
    """
    ranked = rank_in_groups(sales, ["dept_code"], "dept_sales_value", ["store_number"], running="dept_sales_value")
    share = ratio("_running", "_total")
    grade = F.when(F.col("_total") == 0, F.lit(1)).otherwise(_grade_from_position(share, p))
    return ranked.select("dept_code", "store_number", "store_company", grade.alias("store_grade"))


def store_grades(sales: DataFrame, p: ScoringParams) -> DataFrame:
    if p.grading == "Count":
        return store_grade_by_count(sales, p)
    return store_grade_by_value(sales, p)


def attach_store_grade(weekly: DataFrame, grades: DataFrame) -> DataFrame:
    """Add store grade (0 when ungraded) and company to each fact row.

    The grades, a short row per store and department, are broadcast, so that the
    fact stays laid out by option.
    """
    g = grades.select("dept_code", "store_number", "store_grade", "store_company")
    return (weekly.join(F.broadcast(g), ["dept_code", "store_number"], "left")
            .withColumn("store_grade", zero_if_null("store_grade")))


def attach_week_key(graded: DataFrame, week_labels: DataFrame) -> DataFrame:
    """Swap (pl_year, pl_week) for the week key; rows outside the period drop out."""
    labels = F.broadcast(week_labels)
    return (graded.join(labels, ["pl_year", "pl_week"])
            .select("option_id", *OPTION_KEYS, "store_number", "pcal_week_key", "store_grade",
                    "store_company", "sales_units", "sales_value", "stock_units",
                    "stock_value"))


def attach_availability(fact: DataFrame, avail_long: DataFrame) -> DataFrame:
    """Add the option's flag in the store's company, 0 when unknown."""
    a = avail_long.select("plu", "colour", "store_company",
                          F.col("available").alias("_available"))
    return (key_join(fact, a, ["plu", "colour", "store_company"])
            .withColumn("available", zero_if_null("_available")).drop("_available"))


def unit_price_columns(fact: DataFrame) -> DataFrame:
    """unit_price from stock value per unit, falling back to sales value per unit.

    A non-zero stock value over zero stock units has no finite price; it gives
    a null price and its sign in price_sign.
    """
    su, sv = F.col("stock_units"), F.col("stock_value")
    use_stock = su.isNotNull() & sv.isNotNull() & ~((su == 0) & (sv == 0))
    price = F.when(use_stock, ratio(sv, su)).otherwise(ratio("sales_value", "sales_units"))
    sign = F.when(use_stock & (su == 0), F.signum(sv).cast("int")).otherwise(F.lit(0))
    return fact.withColumn("unit_price", price).withColumn("price_sign", sign)


def option_facts(prices: DataFrame, promo_weeks: DataFrame) -> DataFrame:
    """What the weekly fact needs to know of each option, in one row for one join.

    initial_price, and promos: the weeks with a promotion in each company, at most
    a few dozen for each of a dozen companies.
    """
    weeks = (promo_weeks.where(F.col("store_company").isNotNull())
             .groupBy(option_id().alias("option_id"), "store_company").agg(F.collect_set("pcal_week_key").alias("weeks")))
    priced = prices.select(option_id().alias("option_id"), F.col("initial_retail_price").cast("double").alias("initial_price"))
    return (priced.unionByName(weeks.select("option_id", F.struct("store_company", "weeks").alias("promo")),
                               allowMissingColumns=True)
            .groupBy("option_id").agg(F.max("initial_price").alias("initial_price"),
                                      F.map_from_entries(F.collect_list("promo")).alias("promos")))


def period_type_columns(fact: DataFrame, options: DataFrame, p: ScoringParams) -> DataFrame:
    """Promo if a promotion ran for the option in the store's company that week;
    else Regular at >= 85% of the initial price; else Markdown."""
    f = fact.join(options, "option_id", "left")
    promo = F.array_contains(F.element_at("promos", F.col("store_company")), F.col("pcal_week_key"))
    init = F.col("initial_price")
    regular = init.isNotNull() & (
        (F.col("unit_price") >= F.lit(p.regular_price_share) * init)
        | (F.col("unit_price").isNull() & (F.col("price_sign") == 1)))
    ptype = F.when(promo, F.lit("Promo")).when(regular, F.lit("Regular")).otherwise(F.lit("Markdown"))
    return f.withColumn("period_type", ptype).drop("initial_price", "promos")


def stock_flag_columns(fact: DataFrame, p: ScoringParams) -> DataFrame:
    sold = zero_if_null("sales_units") > 0
    stock = zero_if_null("stock_units")
    return (fact
            .withColumn("in_stock", F.when(sold | (stock > p.min_store_stock), 1).otherwise(0))
            .withColumn("any_stock", F.when(sold | (stock > 0), 1).otherwise(0)))


def promo_span(fact: DataFrame) -> DataFrame:
    """First and last Promo week per option; 0 and 0 when it never had one."""
    promo_week = F.when(F.col("period_type") == "Promo", F.col("pcal_week_key"))
    return (fact.groupBy(*OPTION_KEYS)
            .agg(F.coalesce(F.min(promo_week), F.lit(0)).alias("promo_start"),
                 F.coalesce(F.max(promo_week), F.lit(0)).alias("promo_end")))


def expected_stores(grades: DataFrame, avail_long: DataFrame, option_grades: DataFrame,
                    p: ScoringParams) -> DataFrame:
    """Stores an option should reach: graded stores of the companies where it is
    available, scaled by g2 / g3 for grade-2 / grade-3 options."""
    per_company = (grades.groupBy("dept_code", "store_company")
                   .agg(F.count(F.lit(1)).alias("n")))
    avail = avail_long.where(F.col("available") == 1).select("plu", "colour", "store_company")
    og = option_grades
    j = key_join(og, avail, ["plu", "colour"], "inner")
    j = j.join(per_company, ["dept_code", "store_company"])
    share = (F.when(F.col("option_grade") == 2, F.lit(p.g2))
             .when(F.col("option_grade") == 3, F.lit(p.g3)).otherwise(F.lit(1.0)))
    expected = (j.groupBy(*OPTION_KEYS)
                .agg(F.sum(F.col("n") * share).alias("expected_stores")))
    return (key_join(og.select(*OPTION_KEYS), expected, OPTION_KEYS)
            .withColumn("expected_stores", F.col("expected_stores").cast("double")))


def coverage_thresholds(expected: DataFrame, option_grades: DataFrame,
                        p: ScoringParams) -> DataFrame:
    """launch_min and week_min_stores from expected stores, half-even to 2 places."""
    j = key_join(option_grades, expected, OPTION_KEYS)
    # As decimals, so that ties round alike in whatever order stores were summed.
    e = F.col("expected_stores").cast("decimal(18,6)")

    def part(share: float):
        return F.bround(e * F.lit(Decimal(str(share))), 2).cast("double")

    return j.select(*OPTION_KEYS, "option_grade", part(p.launch_share).alias("launch_min"),
                    part(p.week_share).alias("week_min_stores"))
