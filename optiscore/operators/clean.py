"""Cleansing and reshaping of product tables: option keys, flags, grades,
one master row per option, and availability in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import OPTION_KEYS, clean_grade, multi_flag, option_key
from ..sources.tables import availability_columns
from .extracts import MASTER_ATTRIBUTES

# Tie-break order after the highest initial price when one option has
# several master rows.
DEDUP_TIE_BREAK = [
    "sku_name", "store_grade", "subclass_code", "class_name", "price_group",
    "style_type", "merch_season_type", "merch_group", "merch_type",
    "merch_to_season"]


def option_keys(skus: DataFrame) -> DataFrame:
    return (skus.select("plu", "colour").distinct()
            .withColumn("option", option_key()))


def multi_flags(skus: DataFrame) -> DataFrame:
    return (skus.select("plu", "colour").distinct()
            .withColumn("multi", multi_flag()))


def option_dedup(master: DataFrame) -> DataFrame:
    """One master row per option: highest initial price, then attributes ascending."""
    order = [F.col("initial_retail_price").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in DEDUP_TIE_BREAK]
    w = Window.partitionBy(*OPTION_KEYS).orderBy(*order)
    return (master.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def option_grades(dedup: DataFrame) -> DataFrame:
    return dedup.select(*OPTION_KEYS, clean_grade("store_grade").alias("option_grade"))


def availability_long(wide: DataFrame) -> DataFrame:
    """One 0/1 flag per option and company; only the exact text 'No' is 0.

    The company is characters 5-7 of the flag column's name, upper-cased.
    Several rows for one option resolve to the largest flag.
    """
    flags = availability_columns(wide)
    long = wide.unpivot(["plu", "colour"], flags, "flag_column", "flag_text")
    return (long
            .select("plu", "colour",
                    F.upper(F.substring("flag_column", 5, 3)).alias("store_company"),
                    F.when(F.col("flag_text") == F.lit("No"), F.lit(0))
                    .otherwise(F.lit(1)).alias("available"))
            .groupBy("plu", "colour", "store_company")
            .agg(F.max("available").alias("available")))


__all__ = ["option_keys", "multi_flags", "option_dedup", "option_grades",
           "availability_long", "MASTER_ATTRIBUTES"]


def option_sku_conflicts(skus: DataFrame) -> DataFrame:
    """Options whose SKUs disagree on initial price or store grade.

    One row per option, attribute and distinct value, null included, with the
    number of SKUs that have it; options that agree have none.
    """
    option = ["dept_code", "plu", "colour"]
    values = skus.select(*option, "sku", F.explode(F.array(
        F.struct(F.lit("initial_retail_price").alias("attribute"),
                 F.col("initial_retail_price").cast("decimal(18,2)").cast("string").alias("value")),
        F.struct(F.lit("store_grade").alias("attribute"), F.col("store_grade").alias("value")))).alias("v"))
    counted = values.groupBy(*option, "v.attribute", "v.value").agg(F.countDistinct("sku").alias("sku_count"))
    # At most a few values for each option.
    alike = Window.partitionBy(*option, "attribute")
    return (counted.withColumn("_values", F.count(F.lit(1)).over(alike)).where("_values > 1").drop("_values"))
