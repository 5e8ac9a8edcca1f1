"""Forecasting hits from an option's first selling weeks, while there is time to reorder.

A logistic regression learns from a finished run which options became hits.  It sees
an option's product attributes and what was sold and stocked up to the end of its
second selling week, both as such and against the average of its class.

Options are dealt into folds by product code.  An option is judged by a model, and
against class averages, that come from the other folds, so that neither its own label
nor that of a sister colour plays a part.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import HIT
from ..functions.columns import OPTION_KEYS, is_hardline
from .joins import key_join

FOLDS = 5
EARLY_WEEKS = 2
CLASS = ["dept_code", "class_name"]
COMPARED = ["units_rate", "value_rate", "price"]
FEATURES = [*COMPARED, *[f"{c}_in_class" for c in COMPARED], "sold_through", "stores", "promoted", "hardline",
            "year_round", "multi", "grade_2", "grade_3"]


def early_figures(options: DataFrame, rollup: DataFrame) -> DataFrame:
    """Features of options whose window is longer than two weeks, as of the end of its second week.

    ``options`` has one row per option with its window and attributes; ``rollup`` the weekly
    sums.  Nothing that happened to an option later is used.
    """
    kept = options.where((F.col("week_end") - F.col("week_start") + 1 > EARLY_WEEKS) & (F.col("week_start") > 0))
    last = F.col("week_start") + EARLY_WEEKS - 1
    weeks = key_join(rollup, kept.select(*OPTION_KEYS, "week_start"), OPTION_KEYS, "inner").where(
        F.col("pcal_week_key") <= last)
    recent, at_end = F.col("pcal_week_key") >= F.col("week_start"), F.col("pcal_week_key") == last

    def total(name, condition):
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0)).cast("double")

    sums = weeks.groupBy(*OPTION_KEYS).agg(
        total("units", recent).alias("_units"), total("value", recent).alias("_value"),
        total("any_stock", recent).alias("_stores"), total("stock", at_end).alias("_stock"),
        total("units", recent & (F.col("period_type") == "Promo")).alias("_promo"))
    f = key_join(kept, sums, OPTION_KEYS).fillna(0.0, ["_units", "_value", "_stores", "_stock", "_promo"])

    def size(column):
        return F.log1p(F.greatest(column, F.lit(0.0)))

    def share(part, whole):
        return F.when(whole > 0, F.least(F.greatest(part / whole, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))

    stores = F.greatest("_stores", F.lit(1.0))
    return f.select(
        *OPTION_KEYS, "option", "class_name", "week_start",
        size(F.col("_units") / stores).alias("units_rate"), size(F.col("_value") / stores).alias("value_rate"),
        size(F.coalesce(F.col("initial_retail_price").cast("double"), F.lit(0.0))).alias("price"),
        share(F.col("_units"), F.col("_units") + F.col("_stock")).alias("sold_through"), size(F.col("_stores")).alias("stores"),
        share(F.col("_promo"), F.col("_units")).alias("promoted"), is_hardline().cast("double").alias("hardline"),
        F.coalesce((F.col("merch_type") == "Y").cast("double"), F.lit(0.0)).alias("year_round"),
        F.col("multi").cast("double").alias("multi"), (F.col("option_grade") == 2).cast("double").alias("grade_2"),
        (F.col("option_grade") == 3).cast("double").alias("grade_3"),
        F.pmod(F.xxhash64("plu"), F.lit(FOLDS)).cast("int").alias("fold"))


def class_sums(early: DataFrame) -> DataFrame:
    """Sums behind class averages, per class and fold."""
    return early.groupBy(*CLASS, "fold").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_{c}") for c in COMPARED])


def against_class(early: DataFrame, sums: DataFrame, own_fold: bool) -> DataFrame:
    """Add each figure's distance to the class average, 0 without others to compare with.

    Without ``own_fold``, the average leaves out the option's own fold.
    """
    names = ["_n", *[f"_{c}" for c in COMPARED]]
    whole = sums.groupBy(*CLASS).agg(*[F.sum(c).alias(c) for c in names])
    found = early.join(whole, CLASS, "left")
    if not own_fold:
        found = found.join(sums.select(*CLASS, "fold", *[F.col(c).alias(f"own{c}") for c in names]), [*CLASS, "fold"], "left")
        found = found.withColumns({c: F.col(c) - F.coalesce(f"own{c}", F.lit(0)) for c in names})
    return found.withColumns({f"{c}_in_class": F.when(F.col("_n") > 0, F.col(c) - F.col(f"_{c}") / F.col("_n"))
                              .otherwise(F.lit(0.0)) for c in COMPARED})


def _vectors(figures: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(figures)


def _judged(model: LogisticRegressionModel, figures: DataFrame) -> DataFrame:
    return model.transform(figures).withColumn("hit_probability", vector_to_array("probability")[1])


def train(early: DataFrame, labels: DataFrame, model_dir: str) -> DataFrame:
    """Save a model of which options become hits, and test it on the run that it learns from.

    ``early`` holds the features of the run's options, ``labels`` their dept_code, option and
    label.  Returns dept_code, option, week_start, is_hit and hit_probability, judged
    without any row of the same product.  The saved model has learnt from all options.
    """
    sums = class_sums(early)
    known = labels.select("dept_code", "option", (F.col("label") == HIT).alias("is_hit"))
    rows = _vectors(against_class(early, sums, own_fold=False)).join(known, ["dept_code", "option"])
    rows = rows.withColumn("label", F.col("is_hit").cast("double"))
    columns = ["dept_code", "option", "week_start", "is_hit", "hit_probability"]
    sums.write.parquet(os.path.join(model_dir, "classes"))
    if rows.isEmpty():
        return rows.withColumn("hit_probability", F.lit(0.5)).select(*columns)
    regression = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
    regression.fit(rows).save(os.path.join(model_dir, "regression"))
    judged = []
    for fold in range(FOLDS):
        others, own = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        judged.append(own.withColumn("hit_probability", F.lit(0.5)) if others.isEmpty()
                      else _judged(regression.fit(others), own))
    return reduce(DataFrame.unionByName, [j.select(*columns) for j in judged])


def forecast(spark: SparkSession, model_dir: str, early: DataFrame) -> DataFrame:
    """Probability that each option will be a hit, by a saved model; no label is needed."""
    sums = spark.read.parquet(os.path.join(model_dir, "classes"))
    model = LogisticRegressionModel.load(os.path.join(model_dir, "regression"))
    return _judged(model, _vectors(against_class(early, sums, own_fold=True))).select(
        "dept_code", "option", "week_start", "hit_probability")
