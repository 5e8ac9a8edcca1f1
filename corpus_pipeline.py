"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from optiscore.llm import packing, quality_model, quality_rules, repeats, simhash
from optiscore.session import new_work_dir, temporary_work_dirs

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that break a rule, and documents that are rejected."""
    judged = quality_rules.apply_line_rules(docs, keep=("lang", "source"))
    return judged.where("kept").select("doc_id", F.col("clean_text").alias("text"), "lang", "source",
                                       F.length("clean_text").cast("long").alias("n_chars"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier, taught by the labelled raw documents, finds good."""
    raw, labels = (spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in ("documents", "labels"))
    return quality_model.keep_good(docs.select(COLUMNS), quality_model.train(raw, labels))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_one(docs.select(COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out strings of 100 bytes that an earlier document, or the same, already has."""
    return (repeats.drop_repeats(docs.select(COLUMNS))
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and place it in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", clean_lines),
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated strings", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a warehouse folder.

    The table of every stage stays for inspection; what a stage saved on its way
    to it is removed.
    """
    table = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        with temporary_work_dirs():
            stage(spark, table, folder).write.parquet(path)
        table = spark.read.parquet(path)
    return table
