"""Each corpus job over a warehouse folder with <table>.parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from optiscore.llm import (centroids, licenses, packing, quality_model, quality_rules, repeats, sharding,
                           simhash, subword, toxicity, warc)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt at random into 40 shards of equal row counts."""
    placed = sharding.assign_shards(table(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    return quality_rules.apply_line_rules(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lost_words")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen earlier."""
    return repeats.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    return warc.archive_pages(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens filled with all documents."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = table(spark, folder, "documents")
    return quality_model.score_documents(docs, quality_model.train(docs, table(spark, folder, "labels")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and a checksum of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = subword.encode_documents(table(spark, folder, "documents"), model)
    decoded = subword.decode_documents(encoded, model)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"),
                          F.length("text").cast("long").alias("decoded_chars"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster, after five rounds from 40 centroids."""
    return centroids.cluster_vectors(table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    docs = table(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, table(spark, folder, "labels")))
