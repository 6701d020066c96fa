"""The corpus operators over tables in one folder, with their production settings.

Each job takes ``(spark, data_dir)``, reads ``<table>.parquet`` there and returns
one row per document (or per packed piece) with a digest of what was found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barledger.llm import (decontaminate, divergence, exact_dedup, language_id, licenses, packing, pii, quality, secret_scan,
                           shingle_join, simhash, toxicity)
from barledger.llm.sampling import fold
from barledger.llm.spans import count_kind, spans_text


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, with every text's SHA-256."""
    return exact_dedup.text_groups(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside fold 0."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train_language_model(docs.where(fold("doc_id") != 0))
    found = language_id.language_column(F.col("text"), model)
    return docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of those found by pattern alone."""
    found = _table(spark, data_dir, "documents").select("doc_id", secret_scan.secrets_column(F.col("text")).alias("s"))
    return found.select("doc_id", *[count_kind(F.col("s"), k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS],
                        F.sha2(spans_text(F.col("s"), secret_scan.BASE_KINDS), 256).alias("base_sha256"),
                        spans_text(F.col("s")).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of that found by strict patterns."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", pii.pii_column(F.col("text"), pii.train_candidate_model(docs)).alias("s"))
    return found.select("doc_id", *[count_kind(F.col("s"), k).alias(f"n_{k}") for k in pii.BASE_KINDS],
                        F.sha2(spans_text(F.col("s"), pii.BASE_KINDS), 256).alias("base_sha256"),
                        spans_text(F.col("s")).alias("spans"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels in every document."""
    return licenses.licence_notices(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 0."""
    docs = _table(spark, data_dir, "documents")
    network = toxicity.train_toxicity_model(docs, _table(spark, data_dir, "labels").where(fold("doc_id") != 0))
    found = docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"),
                        toxicity.toxicity_column(F.col("text"), network).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of all documents labelled good."""
    trusted = _table(spark, data_dir, "labels").where(F.col("quality") == 1)
    return quality.text_quality(_table(spark, data_dir, "documents"), trusted)


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the sources of each language, and the terms that set each source apart."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return shingle_join.similar_documents(_table(spark, data_dir, "documents"))
