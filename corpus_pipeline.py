"""Prepares a document corpus for language-model training.

Documents without a language, exact copies, near copies and benchmark passages
go; what stays is packed into training sequences. Each stage reads what the one
before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barledger.llm.decontaminate import drop_contaminated
from barledger.llm.exact_dedup import drop_exact_duplicates
from barledger.llm.language_id import keep_determined, train_language_model
from barledger.llm.packing import pack_documents
from barledger.llm.sampling import fold
from barledger.llm.simhash import drop_near_duplicates
from barledger.session import work_dir


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be told."""
    return keep_determined(docs, train_language_model(docs.where(fold("doc_id") != 0)))


def exact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passages to speak of."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences, ids included."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language", language_stage),
    ("exact copies", exact_stage),
    ("near copies", near_stage),
    ("benchmark", benchmark_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``sf_dir`` and returns the packed pieces."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
