"""Training data from raw documents: five stages, each on all that the one before kept.

Run with ``run(spark, base_dir)``. Every stage takes ``(spark, docs, base_dir)``; the
first four return documents with all their columns, the last the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.llm import decontamination, mixing, near_copies, quality, toxicity
from tidings.llm.storage import corpus_table, kept


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, corpus_table(spark, base_dir, "labels"))


def not_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.clean_documents(docs, corpus_table(spark, base_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_copies.without_near_copies(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return decontamination.uncontaminated(docs, corpus_table(spark, base_dir, "benchmark"))


def in_training_order(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mix the sources to their weights and sort by position in training."""
    return mixing.training_order(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_benchmarks),
    ("mixing sources", in_training_order),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take the documents through all stages, each written and read again before the next."""
    docs = corpus_table(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, base_dir), "stage")
    return STAGES[-1][1](spark, docs, base_dir)
