"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators.corpus import stop_list
from tidings.operators.enrich import enrich_posts, lexicon_scorer
from tidings.operators.sentiment import lexicon_entries
from tidings.sources.tables import read_table, spread


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record table, spread over the cluster's cores if the scan is narrow."""
    return spread(read_table(spark, base_dir, "post_messages"))


def lexicon(spark: SparkSession, base_dir: str) -> dict[str, float]:
    return lexicon_entries(read_table(spark, base_dir, "sentiment_lexicon"))


def english_stop_words(spark: SparkSession, base_dir: str) -> list[str]:
    return stop_list(read_table(spark, base_dir, "stop_words"), "en")


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the stream job: every valid record, enriched with the lexicon."""
    return enrich_posts(records(spark, base_dir), lexicon_scorer(lexicon(spark, base_dir)))
