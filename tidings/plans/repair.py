"""Repairs of the enriched store: rows that are already stored get better values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.enrich import rescored
from tidings.plans.common import lexicon
from tidings.plans.streams import enrich_with_service_replies
from tidings.session import new_run_dir
from tidings.sources.store import RANGE_SIZE
from tidings.sources.versions import PART, VersionedTable


def record_part() -> Column:
    """Stored posts lie in parts by record position, so that a repair rewrites few of them."""
    return F.floor(F.col("msg_offset") / RANGE_SIZE).cast("string").alias(PART)


def store_posts(table: VersionedTable, enriched: DataFrame) -> None:
    """Put enriched posts into a table that can be repaired; parts that it already holds are replaced."""
    table.replace(enriched.select("*", F.lit(False).alias("rescored"), record_part()))


def rescore_stored_posts(table: VersionedTable, entries: dict[str, float]) -> list[str]:
    """Score posts with the lexicon that the service left unknown; returns the parts written anew.

    Only parts with such posts are rewritten, and all switch at once. A second run finds none.
    """
    posts = table.read()
    if posts is None:
        return []
    waiting = posts.where((F.col("sentiment") == "unknown") & (F.col("cleaned_tweet") != ""))
    touched = [row[0] for row in waiting.select(record_part()).distinct().collect()]
    if touched:
        table.replace(rescored(table.read(touched), entries).select("*", record_part()))
    return touched


def rescore_unknown_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill the store as the service-scored stream does, repair it, and return its posts."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'repair')}/posts")
    store_posts(table, enrich_with_service_replies(spark, base_dir))
    rescore_stored_posts(table, lexicon(spark, base_dir))
    columns = ("msg_partition", "msg_offset", "sentiment", "engagement", "rescored")
    posts = table.read()
    if posts is None:
        return spark.createDataFrame([], "msg_partition int, msg_offset bigint, sentiment string, engagement double, rescored boolean")
    return posts.select(*columns)
