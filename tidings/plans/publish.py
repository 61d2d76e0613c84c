"""The publish flow: collector exports to post messages, and their enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.values import parse_count, parse_post_time
from tidings.operators.enrich import enrich_typed, lexicon_scorer
from tidings.operators.exports import published_messages
from tidings.operators.posts import COUNT_FIELDS, extract_posts
from tidings.plans.common import lexicon
from tidings.schemas import EXPORT_COLUMNS
from tidings.session import new_run_dir
from tidings.sources.files import read_csv_by_header, write_export_files
from tidings.sources.messages import message_value, write_messages_batch
from tidings.sources.tables import read_table, spread
from tidings.streaming.jobs import start_export_load

MESSAGE_FIELDS = ("user", "tweet", "created_at", "followers_count", "retweet_count",
                  "favorite_count")
FILLED_FLAGS = ("followers_filled", "retweets_filled", "favorites_filled")


def publish_post_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the exports as the collector's files, publish these, and return the messages.

    There is one message for each export row: six fields and flags for counts the cell lacked.
    """
    run = new_run_dir(spark, "publish")
    write_export_files(read_table(spark, base_dir, "post_exports"), f"{run}/exports")
    publish_export_files(spark, f"{run}/exports", f"{run}/messages")
    return spark.read.parquet(f"{run}/messages").select("export_file", *MESSAGE_FIELDS, *FILLED_FLAGS)


def load_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the exports as the collector's files and load their folder as a stream into one post table."""
    run = new_run_dir(spark, "export-load")
    write_export_files(read_table(spark, base_dir, "post_exports"), f"{run}/exports")
    arriving = read_csv_by_header(spark, f"{run}/exports", list(EXPORT_COLUMNS), stream=True)
    start_export_load(arriving, f"{run}/posts", f"{run}/checkpoint", {"availableNow": True}).awaitTermination()
    return spark.read.parquet(f"{run}/posts")


def message_payloads(messages: DataFrame) -> DataFrame:
    """The JSON value published for each message (null fields kept as ``null``)."""
    return messages.select(message_value(*MESSAGE_FIELDS).alias("value"))


def publish_export_files(spark: SparkSession, export_dir: str, target: str, fmt: str = "parquet",
                         run_time: str | None = None) -> None:
    """Read the collector's CSV files by their headers and publish each row as a JSON message.

    Files keep a message's fields and flags as columns beside its value.
    """
    exports = read_csv_by_header(spark, export_dir, list(EXPORT_COLUMNS))
    published = published_messages(exports, F.lit(run_time) if run_time else None)
    value = message_value(*MESSAGE_FIELDS).alias("value")
    kept = () if fmt == "kafka" else ("export_file", *MESSAGE_FIELDS, *FILLED_FLAGS)
    write_messages_batch(published.select(value, *kept), fmt, target)


def export_payload_round_trip(spark: SparkSession, base_dir: str, run_time: str = "2026-04-01 00:00:00") -> DataFrame:
    """Publish all exports, then decode the written messages, to see what survives.

    ``null_fields`` names the fields that a message holds as null.
    """
    path = f"{new_run_dir(spark, 'published')}/messages"
    published = published_messages(read_table(spark, base_dir, "post_exports"), F.lit(run_time))
    write_messages_batch(message_payloads(published), "parquet", path)
    written = spark.read.parquet(path).select(F.col("value").cast("binary").alias("payload"))
    fields = F.from_json(F.col("payload").cast("string"), "map<string,string>")
    nulls = F.sort_array(F.map_keys(F.map_filter(fields, lambda _, value: value.isNull())))
    posts = extract_posts(written, keep=()).withColumn("null_fields", nulls)
    return posts.select("user", "tweet", "created_at", *[parse_count(F.col(name)).alias(name) for name in COUNT_FIELDS],
                        "null_fields")


def enrich_exported_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows published as messages, then enriched as the stream job would."""
    msgs = published_messages(spread(read_table(spark, base_dir, "post_exports")))
    typed = msgs.withColumn("created_at", parse_post_time(F.col("file_created_at")))
    return enrich_typed(typed, lexicon_scorer(lexicon(spark, base_dir)), keep=("export_file",))
