"""From post records to typed posts, and the records that yield none.

All of these are narrow (no shuffle): one pass over the records, one JSON
parse per payload. They work unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions import payload as P
from tidings.functions.values import parse_count, parse_post_time

RECORD_KEY = ("msg_partition", "msg_offset")
COUNT_FIELDS = ("followers_count", "retweet_count", "favorite_count")


def extract_posts(records: DataFrame, keep=("msg_partition", "msg_offset", "broker_ts")) -> DataFrame:
    """Every record with the six post fields extracted as text (nulls when invalid)."""
    return records.select(*keep, "payload", P.post_fields(F.col("payload")).alias("post")).select(
        *keep, "payload", "post.*")


def parse_posts(records: DataFrame,
                keep=("msg_partition", "msg_offset", "broker_ts")) -> DataFrame:
    """Valid records only, with the six fields as text. Invalid ones are skipped."""
    return (extract_posts(records, keep)
            .where(F.col("tweet").isNotNull())
            .select(*keep, *P.POST_FIELDS))


def type_posts(posts: DataFrame) -> DataFrame:
    """created_at as a UTC timestamp and the three counts as BIGINT (null if unparsable)."""
    typed = {"created_at": parse_post_time(F.col("created_at"))}
    typed.update({c: parse_count(F.col(c)) for c in COUNT_FIELDS})
    return posts.withColumns(typed)


def classify_records(records: DataFrame) -> DataFrame:
    """Every record with its validation outcome (``valid`` or a rejection reason)."""
    extracted = records.select("msg_partition", "msg_offset", "broker_ts", "payload",
                               P.post_fields(F.col("payload"), ("tweet",)).alias("post"))
    return extracted.withColumn("outcome", P.rejection_reason(F.col("payload"), F.col("post")))


def quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot yield a post, with the first reason that applies."""
    return (classify_records(records)
            .where(F.col("outcome") != P.VALID)
            .select("msg_partition", "msg_offset", "broker_ts",
                    F.col("outcome").alias("reason"),
                    P.readable_payload(F.col("payload")).alias("payload_text")))


def validation_counts(records: DataFrame) -> DataFrame:
    """Rows per validation outcome; the counts sum to the number of records."""
    return classify_records(records).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, msg_partition, msg_offset): a replayed read is dropped.

    Copies of a record are identical, so any copy may stand for it; the
    aggregate keeps the first one seen and pre-aggregates before the shuffle.
    Producer retries sit at other offsets and are separate records.
    """
    return records.dropDuplicates(["topic", "msg_partition", "msg_offset"])
