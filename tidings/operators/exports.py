"""Collector exports: wide post rows written as CSV, and the messages published from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.metrics import metric_pairs, metric_present, metric_value
from tidings.functions.values import parse_post_time
from tidings.operators.search import METRIC_FIELDS, attach_authors

# Export columns besides the record position, in code point order.
EXPORT_FIELDS = ("author_id", "conversation_id", "created_at", "geo", "id", "lang", "location",
                 "name", "profile_image_url", "public_metrics", "reply_settings", "source",
                 "text", "username", "verified")

# The three counts a message carries, with the metric key each is read from
# and the flag that records a missing key.
MESSAGE_COUNTS = (("followers_count", "followers_filled"),
                  ("retweet_count", "retweets_filled"),
                  ("favorite_count", "favorites_filled"))


def _metrics_json(prefix: str = "") -> Column:
    metrics = F.struct(*[F.col(f"{prefix}{m}").alias(m) for m in METRIC_FIELDS])
    present = F.col("has_metrics")
    return F.when(present, F.to_json(metrics, {"ignoreNullFields": "false"}))


def export_rows(responses: DataFrame) -> DataFrame:
    """One wide row per returned post: post fields and its author's fields.

    The post keeps its own id and author_id; the author never overwrites
    them. ``public_metrics`` becomes JSON text, ``verified`` ``True``/``False``.
    Failed responses have no posts and so give no rows.
    """
    verified = (F.when(F.col("verified"), F.lit("True"))
                .when(~F.col("verified"), F.lit("False")))
    return attach_authors(responses).select(
        "response_id", "position", F.col("post_id").alias("id"), "author_id",
        "conversation_id", "created_at", "geo", "lang", "location", "name",
        "profile_image_url", _metrics_json().alias("public_metrics"), "reply_settings",
        "source", "text", "username", verified.alias("verified"))


def published_messages(exports: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Six-field post messages from export rows, one per row (copies kept).

    ``user``/``tweet`` come from ``username``/``text`` with null as ``""``; a
    null ``created_at`` becomes the run time. Counts come from the metrics
    cell: a present key gives its integer (null for None/True/False/null); an
    absent key gives null and sets the matching ``*_filled`` flag.
    """
    now = run_time if run_time is not None else F.date_format(
        F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    pairs = metric_pairs(F.col("public_metrics"))
    counts = {}
    for name, flag in MESSAGE_COUNTS:
        counts[name] = metric_value(pairs, name)
        counts[flag] = ~metric_present(pairs, name)
    return exports.select(
        "export_file",
        F.coalesce("username", F.lit("")).alias("user"),
        F.coalesce("text", F.lit("")).alias("tweet"),
        F.coalesce("created_at", now).alias("created_at"),
        F.col("created_at").alias("file_created_at"),
        *[c.alias(k) for k, c in counts.items()])


def typed_exports(exports: DataFrame) -> DataFrame:
    """Posts of export files with real types, one for each row (copies kept).

    Where ``id`` equals ``author_id`` the collector wrote the author's id over the post's, so ``post_id`` is null.
    """
    pairs = metric_pairs(F.col("public_metrics"))
    return exports.select(
        "export_file", F.when(~F.col("id").eqNullSafe(F.col("author_id")), F.col("id")).alias("post_id"),
        "author_id", "username", "text", "lang", parse_post_time(F.col("created_at")).alias("created_at"),
        F.when(F.col("verified") == "True", True).when(F.col("verified") == "False", False).alias("verified"),
        *[metric_value(pairs, name).alias(name) for name in ("retweet_count", "like_count")])
