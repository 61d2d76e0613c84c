"""Saved search responses: posts, authors, exports and the merged post table.

A response row holds up to a page of posts and the page's users. Posts find their
authors inside their own row, so unnesting, authors and field sets take one scan
and no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import clean_text
from tidings.functions.values import parse_post_time, utc_day
from tidings.operators.sentiment import polarity, polarity_label, post_sentiment

METRIC_FIELDS = ("retweet_count", "reply_count", "like_count", "quote_count",
                 "bookmark_count", "impression_count")
POST_FIELDS = ("id", "text", "created_at", "lang", "source", "public_metrics", "geo",
               "conversation_id", "reply_settings", "author_id")
USER_FIELDS = ("id", "username", "name", "verified", "profile_image_url", "location")
AUTHOR_COLUMNS = ("username", "name", "verified", "profile_image_url", "location")


def _post_columns(*carry: str) -> list[Column | str]:
    """Columns of a post held in column ``p``, metrics lifted out of their struct."""
    return ["response_id", F.col("position").cast("int").alias("position"),
            F.col("p.id").alias("post_id"), "p.text", "p.created_at", "p.lang", "p.source",
            *[F.col(f"p.public_metrics.{m}").alias(m) for m in METRIC_FIELDS],
            "p.geo", "p.conversation_id", "p.reply_settings", "p.author_id", *carry]


def response_posts(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null element of ``data`` with its 0-based position; metrics lifted.

    ``carry`` names response columns (e.g. ``fetched_at``) copied onto each post.
    """
    exploded = responses.select("response_id", *carry,
                                F.posexplode("data").alias("position", "p"))
    return exploded.where(F.col("p").isNotNull()).select(*_post_columns(*carry))


def response_users(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (response_id, user id); a later entry of the same id wins.

    ``carry`` names response columns copied onto each row.
    """
    tagged = F.transform("includes.users", lambda u, i: F.struct(
        u["id"].alias("id"), (-i).alias("neg_pos"), u.alias("u")))
    # Sorted once for each response, by id and then latest first.
    entries = responses.select("response_id", *carry, F.array_sort(
        F.filter(tagged, lambda e: e["id"].isNotNull())).alias("entries"))
    last = F.filter("entries", lambda e, i: (i == 0) | (e["id"] != F.get("entries", i - 1)["id"]))
    return (entries.select("response_id", *carry, F.explode(last).alias("e"))
            .select("response_id", F.col("e.u.id").alias("user_id"),
                    *[F.col(f"e.u.{c}").alias(c) for c in AUTHOR_COLUMNS], *carry))


def _author_of(post: Column) -> Column:
    """The last user of the same response with the id of the post's author, or null."""
    same = F.filter("includes.users", lambda user: user["id"] == post["author_id"])
    return F.try_element_at(same, F.lit(-1))


def attach_authors(responses: DataFrame) -> DataFrame:
    """Rows of :func:`response_posts` with their authors' fields and ``has_metrics``.

    Posts without an author in their own response keep null author fields.
    """
    pairs = F.transform("data", lambda post: F.struct(post.alias("p"), _author_of(post).alias("author")))
    posts = (responses.select("response_id", F.posexplode(pairs).alias("position", "pair"))
             .select("response_id", "position", "pair.p", "pair.author"))
    return posts.where(F.col("p").isNotNull()).select(
        *_post_columns(), F.col("p.public_metrics").isNotNull().alias("has_metrics"),
        *[F.col(f"author.{c}").alias(c) for c in AUTHOR_COLUMNS])


def _observed(items: str, field: str) -> Column:
    """The field's name if any struct of the array holds a value in it, else null."""
    return F.when(F.exists(items, lambda item: item[field].isNotNull()), F.lit(field))


def observed_fields(responses: DataFrame) -> DataFrame:
    """Per response with posts: sorted field names non-null in a post or an attached author.

    Names are in code point order and ``author`` is always among them.
    """
    with_posts = responses.where(F.exists("data", lambda post: post.isNotNull()))
    rows = with_posts.select("response_id", "data", F.transform("data", _author_of).alias("authors"))
    names = F.array(F.lit("author"), *[_observed("data", f) for f in POST_FIELDS],
                    *[_observed("authors", f) for f in USER_FIELDS])
    return rows.select("response_id", F.array_sort(F.array_distinct(F.array_compact(names))).alias("fields"))


def merge_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the version of the newest fetch, and how often it was seen.

    Newest is the latest fetched_at, then the larger response_id, then the
    larger position, so the order of the rows doesn't matter.
    """
    order = F.struct("fetched_at", "response_id", "position")
    version = F.struct("text", "created_at", "lang", "author_id", "retweet_count",
                       "reply_count", "like_count", "quote_count", "impression_count",
                       "conversation_id", "fetched_at", "response_id")
    return (posts.where(F.col("post_id").isNotNull())
            .groupBy("post_id")
            .agg(F.max_by(version, order).alias("v"), F.count(F.lit(1)).alias("times_seen"))
            .select("post_id", "v.*", "times_seen"))


def keyword_pattern(keywords: list[str]) -> str:
    """Case-insensitive regex: any keyword not touching [A-Za-z0-9_] on either side."""
    alternatives = "|".join(re.escape(k) for k in keywords)
    return f"(?i)(?<![A-Za-z0-9_])(?:{alternatives})(?![A-Za-z0-9_])"


def keyword_search(posts: DataFrame, keywords: list[str], lang: str) -> DataFrame:
    """Posts in ``lang`` whose text contains any keyword phrase as a whole word."""
    return posts.where((F.col("lang") == lang)
                       & F.col("text").rlike(keyword_pattern(keywords)))


def metric_growth(posts: DataFrame) -> DataFrame:
    """What each post gained in reposts and likes from one fetch to the next.

    ``posts`` are those of :func:`response_posts` with ``fetched_at``. A post has one version for each time of
    fetching: of several rows, the one with the larger ``response_id``, then the larger ``position``.
    There is one row for each version but the first. Losses are negative; an unknown count gives an unknown gain.
    """
    counts = ("retweet_count", "like_count")
    versions = (posts.where(F.col("post_id").isNotNull()).groupBy("post_id", "fetched_at")
                .agg(F.max_by(F.struct(*counts), F.struct("response_id", "position")).alias("now")))
    before = Window.partitionBy("post_id").orderBy("fetched_at")
    pairs = versions.select("post_id", "fetched_at", "now", F.lag("fetched_at").over(before).alias("previous_fetched_at"),
                            F.lag("now").over(before).alias("then")).where(F.col("previous_fetched_at").isNotNull())
    retweets, likes = [F.col(f"now.{name}") - F.col(f"then.{name}") for name in counts]
    hours = (F.unix_micros("fetched_at") - F.unix_micros("previous_fetched_at")) / 3_600_000_000
    return pairs.select("post_id", "fetched_at", "previous_fetched_at", retweets.alias("retweet_gain"), likes.alias("like_gain"),
                        ((retweets + likes) / hours).alias("gain_per_hour"))


def topic_report(responses: DataFrame, entries: dict[str, float]) -> DataFrame:
    """For each query and UTC day of posting: its posts, their authors, sentiments and likes.

    A post counts once for each query that returned it, in its newest version. Posts
    without a readable time have a null day. ``entries`` is the lexicon that scores them.
    """
    found = response_posts(responses, carry=("fetched_at", "query")).where(F.col("post_id").isNotNull())
    cleaned = clean_text(F.coalesce("text", F.lit("")))
    posts = merge_posts(found).select(
        "post_id", utc_day(parse_post_time(F.col("created_at"))).alias("day"), "author_id", "like_count",
        post_sentiment(cleaned, polarity_label(polarity(cleaned, entries))).alias("sentiment"))
    by_sentiment = [F.count_if(F.col("sentiment") == label).alias(label) for label in ("positive", "negative", "neutral", "unknown")]
    return (found.select("query", "post_id").distinct().join(posts, "post_id").groupBy("query", "day")
            .agg(F.count("*").alias("posts"), F.count_distinct("author_id").alias("authors"), *by_sentiment,
                 F.coalesce(F.sum("like_count"), F.lit(0)).alias("likes")))
