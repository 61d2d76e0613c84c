"""The enrichment chain of the stream job, as one DataFrame function.

records -> valid posts -> typed fields, hashtags, cleaned text -> sentiment ->
engagement. One row out per valid record in; no shuffle unless the scorer
needs one (the service-reply scorer joins on the record key). The same
function runs on a batch table and on a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import clean_text, hashtags
from tidings.operators import sentiment as S
from tidings.operators.posts import parse_posts, type_posts

ENRICHED_COLUMNS = ("msg_partition", "msg_offset", "user", "tweet", "created_at",
                    "followers_count", "retweet_count", "favorite_count", "hashtags",
                    "cleaned_tweet", "sentiment", "engagement")

# A scorer adds a lower-case ``label`` column from ``cleaned_tweet`` (and keys).
Scorer = Callable[[DataFrame], DataFrame]


def lexicon_scorer(entries: dict[str, float]) -> Scorer:
    """Label cleaned text positive / negative / neutral by summed word polarity."""
    def score(df: DataFrame) -> DataFrame:
        # Polarity is its own column so the label's two comparisons share one sum.
        scored = df.withColumn("polarity", S.polarity(F.col("cleaned_tweet"), entries))
        return scored.withColumn("label", S.polarity_label(F.col("polarity")))
    return score


def reply_scorer(reply_sentiments: DataFrame) -> Scorer:
    """Label each record with the scoring service's stored reply (``unknown`` if none).

    ``reply_sentiments`` has one row per record key (see
    :func:`tidings.operators.replies.latest_reply_sentiment`). The join is a
    left equi-join on (msg_partition, msg_offset); adaptive execution picks
    broadcast or sort-merge from the actual sizes.
    """
    replies = reply_sentiments.select("msg_partition", "msg_offset",
                                      F.col("sentiment").alias("label"))

    def score(df: DataFrame) -> DataFrame:
        joined = df.join(replies, ["msg_partition", "msg_offset"], "left")
        return joined.withColumn("label", F.coalesce("label", F.lit("unknown")))
    return score


def add_text_features(posts: DataFrame) -> DataFrame:
    return posts.withColumns({
        "hashtags": hashtags(F.col("tweet")),
        "cleaned_tweet": clean_text(F.col("tweet")),
    })


def weigh(scored: DataFrame) -> DataFrame:
    """Final sentiment (``unknown`` for empty cleaned text) and engagement."""
    with_sentiment = scored.withColumn(
        "sentiment", S.post_sentiment(F.col("cleaned_tweet"), F.col("label")))
    return with_sentiment.withColumn(
        "engagement", S.engagement(F.col("followers_count"), F.col("favorite_count"),
                                   F.col("retweet_count"), F.col("sentiment")))


def enrich_posts(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Valid post records with typed fields, hashtags, cleaned text, sentiment and engagement."""
    posts = type_posts(parse_posts(records, keep=("msg_partition", "msg_offset")))
    return weigh(scorer(add_text_features(posts))).select(*ENRICHED_COLUMNS)


def enrich_typed(posts: DataFrame, scorer: Scorer, keep=()) -> DataFrame:
    """The same chain for posts that already carry typed fields (e.g. exports)."""
    cols = [*keep, *[c for c in ENRICHED_COLUMNS if c not in ("msg_partition", "msg_offset")]]
    return weigh(scorer(add_text_features(posts))).select(*cols)


def rescored(posts: DataFrame, entries: dict[str, float]) -> DataFrame:
    """Enriched posts with the lexicon's sentiment where it was unknown though there is text.

    These rows get a new engagement and ``rescored`` becomes true; all others stay as they are.
    """
    waiting = (F.col("sentiment") == "unknown") & (F.col("cleaned_tweet") != "")
    marked = posts.withColumn("waiting", waiting).withColumn("polarity", S.polarity(F.col("cleaned_tweet"), entries))
    label = F.when(F.col("waiting"), S.polarity_label(F.col("polarity"))).otherwise(F.col("sentiment"))
    weight = S.engagement(F.col("followers_count"), F.col("favorite_count"), F.col("retweet_count"), F.col("sentiment"))
    return (marked.withColumn("sentiment", label)
            .withColumn("engagement", F.when(F.col("waiting"), weight).otherwise(F.col("engagement")))
            .withColumn("rescored", F.col("rescored") | F.col("waiting")).drop("waiting", "polarity"))
