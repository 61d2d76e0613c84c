"""Sentiment: the word-polarity lexicon scorer and the engagement weight.

The lexicon is a list of a language's words. It is normalised (lower case, trimmed,
repeated words averaged, null polarity ignored) in Spark and then held as a hash
table inside the scoring expression. Scoring is thus a narrow expression that works the
same on a stream, and a word costs one lookup however long the list is.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import trim_space

# Words for each bucket of the hash table, on average at most.
BUCKET_WORDS = 4


def normalise_lexicon(lexicon: DataFrame) -> DataFrame:
    """(word, polarity): lower-cased, trimmed words with the mean of their polarities."""
    return (lexicon.where(F.col("polarity").isNotNull())
            .select(F.lower(trim_space(F.col("word"))).alias("word"), "polarity")
            .where(F.col("word") != "")
            .groupBy("word").agg(F.avg("polarity").alias("polarity")))


def lexicon_entries(lexicon: DataFrame) -> dict[str, float]:
    """The normalised lexicon as a dict."""
    return {r["word"]: float(r["polarity"]) for r in normalise_lexicon(lexicon).collect()}


def lexicon_lookup(entries: dict[str, float]) -> Callable[[Column], Column]:
    """A function from a word to its polarity, null for other words.

    The table is an array of small maps; a word's checksum names its map. It is
    written as JSON, which Spark turns into one constant when it plans the query.
    """
    buckets: list[dict[str, float]] = [{} for _ in range(len(entries) // BUCKET_WORDS + 1)]
    for word, value in sorted(entries.items()):
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = value
    table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,double>>")
    return lambda word: F.try_element_at(
        F.get(table, (F.crc32(word.cast("binary")) % len(buckets)).cast("int")), word)


def polarity(cleaned: Column, entries: dict[str, float]) -> Column:
    """Sum of word polarities over the space-split cleaned text, rounded half-up to 6 places."""
    value = lexicon_lookup(entries)
    tokens = F.split(cleaned, " ")
    total = F.aggregate(tokens, F.lit(0.0),
                        lambda acc, t: acc + F.coalesce(value(t), F.lit(0.0)))
    return F.round(total, 6)


def polarity_label(p: Column) -> Column:
    return (F.when(p > 0, F.lit("positive"))
            .when(p < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def post_sentiment(cleaned: Column, label: Column) -> Column:
    """``unknown`` for empty cleaned text (nothing to score), else the scorer's label."""
    return F.when(cleaned == "", F.lit("unknown")).otherwise(label)


def engagement(followers: Column, favorites: Column, retweets: Column, sentiment: Column) -> Column:
    """followers x (1 if positive else 0) x (favorites + retweets) in DOUBLE; null if a count is."""
    positive = F.when(sentiment == "positive", F.lit(1.0)).otherwise(F.lit(0.0))
    return (followers.cast("double") * positive
            * (favorites.cast("double") + retweets.cast("double")))
