"""All-history summaries of enriched posts: counts, top-k and per-author totals.

Each is a partial aggregate, a shuffle on the group key and a final aggregate.
Hot keys (one author writes a tenth of all posts; ``#ai`` leads the tags) are
harmless here because partial aggregation collapses them before the shuffle.
Top-k uses ``orderBy(...).limit(k)``, which plans as a per-partition
take-ordered, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.values import utc_day


def sentiment_counts(enriched: DataFrame) -> DataFrame:
    """Posts per sentiment, ``unknown`` included."""
    return enriched.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))


def tag_occurrences(enriched: DataFrame, *keep: str) -> DataFrame:
    """One row per hashtag occurrence (a post with ``#ai #ai`` gives two)."""
    return enriched.select(*keep, F.explode("hashtags").alias("hashtag"))


def hashtag_counts(enriched: DataFrame) -> DataFrame:
    """Occurrences per exact tag string."""
    return tag_occurrences(enriched).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))


def ranked(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (ties already broken by order)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used tags; ties by tag in code point order."""
    out = ranked(counts, k, [F.desc("n"), F.asc("hashtag")])
    return out.select("rank", "hashtag", "n")


def engagement_by_sentiment(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("engagement"), F.lit(0.0)).alias("engagement_sum"),
        F.count_if(F.col("engagement").isNull()).alias("null_engagement"))


def top_posting_users(posts: DataFrame, k: int = 10) -> DataFrame:
    """Authors with the most posts, and their share of all posts (with or without author).

    The posts are counted in one pass: the rollup's row for all of them ranks before the authors, as 0.
    """
    counts = posts.rollup("user").agg(F.count(F.lit(1)).alias("posts"), F.grouping("user").alias("all"))
    order = [F.desc("all"), F.desc("posts"), F.asc("user")]
    top = ranked(counts.where((F.col("all") == 1) | (F.col("user") != "")), k + 1, order)
    share = F.col("posts") / F.first("posts").over(Window.orderBy("rank"))
    return (top.select((F.col("rank") - 1).alias("rank"), "user", "posts", share.alias("share"))
            .where(F.col("rank") > 0))


def user_engagement_totals(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("user").isNotNull())
            .groupBy("user").agg(
                F.count(F.lit(1)).alias("posts"),
                F.count_if(F.col("sentiment") == "positive").alias("positive_posts"),
                F.sum("engagement").alias("engagement_sum"),
                F.max("followers_count").alias("max_followers")))


def sentiment_by_hashtag(enriched: DataFrame) -> DataFrame:
    return (tag_occurrences(enriched, "sentiment")
            .groupBy("hashtag", "sentiment").agg(F.count(F.lit(1)).alias("n")))


def daily_hashtag_counts(enriched: DataFrame) -> DataFrame:
    """Tag occurrences per UTC day of posting (late arrivals count on their posting day)."""
    dated = enriched.where(F.col("created_at").isNotNull())
    return (tag_occurrences(dated, utc_day(F.col("created_at")).alias("day"))
            .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n")))


def engagement_points(enriched: DataFrame) -> DataFrame:
    """One chart point per post; no aggregation."""
    return enriched.select("msg_partition", "msg_offset", "followers_count",
                           "engagement", "sentiment")


def null_and_empty_counts(df: DataFrame, typed: dict, fields: list[str]) -> DataFrame:
    """Per field: rows whose typed value is null and rows whose raw text is ``""``.

    One aggregation pass computes every count; the single result row is then
    turned into one row per field.
    """
    aggs = []
    for f in fields:
        aggs.append(F.count_if(typed[f].isNull()).alias(f"{f}__nulls"))
        aggs.append(F.count_if(F.col(f) == "").alias(f"{f}__empties"))
    per_field = F.array(*[F.struct(F.lit(f).alias("field"),
                                   F.col(f"{f}__nulls").alias("nulls"),
                                   F.col(f"{f}__empties").alias("empties")) for f in fields])
    return df.agg(*aggs).select(F.inline(per_field))


def hourly_sentiment_counts(enriched: DataFrame) -> DataFrame:
    """Posts per UTC hour of posting and sentiment; posts without a valid time are left out.

    Late arrivals count in the hour they were posted, not the hour they arrived.
    """
    dated = enriched.where(F.col("created_at").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 3600) * 3600)
    return (dated.groupBy(hour.alias("hour"), "sentiment")
            .agg(F.count(F.lit(1)).alias("n")))


def author_top_hashtags(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Each author's ``k`` most used tags (ties by tag), with occurrence counts.

    Tags are first counted per (author, tag) with a partial aggregate, so a
    prolific author contributes one row per distinct tag, not per post, to the
    per-author ranking window.
    """
    counts = (tag_occurrences(enriched.where(F.col("user").isNotNull()), "user")
              .groupBy("user", "hashtag").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("user").orderBy(F.desc("n"), F.asc("hashtag"))
    ranked_tags = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked_tags.where(F.col("rank") <= k).select("user", "rank", "hashtag", "n")


def rising_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """For each day the ``k`` tags whose use rose most over the calendar day before.

    ``counts`` has one row ``(day, hashtag, n)`` for each day and tag. A tag without a row for
    the day before had no use then. Ties go to the larger ``n``, then to the tag in code point order.
    """
    before = counts.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("n").alias("n_before"))
    rose = (counts.join(before, ["day", "hashtag"], "left").fillna(0, ["n_before"])
            .where(F.col("n") > F.col("n_before")))
    order = Window.partitionBy("day").orderBy(F.desc(F.col("n") - F.col("n_before")), F.desc("n"), "hashtag")
    return (rose.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "rank", "hashtag", "n", "n_before"))


def related_hashtags(tagged: DataFrame, k: int = 5) -> DataFrame:
    """For each tag the ``k`` tags most closely tied to it by use in the same posts.

    Closeness is the number of posts with both tags over that of posts with either. Ties go to the
    larger number of shared posts, then to the tag in code point order. A pair is counted from one side only.
    """
    tags = tagged.select(F.array_distinct("hashtags").alias("tags"))
    used = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("posts"))
    later = F.filter("tags", lambda tag: tag > F.col("first"))
    pairs = (tags.select("tags", F.explode("tags").alias("first")).select("first", F.explode(later).alias("second"))
             .groupBy("first", "second").agg(F.count("*").alias("shared_posts")))
    for side in ("first", "second"):
        pairs = pairs.join(used.select(F.col("tag").alias(side), F.col("posts").alias(f"{side}_posts")), side)
    closeness = F.col("shared_posts") / (F.col("first_posts") + F.col("second_posts") - F.col("shared_posts"))
    sides = [F.struct(F.col(a).alias("hashtag"), F.col(b).alias("related")) for a, b in (("first", "second"), ("second", "first"))]
    order = Window.partitionBy("hashtag").orderBy(F.desc("closeness"), F.desc("shared_posts"), "related")
    return (pairs.select(F.inline(F.array(*sides)), "shared_posts", closeness.alias("closeness"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("hashtag", "rank", "related", "shared_posts", "closeness"))
