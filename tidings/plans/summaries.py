"""All-history summaries of the post stream, computed in batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import approx as A
from tidings.operators import posts as P
from tidings.operators import summaries as S
from tidings.plans.common import enriched, records
from tidings.plans.posts import VALID_POSTS_DUCKDB
from tidings.schemas import TABLES
from tidings.sources.tables import read_table, table_path


def _tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid posts with only their hashtags (no scoring needed)."""
    from tidings.functions.text import hashtags
    parsed = P.parse_posts(records(spark, base_dir), keep=())
    return parsed.select(hashtags(F.col("tweet")).alias("hashtags"), "user")


def sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sentiment_counts(enriched(spark, base_dir))


def hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.hashtag_counts(_tagged(spark, base_dir))


def top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most used hashtags over all history."""
    return S.top_hashtags(S.hashtag_counts(_tagged(spark, base_dir)), 10)


def related_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five tags that each tag shares most of its posts with."""
    return S.related_hashtags(_tagged(spark, base_dir), 5)


def engagement_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.engagement_by_sentiment(enriched(spark, base_dir))


def top_posting_users(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = P.parse_posts(records(spark, base_dir), keep=())
    return S.top_posting_users(parsed.select("user"), 10)


def user_engagement_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.user_engagement_totals(enriched(spark, base_dir))


def sentiment_by_hashtag(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sentiment_by_hashtag(enriched(spark, base_dir))


def daily_hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidings.functions.text import hashtags
    from tidings.functions.values import parse_post_time
    parsed = P.parse_posts(records(spark, base_dir), keep=())
    dated = parsed.select(parse_post_time(F.col("created_at")).alias("created_at"),
                          hashtags(F.col("tweet")).alias("hashtags"))
    return S.daily_hashtag_counts(dated)


def approx_distinct_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tags and authors (HyperLogLog++, 1% target error), exact row count."""
    tagged = _tagged(spark, base_dir)
    # posexplode_outer keeps a tagless post as one row with a null position, so
    # each post has exactly one row with position 0 or null: that counts posts.
    per_tag = tagged.select(F.posexplode_outer("hashtags").alias("pos", "hashtag"), "user")
    return per_tag.agg(
        F.approx_count_distinct("hashtag", 0.01).alias("distinct_hashtags"),
        F.approx_count_distinct("user", 0.01).alias("distinct_users"),
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("valid_rows"))


def approx_top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten tags from per-partition Misra-Gries summaries (error <= 0.001 x occurrences)."""
    occurrences = S.tag_occurrences(_tagged(spark, base_dir))
    return A.approx_top_items(occurrences, "hashtag", k=10, relative_error=0.001)


def approx_engagement_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    positive = enriched(spark, base_dir).select(
        F.when(F.col("sentiment") == "positive", F.col("engagement")).alias("engagement"))
    return A.approx_quantiles(positive, "engagement", (0.5, 0.9, 0.99))


def table_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and nulls of every column, as the tables have them now."""
    found = []
    for name in TABLES:
        table = spark.read.parquet(table_path(base_dir, name))
        columns = [F.struct(F.lit(name).alias("table_name"), F.lit(place).alias("position"),
                            F.lit(column).alias("column_name"), F.lit(kind).alias("data_type"),
                            F.count_if(F.col(f"`{column}`").isNull()).alias("null_count"))
                   for place, (column, kind) in enumerate(table.dtypes, 1)]
        found.append(table.agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionByName, found)


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and top-level columns of every input table, counted by Spark."""
    tables = {name: spark.read.parquet(table_path(base_dir, name)) for name in TABLES}
    return reduce(DataFrame.unionByName, [table.select(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(table.columns)).alias("n_columns")) for name, table in tables.items()])


# DuckDB statements of what some of these jobs return, over views named as the
# input tables. Tests run them next to the Spark jobs.
HASHTAG_COUNTS_SQL = VALID_POSTS_DUCKDB + """
, tags AS (
  SELECT unnest(list_filter(string_split(tweet, ' '), lambda x: starts_with(x, '#'))) AS hashtag
  FROM posts)
SELECT hashtag, CAST(count(*) AS BIGINT) AS n FROM tags GROUP BY hashtag
"""

TOP_HASHTAGS_SQL = """
WITH counts AS (""" + HASHTAG_COUNTS_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM counts ORDER BY n DESC, hashtag LIMIT 10
"""

TABLE_SHAPES_SQL = """
WITH cols AS (
  SELECT table_name, CAST(count(*) AS INTEGER) AS n_columns
  FROM information_schema.columns GROUP BY table_name)
SELECT s.table_name, s.n_rows, c.n_columns FROM (
  SELECT 'post_messages' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM post_messages
  UNION ALL SELECT 'service_replies', count(*) FROM service_replies
  UNION ALL SELECT 'post_exports', count(*) FROM post_exports
  UNION ALL SELECT 'search_responses', count(*) FROM search_responses
  UNION ALL SELECT 'training_posts', count(*) FROM training_posts
  UNION ALL SELECT 'classifier_outputs', count(*) FROM classifier_outputs
  UNION ALL SELECT 'sentiment_lexicon', count(*) FROM sentiment_lexicon
  UNION ALL SELECT 'stop_words', count(*) FROM stop_words) s
JOIN cols c USING (table_name)
"""


def hourly_sentiment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per UTC hour of posting and sentiment, for trend charts with late arrivals."""
    return S.hourly_sentiment_counts(enriched(spark, base_dir))


def author_top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each author's three most used hashtags."""
    return S.author_top_hashtags(_tagged(spark, base_dir), 3)

RELATED_HASHTAGS_SQL = VALID_POSTS_DUCKDB + """
, numbered AS (
  SELECT row_number() OVER () AS post, list_filter(string_split(tweet, ' '), lambda x: starts_with(x, '#')) AS tags FROM posts),
uses AS (SELECT DISTINCT post, unnest(tags) AS tag FROM numbered),
used AS (SELECT tag, count(*) AS posts FROM uses GROUP BY tag),
pairs AS (
  SELECT a.tag AS hashtag, b.tag AS related, CAST(count(*) AS BIGINT) AS shared_posts
  FROM uses a JOIN uses b ON a.post = b.post AND a.tag <> b.tag GROUP BY ALL),
measured AS (
  SELECT pairs.*, shared_posts / (x.posts + y.posts - shared_posts) AS closeness
  FROM pairs JOIN used x ON x.tag = hashtag JOIN used y ON y.tag = related)
SELECT hashtag, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY closeness DESC, shared_posts DESC, related) AS INTEGER) AS rank,
       related, shared_posts, closeness
FROM measured QUALIFY rank <= 5
"""
