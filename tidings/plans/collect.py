"""The collection flow over saved search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import search as Q
from tidings.operators.exports import EXPORT_FIELDS, export_rows
from tidings.operators.profiles import newest_sightings, profile_sightings, profile_spans
from tidings.plans.common import lexicon
from tidings.session import new_run_dir
from tidings.sources.files import read_csv_by_header, write_exports
from tidings.sources.store import merge_into_store, read_store
from tidings.sources.tables import read_table
from tidings.sources.versions import PART, VersionedTable

# Topic keywords of the collector's search, matched as whole phrases.
TOPIC_KEYWORDS = ["machine learning", "neural nets", "data science", "computer vision",
                  "robotics", "chatbot", "gpu", "llm", "ai"]
TOPIC_LANG = "en"
# Parts that the profile history lies in, by author; a merge rewrites those of the authors it brings.
PROFILE_PARTS = 16


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_responses")


def search_response_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.response_posts(_responses(spark, base_dir))


def search_response_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.response_users(_responses(spark, base_dir))


def attach_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.attach_authors(_responses(spark, base_dir)).select("response_id", "position", "post_id", "author_id", *Q.AUTHOR_COLUMNS)


def observed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.observed_fields(_responses(spark, base_dir))


def collection_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_rows(_responses(spark, base_dir))


def write_collection(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write one CSV export per response, columns in sorted name order."""
    write_exports(collection_rows(spark, base_dir), out_dir, "response_id", "position",
                  ["position", *EXPORT_FIELDS])


def collect_search_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the collection job and return the rows read back from its CSV exports."""
    out_dir = new_run_dir(spark, "search-exports")
    write_collection(spark, base_dir, out_dir)
    back = read_csv_by_header(spark, out_dir, with_file_name=False)
    return back.select(F.col("response_id").cast("bigint"), F.col("position").cast("int"),
                       "id", "author_id", "conversation_id", "created_at", "geo", "lang",
                       "location", "name", "profile_image_url", "public_metrics",
                       "reply_settings", "source", "text", "username", "verified")


def merge_responses(responses: DataFrame, table: str) -> None:
    """Add the posts of responses that the table doesn't hold yet, so a repeated merge changes nothing."""
    posts = Q.response_posts(responses, carry=("fetched_at",))
    merge_into_store(posts, table, key=["position", "response_id"])


def collected_posts(spark: SparkSession, table: str) -> DataFrame:
    """The post table by post id: the newest version of each post and how often it was seen."""
    return Q.merge_posts(read_store(spark, table))


def merge_collected_posts(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge all responses into the post table (a new one, if none is named) and return its posts."""
    table = table or f"{new_run_dir(spark, 'collected')}/posts"
    merge_responses(_responses(spark, base_dir), table)
    return collected_posts(spark, table)


def post_metric_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reposts and likes that each post gained between fetches, also by the hour."""
    return Q.metric_growth(Q.response_posts(_responses(spark, base_dir), carry=("fetched_at",)))


def search_topic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, authors, sentiment and likes for each searched topic and day."""
    return Q.topic_report(_responses(spark, base_dir), lexicon(spark, base_dir))


def merge_profiles(responses: DataFrame, path: str, parts: int = PROFILE_PARTS) -> None:
    """Add the responses' author profiles to the history at ``path``, in any order and any number of times.

    The history keeps all sightings in one table and the spans that follow from them in another. Spans are
    derived again in all parts that the responses touch, so late ones fall into place. A merge that stopped
    halfway is completed by running it again.
    """
    spark = responses.sparkSession
    seen, history = VersionedTable(spark, f"{path}/sightings"), VersionedTable(spark, f"{path}/history")
    part = F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("string").alias(PART)

    def merge(known: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new.drop(PART)
        return newest_sightings(rows if known is None else rows.unionByName(known)).select("*", part)

    touched = seen.update(profile_sightings(responses).select("*", part), merge)
    if touched:
        history.replace(profile_spans(seen.read(touched)).select("*", part), touched)


def author_profile_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Merge all responses into the profile history (a new one, if none is named) and return its spans."""
    path = path or new_run_dir(spark, "profiles")
    merge_profiles(_responses(spark, base_dir), path)
    spans = VersionedTable(spark, f"{path}/history").read()
    return profile_spans(profile_sightings(_responses(spark, base_dir).limit(0))) if spans is None else spans


def keyword_post_search(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = Q.merge_posts(Q.response_posts(_responses(spark, base_dir), carry=("fetched_at",)))
    return Q.keyword_search(merged, TOPIC_KEYWORDS, TOPIC_LANG).select("post_id", "text")


# DuckDB statements of what some of these jobs return, over views named as the
# input tables. Tests run them next to the Spark jobs.
SEARCH_RESPONSE_POSTS_SQL = """
WITH exploded AS (
  SELECT response_id, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS position,
         unnest(data) AS p
  FROM search_responses)
SELECT response_id, position, p.id AS post_id, p.text, p.created_at, p.lang, p.source,
       p.public_metrics.retweet_count, p.public_metrics.reply_count, p.public_metrics.like_count,
       p.public_metrics.quote_count, p.public_metrics.bookmark_count,
       p.public_metrics.impression_count, p.geo, p.conversation_id, p.reply_settings, p.author_id
FROM exploded WHERE p IS NOT NULL
"""

MERGE_COLLECTED_POSTS_SQL = """
WITH posts AS (""" + SEARCH_RESPONSE_POSTS_SQL + """),
versions AS (
  SELECT p.*, r.fetched_at,
         row_number() OVER (PARTITION BY post_id
                            ORDER BY r.fetched_at DESC, p.response_id DESC, p.position DESC) AS rn,
         count(*) OVER (PARTITION BY post_id) AS times_seen
  FROM posts p JOIN search_responses r USING (response_id)
  WHERE post_id IS NOT NULL)
SELECT post_id, text, created_at, lang, author_id, retweet_count, reply_count, like_count,
       quote_count, impression_count, conversation_id, fetched_at, response_id,
       CAST(times_seen AS BIGINT) AS times_seen
FROM versions WHERE rn = 1
"""

POST_METRIC_GROWTH_SQL = """
WITH posts AS (""" + SEARCH_RESPONSE_POSTS_SQL + """),
versions AS (
  SELECT post_id, r.fetched_at, retweet_count, like_count
  FROM posts p JOIN search_responses r USING (response_id)
  WHERE post_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id, r.fetched_at ORDER BY p.response_id DESC, p.position DESC) = 1),
pairs AS (
  SELECT *, lag(fetched_at) OVER w AS previous_fetched_at,
         retweet_count - lag(retweet_count) OVER w AS retweet_gain, like_count - lag(like_count) OVER w AS like_gain
  FROM versions WINDOW w AS (PARTITION BY post_id ORDER BY fetched_at))
SELECT post_id, fetched_at, previous_fetched_at, retweet_gain, like_gain,
       (retweet_gain + like_gain) / ((epoch_us(fetched_at) - epoch_us(previous_fetched_at)) / 3600000000.0) AS gain_per_hour
FROM pairs WHERE previous_fetched_at IS NOT NULL
"""

KEYWORD_POST_SEARCH_SQL = """
WITH merged AS (""" + MERGE_COLLECTED_POSTS_SQL + """)
SELECT post_id, text FROM merged
WHERE lang = 'en' AND regexp_matches(text,
  '(^|[^A-Za-z0-9_])(machine learning|neural nets|data science|computer vision|robotics|chatbot|gpu|llm|ai)([^A-Za-z0-9_]|$)', 'i')
"""
