"""The corpus flow: decode, inspect, prepare and split the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import corpus as C
from tidings.plans.common import english_stop_words
from tidings.session import new_run_dir
from tidings.sources.files import read_corpus_csv, write_corpus
from tidings.sources.tables import read_table, spread


def _corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled corpus, spread over the cluster's cores if the scan is narrow."""
    return spread(read_table(spark, base_dir, "training_posts"))


def decode_corpus_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.decode_corpus(_corpus(spark, base_dir))


def dedupe_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.distinct_rows(C.decode_corpus(_corpus(spark, base_dir)))


def clean_corpus_text(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidings.functions.text import clean_text
    return _corpus(spark, base_dir).select(
        "line_no", clean_text(F.col("text"), unicode=True).alias("cleaned"))


def strip_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    stop = english_stop_words(spark, base_dir)
    return _corpus(spark, base_dir).select(
        "line_no", C.process_text(F.col("text"), stop).alias("sentence"))


def prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.prepare_corpus(_corpus(spark, base_dir), english_stop_words(spark, base_dir))


def prepare_training_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the corpus job: write ``labels, sentence`` as CSV and return what was written."""
    out_dir = new_run_dir(spark, "prepared-corpus")
    write_corpus(prepared(spark, base_dir), out_dir)
    return read_corpus_csv(spark, out_dir).select("labels", "sentence")


def corpus_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.profile(_corpus(spark, base_dir), english_stop_words(spark, base_dir))


def corpus_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.null_counts(C.decode_corpus(_corpus(spark, base_dir)), ["line_no", "label", "text"])


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = C.distinct_rows(C.decode_corpus(_corpus(spark, base_dir)))
    return (rows.where(F.col("label").isNotNull())
            .groupBy("label").agg(F.count(F.lit(1)).alias("n")))


def preview_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five lines with their stored and decoded labels."""
    from tidings.functions.labels import decode_target
    first = read_table(spark, base_dir, "training_posts").orderBy("line_no").limit(5)
    return first.select("line_no", "target", decode_target(F.col("target")).alias("label"), "text")


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.holdout_split(prepared(spark, base_dir))


def split_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return (C.holdout_split(prepared(spark, base_dir))
            .groupBy("split", "labels").agg(F.count(F.lit(1)).alias("n")))


def encode_corpus_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.encode_labels(C.holdout_split(prepared(spark, base_dir)))


def empty_sentence_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty sentences among labelled distinct rows, and among the rows of the prepared corpus."""
    stop = english_stop_words(spark, base_dir)
    rows = C.distinct_rows(C.decode_corpus(_corpus(spark, base_dir)))
    sentence = C.process_text(F.col("text"), stop)
    before = rows.where(F.col("label").isNotNull()).agg(F.count_if(sentence == "").alias("before"))
    after = C.prepare_corpus(_corpus(spark, base_dir), stop).agg(F.count_if(F.col("sentence") == "").alias("after"))
    return before.select("before", after.scalar().alias("after"))


def corpus_duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.duplicate_count(C.decode_corpus(_corpus(spark, base_dir)))


# DuckDB statements of what some of these jobs return, over views named as the
# input tables. Tests run them next to the Spark jobs.
DECODED_CORPUS_DUCKDB = """
WITH decoded AS (
  SELECT line_no,
         CASE regexp_replace(target, '^\\s+|\\s+$', '', 'g')
              WHEN '0' THEN 'NEGATIVE' WHEN '2' THEN 'NEUTRAL' WHEN '4' THEN 'POSITIVE' END AS label,
         text
  FROM training_posts)
"""

DECODE_CORPUS_TARGETS_SQL = DECODED_CORPUS_DUCKDB + "SELECT line_no, label, text FROM decoded"

DEDUPE_CORPUS_SQL = DECODED_CORPUS_DUCKDB + "SELECT DISTINCT label, text FROM decoded"

CLASS_BALANCE_SQL = DECODED_CORPUS_DUCKDB + """
SELECT label, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT label, text FROM decoded) WHERE label IS NOT NULL GROUP BY label
"""

CORPUS_NULL_COUNTS_SQL = DECODED_CORPUS_DUCKDB + """
SELECT 'line_no' AS column_name, CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS nulls FROM decoded
UNION ALL SELECT 'label', CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) FROM decoded
UNION ALL SELECT 'text', CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) FROM decoded
"""

CORPUS_DUPLICATE_COUNT_SQL = DECODED_CORPUS_DUCKDB + """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT label, text FROM decoded)) AS BIGINT)
         AS duplicates
FROM decoded
"""

PREVIEW_CORPUS_SQL = DECODED_CORPUS_DUCKDB + """
SELECT d.line_no, t.target, d.label, d.text
FROM decoded d JOIN training_posts t USING (line_no) ORDER BY line_no LIMIT 5
"""
