"""The labelled training corpus: decoding, inspection, preparation and splits.

Preparation order matters and follows the corpus job: decode labels, take the
distinct (label, text) rows *before* cleaning, drop unlabelled rows, clean with
the Unicode rules and strip stop words, then drop empty sentences. Different
raw texts may clean to the same sentence; those rows are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.labels import LABEL_IDS, decode_target, label_to_id
from tidings.functions.text import clean_text, remove_stop_words, trim_space

SPLIT_SEED = 42
TEST_FRACTION = 0.1


def decode_corpus(corpus: DataFrame) -> DataFrame:
    """(line_no, label, text) with label NEGATIVE / NEUTRAL / POSITIVE or null."""
    return corpus.select("line_no", decode_target(F.col("target")).alias("label"), "text")


def distinct_rows(decoded: DataFrame) -> DataFrame:
    """Whole-row distinct (label, text); null equals null, text compares exactly."""
    return decoded.select("label", "text").distinct()


def stop_list(stop_words: DataFrame, lang: str = "en") -> list[str]:
    """The stop words of one language, lower-cased and trimmed."""
    words = (stop_words.where(F.col("lang") == lang)
             .select(F.lower(trim_space(F.col("word"))).alias("w"))
             .distinct().collect())
    return [r["w"] for r in words]


def process_text(text, stop: list[str]):
    """Unicode cleaning, then stop-word removal: the sentence a model sees."""
    return remove_stop_words(clean_text(text, unicode=True), stop)


def prepare_corpus(corpus: DataFrame, stop: list[str]) -> DataFrame:
    """(labels, sentence) rows ready for training; no empty sentence, no null label."""
    rows = distinct_rows(decode_corpus(corpus)).where(F.col("label").isNotNull())
    # A generator keeps the filter below from being pushed under the distinct, where it would clean every text twice.
    prepared = rows.select(F.col("label").alias("labels"),
                           F.explode(F.array(process_text(F.col("text"), stop))).alias("sentence"))
    return prepared.where(F.col("sentence") != "")


def profile(corpus: DataFrame, stop: list[str]) -> DataFrame:
    """Rows, nulls, copies, distinct rows, empty sentences and rows kept, in one row.

    One shuffle: rows are counted per distinct (label, text) pair, and every
    figure is a sum over those pairs.
    """
    pairs = decode_corpus(corpus).groupBy("label", "text").agg(F.count(F.lit(1)).alias("c"))
    sentence = process_text(F.col("text"), stop)
    labelled = F.col("label").isNotNull()
    figures = pairs.agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("label").isNull(), F.col("c"))).alias("null_labels"),
        F.sum(F.when(F.col("text").isNull(), F.col("c"))).alias("null_texts"),
        F.sum(F.col("c") - 1).alias("duplicate_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(labelled & (sentence == "")).alias("empty_sentences"),
        F.count_if(labelled & (sentence != "")).alias("prepared_rows"))
    return figures.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "rows", "null_labels", "null_texts", "duplicate_rows", "distinct_rows",
        "empty_sentences", "prepared_rows")])


def split_bucket(key, seed: int = SPLIT_SEED):
    """First 8 hex digits of md5("<seed>:<key>") as an unsigned 32-bit integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def holdout_split(prepared: DataFrame, test_fraction: float = TEST_FRACTION,
                  seed: int = SPLIT_SEED) -> DataFrame:
    """Assign ``test`` when bucket / 2^32 < fraction, else ``train``.

    Keyed on the sentence, so equal sentences land on the same side whatever
    the row order or partitioning.
    """
    ratio = split_bucket(F.col("sentence"), seed) / F.lit(float(2 ** 32))
    return prepared.withColumn(
        "split", F.when(ratio < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def encode_labels(split: DataFrame) -> DataFrame:
    """Keep the two trained classes and add their integer id (NEGATIVE 0, POSITIVE 1)."""
    return (split.where(F.col("labels").isin(*LABEL_IDS))
            .withColumn("label_id", label_to_id(F.col("labels"))))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls per column in one pass, one row per column."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in columns])))


def duplicate_count(decoded: DataFrame) -> DataFrame:
    """Rows beyond the first of each (label, text) pair, and the row count."""
    per_pair = decoded.groupBy("label", "text").agg(F.count(F.lit(1)).alias("c"))
    totals = per_pair.agg(F.sum("c").alias("rows"), F.sum(F.col("c") - 1).alias("duplicates"))
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("rows", "duplicates")])
