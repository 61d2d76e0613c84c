"""Evaluation of stored model outputs and simple baselines against corpus labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import labels as L
from tidings.functions.text import clean_text
from tidings.operators import corpus as C
from tidings.operators import evaluation as E
from tidings.operators.sentiment import polarity, polarity_label
from tidings.plans.common import lexicon
from tidings.plans.corpus import prepared
from tidings.sources.tables import read_table


def _baseline_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "classifier_outputs").where(F.col("model") == "baseline")


def gate_model_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _baseline_outputs(spark, base_dir)
    return out.select("output_id", "label", "score",
                      L.gate_label(F.col("label"), F.col("score")).alias("gated"))


def positive_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _baseline_outputs(spark, base_dir)
    return out.select("output_id", L.positive_probability(F.col("label"), F.col("score")).alias("p"))


def bucket_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    out = _baseline_outputs(spark, base_dir)
    p = L.positive_probability(F.col("label"), F.col("score"))
    return out.select("output_id", L.bucket_three_way(p).alias("three_way"),
                      L.bucket_binary(p).alias("binary"))


def baseline_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(truth, prediction) per baseline output whose line is in the corpus; ungated."""
    truth = C.decode_corpus(read_table(spark, base_dir, "training_posts")) \
        .select("line_no", F.col("label").alias("truth"))
    outputs = _baseline_outputs(spark, base_dir).select("line_no", F.col("label").alias("prediction"))
    return outputs.join(truth, "line_no", "inner")


def baseline_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.accuracy(baseline_pairs(spark, base_dir))


def baseline_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.confusion_matrix(baseline_pairs(spark, base_dir))


def baseline_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.classification_report(baseline_pairs(spark, base_dir))


def baseline_model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline evaluation job's figures in one long table.

    ``section`` is ``accuracy``, ``confusion`` or ``report``; ``key`` names the
    cell (``truth/predicted`` for the matrix, the class for the report) and
    ``metric`` the figure, with its ``value``.
    """
    pairs = baseline_pairs(spark, base_dir)
    acc = E.accuracy(pairs).select(F.inline(F.array(
        F.struct(F.lit("pairs").alias("metric"), F.col("pairs").cast("double").alias("value")),
        F.struct(F.lit("correct").alias("metric"), F.col("correct").cast("double").alias("value")),
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))))) \
        .select(F.lit("accuracy").alias("section"), F.lit("all").alias("key"), "metric", "value")
    cm = E.confusion_matrix(pairs).select(
        F.lit("confusion").alias("section"),
        F.concat_ws("/", "truth", "predicted").alias("key"),
        F.lit("n").alias("metric"), F.col("n").cast("double").alias("value"))
    report = E.classification_report(pairs).select(
        F.col("class_name").alias("key"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in ("precision", "recall", "f1", "support")]))) \
        .select(F.lit("report").alias("section"), "key", "metric", "value")
    return acc.unionByName(cm).unionByName(report)


def logit_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    out = read_table(spark, base_dir, "classifier_outputs").where(F.col("model") == "finetuned")
    pred = L.argmax(F.col("logits"))
    return out.select("output_id", "line_no", pred.alias("pred_id"),
                      L.id_to_label(pred).alias("pred_label"))


def finetuned_eval_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and macro metrics of the newest fine-tuned output per corpus line."""
    outputs = read_table(spark, base_dir, "classifier_outputs").where(F.col("model") == "finetuned")
    latest = (outputs.groupBy("line_no")
              .agg(F.max_by("logits", F.struct("scored_at", "output_id")).alias("logits"))
              .select("line_no", L.argmax(F.col("logits")).alias("prediction")))
    truth = (C.decode_corpus(read_table(spark, base_dir, "training_posts"))
             .select("line_no", L.label_to_id(F.col("label")).alias("truth")))
    pairs = (latest.join(truth, "line_no", "inner")
             .where(F.col("truth").isNotNull() & F.col("prediction").isNotNull()))
    return E.binary_metrics(pairs)


def compare_sentiment_scorers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and macro F1 of the lexicon, the service's model and the fine-tuned one on the labelled corpus.

    Of several outputs of a model for one line, the newest counts.
    """
    corpus = C.decode_corpus(read_table(spark, base_dir, "training_posts")).where(F.col("label").isNotNull())
    truth = corpus.select("line_no", F.col("label").alias("truth"))
    score = polarity(clean_text(F.col("text")), lexicon(spark, base_dir))
    by_lexicon = corpus.select(F.lit("lexicon").alias("scorer"), F.col("label").alias("truth"),
                               F.upper(polarity_label(score)).alias("prediction"))
    newest = F.max_by(F.struct("label", "score", "logits"), F.struct("scored_at", "output_id")).alias("newest")
    outputs = (read_table(spark, base_dir, "classifier_outputs").where(F.col("model").isin("baseline", "finetuned"))
               .groupBy("model", "line_no").agg(newest).select("model", "line_no", "newest.*"))
    prediction = (F.when(F.col("model") == "baseline", L.gate_label(F.col("label"), F.col("score")))
                  .otherwise(L.id_to_label(L.argmax(F.col("logits")))))
    by_model = outputs.join(truth, "line_no").select(F.col("model").alias("scorer"), "truth", prediction.alias("prediction"))
    return E.compare_scorers(by_lexicon.unionByName(by_model), ["lexicon", "baseline", "finetuned"])


def majority_class_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accuracy of always predicting the training split's most common class."""
    encoded = C.encode_labels(C.holdout_split(prepared(spark, base_dir)))
    split, label = F.col("split"), F.col("labels")

    def n_where(cond):
        return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")

    counts = encoded.agg(
        n_where((split == "train") & (label == L.NEGATIVE)).alias("train_neg"),
        n_where((split == "train") & (label == L.POSITIVE)).alias("train_pos"),
        n_where(split == "test").alias("test_rows"),
        n_where((split == "test") & (label == L.NEGATIVE)).alias("test_neg"),
        n_where((split == "test") & (label == L.POSITIVE)).alias("test_pos"))
    # Ties (including an empty training split) go to NEGATIVE.
    positive_wins = F.col("train_pos") > F.col("train_neg")
    majority = F.when(positive_wins, F.lit(L.POSITIVE)).otherwise(F.lit(L.NEGATIVE))
    hits = F.when(positive_wins, F.col("test_pos")).otherwise(F.col("test_neg"))
    return counts.select(
        majority.alias("majority_label"), "test_rows",
        F.when(F.col("test_rows") > 0, hits / F.col("test_rows")).alias("accuracy"))


# DuckDB statements of what some of these jobs return, over views named as the
# input tables. Tests run them next to the Spark jobs.
GATE_MODEL_LABELS_SQL = """
SELECT output_id, label, score,
       CASE WHEN label IS NULL OR score IS NULL THEN NULL
            WHEN label = 'POSITIVE' AND score > 0.7::DOUBLE THEN 'POSITIVE'
            WHEN label = 'NEGATIVE' AND score > 0.7::DOUBLE THEN 'NEGATIVE'
            ELSE 'NEUTRAL' END AS gated
FROM classifier_outputs WHERE model = 'baseline'
"""

POSITIVE_PROBABILITY_DUCKDB = """
WITH probs AS (
  SELECT output_id, line_no, label, score,
         CASE WHEN label IS NULL THEN NULL
              WHEN starts_with(label, 'P') THEN score ELSE 1.0::DOUBLE - score END AS p
  FROM classifier_outputs WHERE model = 'baseline')
"""

POSITIVE_PROBABILITY_SQL = POSITIVE_PROBABILITY_DUCKDB + "SELECT output_id, p FROM probs"

BUCKET_PROBABILITY_SQL = POSITIVE_PROBABILITY_DUCKDB + """
SELECT output_id,
       CASE WHEN p IS NULL THEN NULL WHEN p <= 0.4::DOUBLE THEN 'NEGATIVE'
            WHEN p >= 0.7::DOUBLE THEN 'POSITIVE' ELSE 'NEUTRAL' END AS three_way,
       CASE WHEN p IS NULL THEN NULL WHEN p < 0.5::DOUBLE THEN 'NEGATIVE' ELSE 'POSITIVE' END AS binary
FROM probs
"""

LOGIT_PREDICTIONS_SQL = """
SELECT output_id, line_no,
       CASE WHEN len(logits) > 0 THEN CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END
         AS pred_id,
       CASE WHEN len(logits) > 0 THEN
         CASE list_position(logits, list_max(logits)) - 1 WHEN 0 THEN 'NEGATIVE' WHEN 1 THEN 'POSITIVE' END
       END AS pred_label
FROM classifier_outputs WHERE model = 'finetuned'
"""

BASELINE_PAIRS_DUCKDB = """
WITH pairs AS (
  SELECT CASE regexp_replace(t.target, '^\\s+|\\s+$', '', 'g')
              WHEN '0' THEN 'NEGATIVE' WHEN '2' THEN 'NEUTRAL' WHEN '4' THEN 'POSITIVE' END AS truth,
         o.label AS prediction
  FROM classifier_outputs o JOIN training_posts t USING (line_no)
  WHERE o.model = 'baseline'),
valid AS (SELECT * FROM pairs WHERE truth IS NOT NULL AND prediction IS NOT NULL)
"""

BASELINE_ACCURACY_SQL = BASELINE_PAIRS_DUCKDB + """
SELECT CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE truth = prediction) AS BIGINT) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE truth = prediction) / count(*)::DOUBLE END
         AS accuracy
FROM valid
"""

BASELINE_CONFUSION_MATRIX_SQL = BASELINE_PAIRS_DUCKDB + """
, classes(c) AS (VALUES ('POSITIVE'), ('NEGATIVE'), ('NEUTRAL'))
SELECT t.c AS truth, p.c AS predicted,
       CAST((SELECT count(*) FROM valid v WHERE v.truth = t.c AND v.prediction = p.c) AS BIGINT) AS n
FROM classes t, classes p
"""
