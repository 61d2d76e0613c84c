"""Choosing the sentiment classifier's settings by cross-validation within the training split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.model.classifier import feature_pipeline, preparation_stage
from tidings.operators.evaluation import binary_metrics

FOLDS = 5
COLUMNS = {"featuresCol": "features", "labelCol": "label_id"}


@dataclass(frozen=True)
class Candidate:
    settings: str
    estimator: Estimator


def candidates(passes: int = 50) -> list[Candidate]:
    """Logistic regression with weak to strong regularisation, and naive Bayes, over the same word features."""
    regressions = [Candidate(f"logistic regression, regularisation {strength}",
                             LogisticRegression(regParam=strength, maxIter=passes, **COLUMNS))
                   for strength in (0.003, 0.03, 0.3)]
    return [*regressions, Candidate("naive Bayes, smoothing 1", NaiveBayes(smoothing=1.0, **COLUMNS))]


def _macro_f1(model, rows: DataFrame) -> tuple[int, float]:
    pairs = model.transform(rows).select(F.col("label_id").alias("truth"), F.col("prediction").cast("int").alias("prediction"))
    found = binary_metrics(pairs).first()
    return found["n"], found["macro_f1"] or 0.0


@dataclass
class Tuned:
    """The chosen model, from raw text to prediction, and one row ``(candidate, ..., test_macro_f1)`` for each candidate."""

    model: PipelineModel
    settings: str
    rows: list[tuple[int, str, int, float, bool, float | None]]


def tune(encoded: DataFrame, stop_words: list[str], choices: list[Candidate] | None = None) -> Tuned:
    """Judge every candidate on each fold of the training rows, fitted on the others, and fit the best on all of them.

    ``encoded`` has ``sentence, label_id, split``. Equal sentences share a fold. The best mean of the folds'
    macro F1 wins, ties by order. Test rows are looked at once, with the chosen model.
    """
    choices = choices or candidates()
    features = feature_pipeline().getStages()[:-1]
    rows = encoded.select("sentence", "label_id", "split", F.pmod(F.xxhash64("sentence"), F.lit(FOLDS)).alias("fold"))
    for stage in features:
        rows = stage.transform(rows)
    rows = rows.select("label_id", "split", "fold", "features").persist()
    train = rows.where(F.col("split") == "train")
    judged = []
    for choice in choices:
        results = [_macro_f1(choice.estimator.fit(train.where(F.col("fold") != fold)), train.where(F.col("fold") == fold))
                   for fold in range(FOLDS)]
        judged.append((sum(n for n, _ in results), sum(score for _, score in results) / FOLDS))
    best = max(range(len(choices)), key=lambda i: (judged[i][1], -i))
    final = choices[best].estimator.fit(train)
    tested = _macro_f1(final, rows.where(F.col("split") == "test"))[1]
    rows.unpersist()
    return Tuned(PipelineModel(stages=[preparation_stage(stop_words), *features, final]), choices[best].settings,
                 [(i + 1, choice.settings, judged[i][0], judged[i][1], i == best, tested if i == best else None)
                  for i, choice in enumerate(choices)])
