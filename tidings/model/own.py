"""Sentiment from a model that the caller brings, on tables and on streams."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidings.functions.labels import GATE_THRESHOLD
from tidings.operators.enrich import Scorer

#: A text's label, ``POSITIVE`` or ``NEGATIVE``, and the confidence in it.
Model = Callable[[str], tuple[str, float]]
ANSWER = StructType([StructField("label", StringType()), StructField("confidence", DoubleType())])
TEXTS_AT_ONCE = 512


def model_answer(text: Column, load: Callable[[], Model]) -> Column:
    """``(label, confidence)`` of the model that ``load`` returns; nulls for an empty text or one it fails on.

    ``load`` runs on the executors, once in each Python process, and not again for later batches.
    """
    def predictor():
        model = load()

        def answer(text: str) -> tuple[str | None, float | None]:
            if not text:
                return None, None
            try:
                label, confidence = model(text)
                return str(label), float(confidence)
            except Exception:   # whatever the caller's code raises, the other posts go on
                return None, None

        def predict(texts: np.ndarray) -> dict[str, np.ndarray]:
            answers = [answer(text) for text in texts.ravel()]
            return {"label": np.array([label for label, _ in answers], dtype=object),
                    "confidence": np.array([confidence for _, confidence in answers], dtype=object)}
        return predict

    return predict_batch_udf(predictor, return_type=ANSWER, batch_size=TEXTS_AT_ONCE)(text)


def score_with_model(posts: DataFrame, load: Callable[[], Model]) -> DataFrame:
    """Posts with the model's ``label`` and ``confidence`` for ``cleaned_tweet`` and the ``sentiment`` that follows.

    A label counts if its confidence is above the gate, else the post is neutral; without an answer it is unknown.
    """
    answered = posts.withColumn("answer", model_answer(F.col("cleaned_tweet"), load))
    label, confidence = F.col("answer.label"), F.col("answer.confidence")
    sentiment = (F.when(label.isNull() | confidence.isNull(), F.lit("unknown"))
                 .when(confidence > GATE_THRESHOLD, F.lower(label)).otherwise(F.lit("neutral")))
    return answered.select("*", label.alias("label"), confidence.alias("confidence"), sentiment.alias("sentiment")).drop("answer")


def model_scorer(load: Callable[[], Model]) -> Scorer:
    """The caller's model as the scorer of the enrichment, in batch or in the stream job."""
    return lambda posts: score_with_model(posts, load).withColumn("label", F.col("sentiment")).drop("confidence", "sentiment")
