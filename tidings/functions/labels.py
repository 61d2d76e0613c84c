"""Sentiment labels: corpus targets, model outputs and service replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.text import trim_space

POSITIVE, NEGATIVE, NEUTRAL = "POSITIVE", "NEGATIVE", "NEUTRAL"
# Evaluation class order: POSITIVE, NEGATIVE, NEUTRAL.
CLASSES = (POSITIVE, NEGATIVE, NEUTRAL)
# Ids of the two trained classes.
LABEL_IDS = {NEGATIVE: 0, POSITIVE: 1}
# Corpus targets: 0 negative, 2 neutral, 4 positive.
TARGET_LABELS = {"0": NEGATIVE, "2": NEUTRAL, "4": POSITIVE}
# Confidence gate of the scoring service.
GATE_THRESHOLD = 0.7


def decode_target(target: Column) -> Column:
    """0/2/4 (white space trimmed) to NEGATIVE/NEUTRAL/POSITIVE; anything else null."""
    mapping = F.create_map(*[F.lit(x) for kv in TARGET_LABELS.items() for x in kv])
    return F.try_element_at(mapping, trim_space(target))


def gate_label(label: Column, score: Column, threshold: float = GATE_THRESHOLD) -> Column:
    """Keep POSITIVE/NEGATIVE only when the score is strictly above the threshold."""
    confident = score > F.lit(threshold)
    return (F.when(label.isNull() | score.isNull(), F.lit(None).cast("string"))
            .when((label == POSITIVE) & confident, F.lit(POSITIVE))
            .when((label == NEGATIVE) & confident, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def positive_probability(label: Column, score: Column) -> Column:
    """``score`` when the label starts with P, else ``1 - score``; null label or score is null."""
    return (F.when(label.isNull(), F.lit(None).cast("double"))
            .when(label.startswith("P"), score)
            .otherwise(F.lit(1.0) - score))


def bucket_three_way(p: Column) -> Column:
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p <= F.lit(0.4), F.lit(NEGATIVE))
            .when(p >= F.lit(0.7), F.lit(POSITIVE))
            .otherwise(F.lit(NEUTRAL)))


def bucket_binary(p: Column) -> Column:
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < F.lit(0.5), F.lit(NEGATIVE))
            .otherwise(F.lit(POSITIVE)))


def argmax(values: Column) -> Column:
    """0-based index of the largest element; the first wins a tie; null if empty."""
    return F.when(F.size(values) > 0,
                  (F.array_position(values, F.array_max(values)) - 1).cast("int"))


def id_to_label(label_id: Column) -> Column:
    return (F.when(label_id == 0, F.lit(NEGATIVE))
            .when(label_id == 1, F.lit(POSITIVE)))


def label_to_id(label: Column) -> Column:
    return (F.when(label == NEGATIVE, F.lit(0))
            .when(label == POSITIVE, F.lit(1))).cast("int")


def reply_sentiment(status: Column, body: Column) -> Column:
    """A service reply as lower-case sentiment; failures and odd bodies are ``unknown``."""
    upper = F.upper(body)
    ok = (status == 200) & body.isNotNull()
    return (F.when(~F.coalesce(ok, F.lit(False)), F.lit("unknown"))
            .when(upper.contains("POSITIVE"), F.lit("positive"))
            .when(upper.contains("NEGATIVE"), F.lit("negative"))
            .when(upper.contains("NEUTRAL"), F.lit("neutral"))
            .otherwise(F.lit("unknown")))
