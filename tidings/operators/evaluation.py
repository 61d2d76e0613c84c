"""Evaluation of predicted labels against corpus labels.

Everything derives from pair counts per (truth, prediction), so the only
shuffle is one small aggregate however many predictions there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.labels import CLASSES


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(truth, prediction, n) over pairs with both sides non-null."""
    return (pairs.where(F.col("truth").isNotNull() & F.col("prediction").isNotNull())
            .groupBy("truth", "prediction").agg(F.count(F.lit(1)).alias("n")))


def accuracy(pairs: DataFrame) -> DataFrame:
    """(pairs, correct, accuracy); accuracy is null when there are no pairs."""
    valid = pairs.where(F.col("truth").isNotNull() & F.col("prediction").isNotNull())
    agg = valid.agg(F.count(F.lit(1)).alias("pairs"),
                    F.count_if(F.col("truth") == F.col("prediction")).alias("correct"))
    return agg.select("pairs", "correct",
                      F.when(F.col("pairs") > 0, F.col("correct") / F.col("pairs"))
                      .alias("accuracy"))


def class_grid(spark: SparkSession, classes=CLASSES) -> DataFrame:
    """Every (truth, predicted) pair of the given classes, as a tiny literal table."""
    cells = [F.struct(F.lit(t).alias("truth"), F.lit(p).alias("predicted"))
             for t in classes for p in classes]
    return spark.range(1).select(F.inline(F.array(*cells)))


def confusion_matrix(pairs: DataFrame, classes=CLASSES) -> DataFrame:
    """Dense counts for every (truth, predicted) class pair, zeros included."""
    counts = pair_counts(pairs).withColumnRenamed("prediction", "predicted")
    grid = class_grid(pairs.sparkSession, classes)
    return (grid.join(counts, ["truth", "predicted"], "left")
            .select("truth", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def classification_report(pairs: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages.

    Classes are the labels that occur as truth or prediction. Rows are keyed
    by their own class name.
    """
    counts = pair_counts(pairs)
    by_truth = counts.groupBy(F.col("truth").alias("class_name")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    by_pred = counts.groupBy(F.col("prediction").alias("class_name")).agg(
        F.sum("n").alias("predicted"))
    per_class = (by_truth.join(by_pred, "class_name", "full")
                 .select("class_name",
                         F.coalesce("support", F.lit(0)).alias("support"),
                         F.coalesce("tp", F.lit(0)).alias("tp"),
                         F.coalesce("predicted", F.lit(0)).alias("predicted")))
    scored = per_class.select(
        "class_name", "support",
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("support")).alias("recall"))
    scored = scored.withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    total = F.sum("support")
    averages = scored.agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("w_f"),
        total.alias("all"))
    avg_rows = averages.select(F.inline(F.array(
        F.struct(F.lit("macro avg").alias("class_name"), F.col("m_p").alias("precision"),
                 F.col("m_r").alias("recall"), F.col("m_f").alias("f1"),
                 F.col("all").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_name"), F.col("w_p").alias("precision"),
                 F.col("w_r").alias("recall"), F.col("w_f").alias("f1"),
                 F.col("all").alias("support")))))
    cols = ["class_name", "precision", "recall", "f1", "support"]
    out = scored.select(*cols).unionByName(avg_rows.where(F.col("support").isNotNull()))
    return out.select("class_name", "precision", "recall", "f1",
                      F.col("support").cast("bigint").alias("support"))


def binary_metrics(pairs: DataFrame) -> DataFrame:
    """n, accuracy and macro precision / recall / F1 over classes 0 and 1, in one pass.

    ``pairs`` holds integer ``truth`` and ``prediction``. Every figure is null
    when there are no pairs.
    """
    t, p = F.col("truth"), F.col("prediction")
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(t == p).alias("correct"),
        *[F.count_if((t == c) & (p == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(p == c).alias(f"pred{c}") for c in (0, 1)],
        *[F.count_if(t == c).alias(f"true{c}") for c in (0, 1)])
    prec = [_ratio(F.col(f"tp{c}"), F.col(f"pred{c}")) for c in (0, 1)]
    rec = [_ratio(F.col(f"tp{c}"), F.col(f"true{c}")) for c in (0, 1)]
    f1 = [_f1(prec[c], rec[c]) for c in (0, 1)]
    some = F.col("n") > 0
    return agg.select(
        "n",
        F.when(some, F.col("correct") / F.col("n")).alias("accuracy"),
        F.when(some, (prec[0] + prec[1]) / 2).alias("macro_precision"),
        F.when(some, (rec[0] + rec[1]) / 2).alias("macro_recall"),
        F.when(some, (f1[0] + f1[1]) / 2).alias("macro_f1"))


def compare_scorers(predictions: DataFrame, scorers: list[str], classes=CLASSES) -> DataFrame:
    """``lines, accuracy, macro_f1`` of each scorer over rows ``(scorer, truth, prediction)`` without nulls.

    A scorer without rows has no accuracy and no F1. A class that a scorer neither meets nor predicts has an F1 of 0.
    """
    truth, prediction = F.col("truth"), F.col("prediction")
    f1 = [_ratio(2 * F.count_if((truth == label) & (prediction == label)), F.count_if(truth == label) + F.count_if(prediction == label))
          for label in classes]
    found = (predictions.where(truth.isNotNull() & prediction.isNotNull()).groupBy("scorer")
             .agg(F.count("*").alias("lines"), (F.count_if(truth == prediction) / F.count("*")).alias("accuracy"),
                  (sum(f1[1:], f1[0]) / len(classes)).alias("macro_f1")))
    every = predictions.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, scorers))).alias("scorer"))
    return every.join(found, "scorer", "left").fillna(0, ["lines"])
