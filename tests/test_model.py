"""Training, saving and reloading the classifier; subword encoding."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidings.model import classifier as M
from tidings.operators import corpus as C
from tidings.sources.tables import read_table


def _encoded(spark, base):
    stop = C.stop_list(read_table(spark, base, "stop_words"))
    prepared = C.prepare_corpus(read_table(spark, base, "training_posts"), stop)
    return C.encode_labels(C.holdout_split(prepared)).cache(), stop


def test_fit_save_reload_same_predictions(spark, small_dir, scratch):
    encoded, stop = _encoded(spark, small_dir)
    model = M.fit_classifier(encoded.where("split = 'train'"), stop)
    path = M.save_model(model, os.path.join(scratch, "model"))
    reloaded = M.load_model(path)
    test = encoded.where("split = 'test'").select("sentence")
    a = M.predict_sentences(model, test).select("sentence", "probability").collect()
    b = M.predict_sentences(reloaded, test).select("sentence", "probability").collect()
    assert [r.probability for r in a] == [r.probability for r in b]
    # Raw text goes through the saved preparation: scoring a raw text equals
    # scoring its prepared sentence.
    raw = spark.createDataFrame([("I LOVE this #Spark café!! https://x.y",), ("",), (None,)], "text string")
    scored = M.score_texts(reloaded, raw).collect()
    assert scored[0].prepared == "love spark café"
    assert scored[1].label is None and scored[1].sentiment == "unknown"
    assert scored[2].label is None and scored[2].sentiment == "unknown"
    assert 0.5 <= scored[0].score <= 1.0 and scored[0].label in ("POSITIVE", "NEGATIVE")


def test_training_ignores_test_rows(spark, small_dir):
    encoded, stop = _encoded(spark, small_dir)
    train = encoded.where("split = 'train'")
    flipped = encoded.withColumn("label_id", F.when(F.col("split") == "test", 1 - F.col("label_id"))
                                 .otherwise(F.col("label_id")))
    a = M.fit_classifier(train, stop)
    b = M.fit_classifier(flipped.where("split = 'train'"), stop)
    assert a.stages[-1].coefficients == b.stages[-1].coefficients
