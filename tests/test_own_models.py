"""Callers' models, topics and the choice of settings."""

import math
import os
import random
from collections import Counter

import brute as B
import pytest

from tidings.model import tuning
from tidings.model.classifier import load_model, score_texts
from tidings.model.own import score_with_model


def test_a_model_that_fails_stops_nothing_and_loads_once(spark, scratch):
    def load():
        with open(f"{scratch}/{os.getpid()}", "a") as file:
            file.write("x")

        def answer(text):
            if "bad" in text:
                raise ValueError(text)
            return "POSITIVE", 0.7 if "even" in text else 0.71
        return answer

    posts = spark.createDataFrame([(text,) for text in ["", "bad", "even", "good"] * 2000], "cleaned_tweet string").repartition(4)
    found = Counter((r.cleaned_tweet, r.label, r.sentiment) for r in score_with_model(posts, load).collect())
    assert found == {("", None, "unknown"): 2000, ("bad", None, "unknown"): 2000, ("even", "POSITIVE", "neutral"): 2000,
                     ("good", "POSITIVE", "positive"): 2000}
    assert all(os.path.getsize(f"{scratch}/{name}") == 1 for name in os.listdir(scratch))


def test_other_test_rows_change_only_the_test_figure(spark):
    words = {0: ["bad", "sad", "grim"], 1: ["good", "glad", "fine"]}
    draw = random.Random(1)
    rows = [(" ".join(draw.choices(words[i % 2], k=2) + draw.choices(["a", "b", "c", "d", "e"], k=3)), i % 2,
             "test" if i % 5 == 0 else "train") for i in range(400)]
    swapped = [(text, 1 - label if split == "test" else label, split) for text, label, split in rows]
    choices = [tuning.candidates(5)[i] for i in (1, 3)]
    one, other = (tuning.tune(spark.createDataFrame(table, "sentence string, label_id int, split string"), [], choices)
                  for table in (rows, swapped))
    assert [row[:5] for row in one.rows] == [row[:5] for row in other.rows]
    assert one.rows[0][2] == sum(split == "train" for _, _, split in rows)
    assert max(row[5] or 0 for row in one.rows) == pytest.approx(1) and max(row[5] or 0 for row in other.rows) == pytest.approx(0)
