"""Corpus decoding, preparation, profile and the seeded holdout split."""

import collections

import duckdb
from pyspark.sql import functions as F

import brute as B
from tidings.operators import corpus as C
from tidings.schemas import TRAINING_POSTS
from tidings.sources.tables import read_table


def _stop(odd_dir):
    con = duckdb.connect()
    return sorted({w.strip().lower() for w, lang in con.sql(
        f"select word, lang from '{odd_dir}/stop_words.parquet'").fetchall() if lang == "en"})


def test_decode_targets(spark):
    targets = ["0", "2", "4", " 4", "0 ", "4.0", "04", "1", "3", "neg", "", None, "\t2\n"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(targets)], TRAINING_POSTS)
    got = [r.label for r in C.decode_corpus(df).orderBy("line_no").collect()]
    assert got == [B.decode_target(t) for t in targets]


def test_prepare_and_profile_match_plain_python(spark, odd_dir):
    stop = _stop(odd_dir)
    corpus = read_table(spark, odd_dir, "training_posts")
    rows = [(B.decode_target(r.target), r.text) for r in corpus.collect()]
    distinct = set(rows)
    prepared = [(lab, B.strip_stop(B.clean_unicode(t), set(stop))) for lab, t in distinct if lab]
    kept = [p for p in prepared if p[1] != ""]
    got = collections.Counter(tuple(r) for r in C.prepare_corpus(corpus, stop).collect())
    assert got == collections.Counter(kept)
    prof = C.profile(corpus, stop).first().asDict()
    assert prof == {
        "rows": len(rows), "null_labels": sum(lab is None for lab, _ in rows),
        "null_texts": sum(t is None for _, t in rows), "duplicate_rows": len(rows) - len(distinct),
        "distinct_rows": len(distinct), "empty_sentences": len(prepared) - len(kept),
        "prepared_rows": len(kept)}


def test_split_is_stable_and_complete(spark, odd_dir):
    stop = _stop(odd_dir)
    prepared = C.prepare_corpus(read_table(spark, odd_dir, "training_posts"), stop)
    a = C.holdout_split(prepared)
    b = C.holdout_split(prepared.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == prepared.count()
    per_sentence = a.groupBy("sentence").agg(F.countDistinct("split").alias("k"))
    assert per_sentence.where("k > 1").count() == 0
    for r in a.limit(200).collect():
        assert r.split == B.split_of(r.sentence)
    share = a.where("split = 'test'").count() / a.count()
    assert 0.05 < share < 0.15


def test_encode_labels(spark):
    df = spark.createDataFrame([("NEGATIVE", "a", "train"), ("POSITIVE", "b", "test"),
                                ("NEUTRAL", "c", "train")], "labels string, sentence string, split string")
    got = sorted((r.labels, r.label_id) for r in C.encode_labels(df).collect())
    assert got == [("NEGATIVE", 0), ("POSITIVE", 1)]


def test_duplicates_and_nulls(spark):
    rows = [(1, "0", "a"), (2, "0", "a"), (3, "0", "a"), (4, None, None), (5, "x", None), (6, "4", "a")]
    df = C.decode_corpus(spark.createDataFrame(rows, TRAINING_POSTS))
    assert C.duplicate_count(df).first().asDict() == {"rows": 6, "duplicates": 3}
    nulls = dict(C.null_counts(df, ["line_no", "label", "text"]).collect())
    assert nulls == {"line_no": 0, "label": 2, "text": 2}
