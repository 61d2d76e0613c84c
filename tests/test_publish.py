"""Export rows to messages: the metrics cell and the published JSON."""

import json
from collections import Counter

from pyspark.sql import functions as F

import brute as B
from tidings.operators.exports import published_messages
from tidings.plans.publish import message_payloads, publish_export_files
from tidings.schemas import EXPORT_COLUMNS, POST_EXPORTS
from tidings.sources.files import write_exports
from tidings.sources.tables import read_table

CELLS = ["{'retweet_count': 3, 'like_count': 9}", "{'retweet_count': 0}", "{'retweet_count': None}",
         "", None, "oops", "[1]", "{'retweet_count': 3", '{"followers_count": 10, "favorite_count": null}',
         "{'retweet_count': True, 'followers_count': -4,}", "{'favorite_count': 1.5}",
         "{'retweet_count': 1, 'retweet_count': 2}"]


def _exports(spark, cells):
    rows = []
    for i, cell in enumerate(cells):
        row = dict.fromkeys(EXPORT_COLUMNS)
        row.update(export_file=f"f{i}.csv", username="u" if i % 2 else None,
                   text="t" if i % 3 else None, public_metrics=cell,
                   created_at=None if i == 0 else "2026-01-05T08:09:10.123Z")
        rows.append(tuple(row[c] for c in EXPORT_COLUMNS))
    return spark.createDataFrame(rows, POST_EXPORTS)


def test_metrics_cells(spark):
    got = {r.export_file: r for r in published_messages(_exports(spark, CELLS), F.lit("RUN")).collect()}
    for i, cell in enumerate(CELLS):
        row = dict.fromkeys(EXPORT_COLUMNS)
        row.update(export_file=f"f{i}.csv", username="u" if i % 2 else None,
                   text="t" if i % 3 else None, public_metrics=cell,
                   created_at=None if i == 0 else "2026-01-05T08:09:10.123Z")
        exp = B.published(row)
        g = got[f"f{i}.csv"]
        for k, v in exp.items():
            assert g[k] == v, (cell, k)


def test_odd_exports_match_plain_python(spark, odd_dir):
    exports = read_table(spark, odd_dir, "post_exports")
    cols = ["export_file", "user", "tweet", "created_at", "followers_count", "retweet_count",
            "favorite_count", "followers_filled", "retweets_filled", "favorites_filled"]
    got = Counter(tuple(r) for r in published_messages(exports, F.lit("RUN")).select(*cols).collect())
    exp = Counter(tuple(B.published(r.asDict())[c] for c in cols) for r in exports.collect())
    assert got == exp


def test_published_messages_decode_to_the_same_fields(spark, odd_dir):
    from tidings.plans import publish
    names = ["followers_count", "retweet_count", "favorite_count"]
    sent = publish.published_messages(read_table(spark, odd_dir, "post_exports"), F.lit("2026-04-01 00:00:00"))
    expected = sorted(repr((r.user, r.tweet, r.created_at, *(r[n] for n in names), sorted(n for n in names if r[n] is None)))
                      for r in sent.collect())
    assert sorted(repr(tuple(r)) for r in publish.export_payload_round_trip(spark, odd_dir).collect()) == expected


def test_a_key_with_the_other_quote_mark_is_another_key(spark):
    # Cells made up for the test.
    from tidings.functions.metrics import metric_pairs, metric_value
    cells = spark.createDataFrame([("""{"x'followers_count": 5}""",), ("""{'followers_count': 6}""",)], "c string")
    assert [r.v for r in cells.select(metric_value(metric_pairs(F.col("c")), "followers_count").alias("v")).collect()] == [None, 6]


def test_column_types_come_from_the_tables(spark, odd_dir):
    from tidings.plans.summaries import table_column_types
    found = {(r.table_name, r.column_name): r for r in table_column_types(spark, odd_dir).collect()}
    posts = read_table(spark, odd_dir, "training_posts")
    row = found["training_posts", "text"]
    assert (row.position, row.data_type, row.null_count) == (3, "string", posts.where("text is null").count())
    assert found["classifier_outputs", "logits"].data_type == "array<double>"


def test_export_files_give_the_same_messages_as_their_table(spark, odd_dir, scratch):
    exports = read_table(spark, odd_dir, "post_exports")
    write_exports(exports, scratch + "/exports", "export_file", "id", [c for c in EXPORT_COLUMNS if c != "export_file"])
    publish_export_files(spark, scratch + "/exports", scratch + "/messages", run_time="now")
    found = Counter(r.value for r in spark.read.parquet(scratch + "/messages").collect())
    expected = message_payloads(published_messages(exports, F.lit("now")))
    assert found and found == Counter(r.value for r in expected.collect())
