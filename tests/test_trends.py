"""Daily trends from a stream, and the table with changeable rows that they are kept in."""

import collections
import datetime as dt
import json
import os

import brute as B
import pytest
from pyspark.sql import functions as F
from tidings.sources.versions import PART, VersionedTable

ONCE = {"availableNow": True}


def plain_trends(records, k=10):
    """The trends of ``(arrival, payload)`` records, from their definition."""
    counts = collections.defaultdict(collections.Counter)
    for arrival, payload in records:
        post = B.parse_fields(payload)
        if post:
            counts[arrival.date()].update(tag for tag in post["tweet"].split(" ") if tag.startswith("#"))
    expected = set()
    for day, tags in list(counts.items()):
        before = counts.get(day - dt.timedelta(days=1), {})
        rose = sorted((before.get(tag, 0) - n, -n, tag) for tag, n in tags.items() if n > before.get(tag, 0))
        expected |= {(day, rank, tag, -n, -n + less) for rank, (less, n, tag) in enumerate(rose[:k], 1)}
    return expected


def rows_of(spark, *rows):
    return spark.createDataFrame(list(rows), f"{PART} string, id int, value string")


def test_only_touched_parts_are_written_anew(spark, scratch):
    table = VersionedTable(spark, scratch)
    assert table.read() is None and table.version() == 0
    table.replace(rows_of(spark, ("a", 1, "x"), ("b", 2, "y")))
    before = table.parts()
    table.update(rows_of(spark, ("b", 2, "z")), lambda known, changes: changes)
    assert table.parts()["a"] == before["a"] and table.parts()["b"] != before["b"]
    assert sorted(map(tuple, table.read().collect())) == [(1, "x"), (2, "z")]
    assert sorted(map(tuple, table.read(version=1).collect())) == [(1, "x"), (2, "y")]
    table.replace(table.read().select(F.lit("a").alias(PART), "*").limit(0), ["a"])
    assert list(table.parts()) == ["b"]


def test_a_change_that_stops_halfway_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    table = VersionedTable(spark, scratch)
    table.replace(rows_of(spark, ("a", 1, "x")))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(VersionedTable, "_switch", stop)
        table.replace(rows_of(spark, ("a", 1, "y")))
    again = VersionedTable(spark, scratch)
    assert again.version() == 1 and [row.value for row in again.read().collect()] == ["x"]
    again.replace(rows_of(spark, ("a", 1, "y")))
    assert [row.value for row in again.read().collect()] == ["y"]


def test_two_writers_do_not_overwrite_each_other(spark, scratch, monkeypatch):
    first, second = VersionedTable(spark, scratch), VersionedTable(spark, scratch)
    first.replace(rows_of(spark, ("a", 1, "x")))
    monkeypatch.setattr(second, "version", lambda: 0)
    with pytest.raises(RuntimeError):
        second.replace(rows_of(spark, ("a", 1, "y")))
    assert [row.value for row in first.read().collect()] == ["x"]


def test_replaced_files_go_after_some_changes(spark, scratch):

    table = VersionedTable(spark, scratch)
    for value in "abcdef":
        table.replace(rows_of(spark, ("a", 1, value)))
    left = [name for name in os.listdir(f"{scratch}/data") if "part=a" in os.listdir(f"{scratch}/data/{name}")]
    assert len(left) == VersionedTable.KEEP + 1
