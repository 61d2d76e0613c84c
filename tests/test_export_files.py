"""Export files that differ in their columns, read by their own headers."""

import os
from collections import Counter

import brute as B
from pyspark.sql import functions as F

from tidings.plans.publish import load_export_files, publish_export_files, publish_post_messages
from tidings.schemas import EXPORT_COLUMNS
from tidings.sources.files import read_csv_by_header, write_export_files
from tidings.sources.tables import read_table

COLUMNS = [name for name in EXPORT_COLUMNS if name != "export_file"]


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(text)


# Files made up for the test.
FILES = {"a b+1.csv": 'author_id,id,lang,text,username\n7,1,en,"one, ""two""",ann\n,,,,\n',
         "b.csv": 'id,text,username\n2," three\r\nfour\\ ",bob\n3\n',
         "c.csv": 'text\nfive\n\n""\n', "d.csv": "text,id\nsix,4", "e.csv": ""}


def test_each_file_is_read_by_its_own_header(spark, scratch):
    for name, text in FILES.items():
        write(scratch, name, text)
    rows = read_csv_by_header(spark, scratch, ["id", "lang", "text", "username"]).collect()
    assert Counter((r.export_file, r.id, r.lang, r.text, r.username) for r in rows) == Counter([
        ("a b+1.csv", "1", "en", 'one, "two"', "ann"), ("a b+1.csv", None, None, None, None),
        ("b.csv", "2", None, " three\r\nfour\\ ", "bob"), ("b.csv", "3", None, None, None),
        ("c.csv", None, None, "five", None), ("c.csv", None, None, None, None), ("c.csv", None, None, "", None),
        ("d.csv", "4", None, "six", None)])
    assert read_csv_by_header(spark, scratch).columns == ["author_id", "id", "lang", "text", "username", "export_file"]


def test_differing_files_publish_the_right_fields(spark, scratch):
    for name, text in FILES.items():
        write(f"{scratch}/in", name, text)
    publish_export_files(spark, f"{scratch}/in", f"{scratch}/out", run_time="now")
    found = Counter((r.user, r.tweet) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert found == Counter([("ann", 'one, "two"'), ("bob", " three\r\nfour\\ "), ("", "five"), ("", "six"), *[("", "")] * 4])


def test_written_files_have_only_the_columns_that_they_need(spark, odd_dir, scratch):
    exports = read_table(spark, odd_dir, "post_exports")
    # Blank rows and columns made up for the test.
    exports = exports.withColumn("lang", F.when(F.crc32("export_file") % 2 == 0, F.col("lang")))
    exports = exports.unionByName(exports.select(F.lit("blank.csv").alias("export_file"),
                                                 *[F.lit(None).cast("string").alias(name) for name in COLUMNS]).limit(3))
    write_export_files(exports, f"{scratch}/out")
    heads = {r.value.split("\n")[0] for r in spark.read.text(f"{scratch}/out", wholetext=True).collect()}
    assert len(heads) > 2 and "text" in heads and all(head.split(",") == sorted(head.split(",")) for head in heads)
    blank = lambda row: tuple(row[name] or None for name in ["export_file", *COLUMNS])
    found = Counter(blank(row) for row in read_csv_by_header(spark, f"{scratch}/out", COLUMNS).collect())
    assert found == Counter(blank(row) for row in exports.collect())


def typed(row):
    count = B.metrics_cell(row["public_metrics"])
    number = lambda name: count.get(name) if type(count.get(name)) is int else None
    time = B.post_time(row["created_at"])
    return (row["export_file"], None if row["id"] == row["author_id"] else row["id"], row["author_id"], row["username"],
            row["text"], row["lang"], time and time.replace(tzinfo=None), {"True": True, "False": False}.get(row["verified"]),
            number("retweet_count"), number("like_count"))


def test_loaded_posts_match_plain_python(spark, odd_dir):
    rows = [{name: row[name] or None for name in EXPORT_COLUMNS} for row in read_table(spark, odd_dir, "post_exports").collect()]
    assert Counter(map(tuple, load_export_files(spark, odd_dir).collect())) == Counter(map(typed, rows))


def test_published_messages_come_from_files(spark, odd_dir):
    columns = ["export_file", "user", "tweet", "followers_count", "retweet_count", "favorite_count", "followers_filled"]
    expected = Counter(tuple(B.published(row.asDict())[name] for name in columns)
                       for row in read_table(spark, odd_dir, "post_exports").collect())
    assert Counter(tuple(row[name] for name in columns) for row in publish_post_messages(spark, odd_dir).collect()) == expected


def test_many_files_are_written_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("tidings.sources.files.FILES", 2)
    rows = spark.range(100).selectExpr("concat('f', id) as export_file", "string(id) as text")
    write_export_files(rows, f"{scratch}/out")
    writers = {name.split("-")[1] for _, _, names in os.walk(f"{scratch}/out") for name in names if name.startswith("part-")}
    assert len(writers) > 20
    assert {(r.export_file, r.text) for r in read_csv_by_header(spark, f"{scratch}/out", ["text"]).collect()} == {
        (f"f{i}", str(i)) for i in range(100)}
