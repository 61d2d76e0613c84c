"""Search responses: unnesting, authors, field sets, merging and keyword search."""

import collections
import datetime as dt

import brute as B
import duckdb
from pyspark.sql import functions as F

from tidings.operators import search as Q
from tidings.operators.exports import export_rows
from tidings.plans.collect import collected_posts, merge_responses, search_topic_report
from tidings.schemas import SEARCH_RESPONSES
from tidings.sources.files import read_csv_by_header, write_exports
from tidings.sources.tables import read_table


def _odd_responses(con, odd_dir):
    cur = con.sql(f"select * from '{odd_dir}/search_responses.parquet'")
    return [dict(zip(cur.columns, r)) for r in cur.fetchall()]


def test_users_last_entry_wins_and_join_stays_in_response(spark):
    # Made-up responses: user 1 listed twice in response 10; response 11 has no users.
    post = lambda i, a: (i, f"text {i}", None, "en", None, None, None, None, None, a)
    user = lambda i, n: (i, n, n.title(), True, None, None)
    rows = [(10, dt.datetime(2026, 1, 1), "q", 200, [post("p1", "1"), None, post("p2", "2")],
             ([user("1", "old"), user("2", "two"), user("1", "new"), None],)),
            (11, dt.datetime(2026, 1, 2), "q", 200, [post("p3", "1"), post("p4", None)], None),
            (12, dt.datetime(2026, 1, 3), "q", 429, None, None)]
    responses = spark.createDataFrame(rows, SEARCH_RESPONSES)
    users = {(r.response_id, r.user_id): r.username for r in Q.response_users(responses).collect()}
    assert users == {(10, "1"): "new", (10, "2"): "two"}
    posts = Q.response_posts(responses)
    assert sorted((r.response_id, r.position) for r in posts.collect()) == [(10, 0), (10, 2), (11, 0), (11, 1)]
    joined = {(r.response_id, r.position): r.username for r in Q.attach_authors(responses).collect()}
    assert joined == {(10, 0): "new", (10, 2): "two", (11, 0): None, (11, 1): None}
    fields = {r.response_id: r.fields for r in Q.observed_fields(responses).collect()}
    assert fields[10] == sorted(["author", "author_id", "id", "lang", "name", "text", "username",
                                 "verified"])
    assert fields[11] == ["author", "author_id", "id", "lang", "text"]
    assert 12 not in fields


def test_odd_users_match_plain_python(spark, odd_dir):
    expected = {}
    for r in _odd_responses(duckdb.connect(), odd_dir):
        for u in ((r["includes"] or {}).get("users") or []):
            if u is not None and u["id"] is not None:
                expected[(r["response_id"], u["id"])] = u["name"]
    got = {(r.response_id, r.user_id): r.name
           for r in Q.response_users(read_table(spark, odd_dir, "search_responses")).collect()}
    assert got == expected


def test_authors_and_fields_need_no_shuffle(spark, odd_dir):
    responses = read_table(spark, odd_dir, "search_responses")
    for rows in (Q.attach_authors(responses), Q.observed_fields(responses)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_merge_is_order_free_and_idempotent(spark, odd_dir, scratch):
    responses = read_table(spark, odd_dir, "search_responses")
    posts = Q.response_posts(responses, carry=("fetched_at",))
    once = Q.merge_posts(posts)
    # Later responses first, then all of them, then all again.
    for part in (responses.where("response_id % 2 = 1"), responses, responses):
        merge_responses(part, scratch + "/posts")
    merged = collected_posts(spark, scratch + "/posts")
    assert once.exceptAll(merged).count() == 0 and merged.exceptAll(once).count() == 0
    assert once.count() == posts.where("post_id is not null").select("post_id").distinct().count()
    seen = dict(once.select("post_id", "times_seen").collect())
    exact = collections.Counter(r.post_id for r in posts.collect() if r.post_id is not None)
    assert seen == exact


def test_keyword_search_word_bounds(spark):
    rows = [("1", "I love #AI, really", "en"), ("2", "paid gpus", "en"),
            ("3", "Machine  Learning twice spaced", "en"), ("4", "machine learning!", "en"),
            ("5", "ai", "fr"), ("6", None, "en"), ("7", "LLM_x", "en"), ("8", "new-gpu rig", "en")]
    df = spark.createDataFrame(rows, "post_id string, text string, lang string")
    got = sorted(r.post_id for r in Q.keyword_search(
        df, ["machine learning", "gpu", "llm", "ai"], "en").collect())
    assert got == ["1", "4", "8"]


def test_export_round_trip(spark, odd_dir, scratch):
    rows = export_rows(read_table(spark, odd_dir, "search_responses"))
    write_exports(rows, scratch, "response_id", "position", [c for c in rows.columns if c != "response_id"])
    back = read_csv_by_header(spark, scratch, with_file_name=False).select(
        F.col("response_id").cast("bigint"), F.col("position").cast("int"),
        *[c for c in rows.columns if c not in ("response_id", "position")])
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    # One file per response, columns sorted.
    files = spark.read.text(scratch).select(F.input_file_name().alias("f")).distinct().count()
    assert files == rows.select("response_id").distinct().count()
    header = spark.read.text(scratch).first().value.split(",")
    assert header == sorted(header)


def test_growth_between_fetches(spark):
    # Counts made up for the test; two rows share a time of fetching.
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    rows = [("a", at(1), 1, 0, 5, 10), ("a", at(3), 2, 0, 9, 10), ("a", at(3), 3, 0, 8, None), ("a", at(3), 3, 1, 7, 11),
            ("a", at(4), 4, 0, None, 12), ("a", at(8), 5, 0, 1, 2), ("b", at(1), 1, 1, 1, 1), ("b", at(1), 2, 1, 1, 1),
            (None, at(1), 1, 2, 1, 1), (None, at(2), 1, 2, 1, 1)]
    posts = spark.createDataFrame(rows, "post_id string, fetched_at timestamp, response_id long, position int,"
                                        " retweet_count long, like_count long")
    found = sorted(map(tuple, Q.metric_growth(posts).collect()), key=lambda row: row[1])
    assert found == [("a", at(3), at(1), 2, 1, 1.5), ("a", at(4), at(3), None, 1, None), ("a", at(8), at(4), None, -10, None)]


def test_topic_report_matches_plain_python(spark, odd_dir):
    con = duckdb.connect()
    lexicon = B.lexicon(con.sql(f"select word, polarity from '{odd_dir}/sentiment_lexicon.parquet'").fetchall())
    versions, queries = {}, {}
    for r in _odd_responses(con, odd_dir):
        for position, post in enumerate(r["data"] or []):
            if post and post["id"] is not None:
                order = r["fetched_at"], r["response_id"], position
                versions[post["id"]] = max(versions.get(post["id"], (order, post)), (order, post), key=lambda version: version[0])
                queries.setdefault(r["query"], set()).add(post["id"])
    expected = {}
    for query, found in queries.items():
        for _, post in map(versions.get, found):
            time = B.post_time(post["created_at"])
            row = expected.setdefault((query, time and time.date()), [set(), collections.Counter(), 0])
            row[0].add(post["author_id"])
            row[1][B.sentiment(B.clean_ascii(post["text"] or ""), lexicon)] += 1
            row[2] += (post["public_metrics"] or {}).get("like_count") or 0
    rows = search_topic_report(spark, odd_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        authors, labels, likes = expected[row.query, row.day]
        assert (row.authors, row.likes, row.posts) == (len(authors - {None}), likes, labels.total())
        assert [row[label] for label in ("positive", "negative", "neutral", "unknown")] == \
               [labels[label] for label in ("positive", "negative", "neutral", "unknown")]
