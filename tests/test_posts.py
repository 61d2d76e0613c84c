"""Record validation, field extraction, typing and enrichment."""

import collections
import datetime as dt

import duckdb
from pyspark.sql import functions as F

import brute as B
from tidings.functions.values import parse_count, parse_post_time
from tidings.operators import posts as P
from tidings.operators.enrich import enrich_posts, lexicon_scorer
from tidings.operators.sentiment import lexicon_entries
from tidings.schemas import POST_MESSAGES
from tidings.sources.tables import read_table

# Payloads made up for the test, one per validation path.
PAYLOADS = [
    b'{"tweet":"a"}', b'{"tweet":""}', b'{"tweet":12}', b'{"tweet":null}', b'{"Tweet":"a"}',
    b'[{"tweet":"a"}]', b'nope', b'{"tweet":"a","n":', None, b'"just a string"', b'null', b'',
    b'{"user":"u","tweet":"caf\\u00e9 \\ud83e\\udd14","followers_count":"n/a",'
    b'"retweet_count":1.5,"favorite_count":"7","created_at":"2026-01-05T08:09:10.123Z"}',
    b'\xff\xfe{"tweet":"a"}',
    # Payloads that would close the JSON around them early, or bring more than one value.
    b'{"tweet":"a"},"x":1', b'{"tweet":"a"}}] junk', b'{"tweet":"a"}},{"post":{"tweet":"b"}', b'{"tweet":"a"},{"tweet":"b"}',
    b'{"tweet":"a"}] junk', b'{"tweet":"a"},{"end of payload":"1"}] junk', b'{"tweet":"a"} junk', b'1],[2', b'{"tweet":"a"},',
    b',{"tweet":"a"}', b'{"tweet":"a","end of payload":"1"}', b'[[1]]', b'[]', b'{}', b'true', b'12', b' {"tweet":"a"} ',
    b'[{"tweet":"a"}', b'null,null', b'{"tweet":{"a":[1,{"b":null}]}}', b'"a","b"', b'"a"',
]


def _records(spark, payloads):
    rows = [("t", 0, i, dt.datetime(2026, 1, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, POST_MESSAGES)


def test_outcomes_and_fields(spark):
    recs = _records(spark, PAYLOADS)
    outcomes = {r.msg_offset: r.outcome for r in P.classify_records(recs).collect()}
    assert [outcomes[i] for i in range(len(PAYLOADS))] == [B.outcome(p) for p in PAYLOADS]
    parsed = {r.msg_offset: r for r in P.parse_posts(recs).collect()}
    for i, p in enumerate(PAYLOADS):
        expected = B.parse_fields(p)
        if expected is None:
            assert i not in parsed
        else:
            assert {f: parsed[i][f] for f in B.POST_FIELDS} == expected


def test_quarantine_keeps_readable_text(spark):
    recs = _records(spark, PAYLOADS)
    q = {r.msg_offset: r for r in P.quarantine(recs).collect()}
    assert q[8].reason == "null_payload" and q[8].payload_text is None
    assert q[13].reason == "not_json" and q[13].payload_text.endswith('{"tweet":"a"}')
    assert "�" in q[13].payload_text
    assert q[5].reason == "not_object" and q[4].reason == "no_tweet"


TIMES = ["2026-01-05T08:09:10.123Z", "2026-01-05 08:09:10.123456", "Mon Jan 05 08:09:10 +0000 2026",
         "2026-01-05T08:09:10Z", "2026-01-05 08:09:10", "2026-13-45 99:99:99", "57971-02-26T02:47:50.080Z",
         "2026-01-05T08:09:10.1234567Z", "2026-01-05T08:09:10.123", "2026-02-30 00:00:00",
         "2026-01-05 08:09:60", "yesterday", "", None, "Mon Foo 05 08:09:10 +0000 2026",
         "Mon Jan 05 08:09:10 +0100 2026", " 2026-01-05 08:09:10"]
COUNTS = ["12", "-3", "+4", "1.5", "n/a", "", None, "9223372036854775807",
          "9223372036854775808", " 5", "007", "1e3"]


def test_times_and_counts(spark):
    df = spark.createDataFrame([(t,) for t in TIMES], "t string")
    got = [r.ts for r in df.select(parse_post_time(F.col("t")).alias("ts")).collect()]
    for text, ts in zip(TIMES, got):
        exp = B.post_time(text)
        assert (ts.replace(tzinfo=dt.timezone.utc) if ts else None) == exp, text
    cf = spark.createDataFrame([(c,) for c in COUNTS], "c string")
    got = [r.n for r in cf.select(parse_count(F.col("c")).alias("n")).collect()]
    assert got == [B.count(c) for c in COUNTS]


def test_odd_table_matches_plain_python(spark, odd_dir):
    con = duckdb.connect()
    recs = con.sql(f"select msg_partition, msg_offset, payload from '{odd_dir}/post_messages.parquet'")
    lex = B.lexicon(con.sql(f"select word, polarity from '{odd_dir}/sentiment_lexicon.parquet'").fetchall())
    expected = collections.Counter()
    for part, off, payload in recs.fetchall():
        f = B.parse_fields(payload)
        if f is None:
            continue
        counts = [B.count(f[k]) for k in ("followers_count", "retweet_count", "favorite_count")]
        cleaned = B.clean_ascii(f["tweet"])
        sent = B.sentiment(cleaned, lex)
        expected[(part, off, f["user"], B.post_time(f["created_at"]), *counts,
                  tuple(B.hashtags(f["tweet"])), cleaned, sent,
                  B.engagement(counts[0], counts[2], counts[1], sent))] += 1
    entries = lexicon_entries(read_table(spark, odd_dir, "sentiment_lexicon"))
    got = collections.Counter(
        (r.msg_partition, r.msg_offset, r.user,
         r.created_at.replace(tzinfo=dt.timezone.utc) if r.created_at else None,
         r.followers_count, r.retweet_count, r.favorite_count, tuple(r.hashtags),
         r.cleaned_tweet, r.sentiment, r.engagement)
        for r in enrich_posts(read_table(spark, odd_dir, "post_messages"),
                              lexicon_scorer(entries)).collect())
    assert got == expected


def test_engagement_rule(spark):
    from tidings.operators.sentiment import engagement
    rows = [(100, 2, 3, "positive", 500.0), (100, 2, 3, "negative", 0.0), (None, 2, 3, "negative", None),
            (100, None, 3, "positive", None), (100000000, 50000, 50000, "positive", 1.0e13)]
    df = spark.createDataFrame(rows, "f bigint, fav bigint, rt bigint, s string, e double")
    got = [r.x for r in df.select(engagement(F.col("f"), F.col("fav"), F.col("rt"), F.col("s"))
                                  .alias("x")).collect()]
    assert got == [r[4] for r in rows]


def test_dedupe_keeps_one_per_position(spark, odd_dir):
    recs = read_table(spark, odd_dir, "post_messages")
    out = P.dedupe_records(recs)
    keys = ["topic", "msg_partition", "msg_offset"]
    assert out.count() == recs.select(*keys).distinct().count()
    assert out.groupBy(*keys).count().where("count > 1").count() == 0


def test_hourly_and_author_summaries(spark, odd_dir):
    from tidings.plans import summaries
    con = duckdb.connect()
    lex = B.lexicon(con.sql(f"select word, polarity from '{odd_dir}/sentiment_lexicon.parquet'").fetchall())
    hourly, tags = collections.Counter(), collections.Counter()
    for (payload,) in con.sql(f"select payload from '{odd_dir}/post_messages.parquet'").fetchall():
        f = B.parse_fields(payload)
        if f is None:
            continue
        ts = B.post_time(f["created_at"])
        if ts is not None:
            hour = ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
            hourly[(hour, B.sentiment(B.clean_ascii(f["tweet"]), lex))] += 1
        if f["user"] is not None:
            for t in B.hashtags(f["tweet"]):
                tags[(f["user"], t)] += 1
    got = {(r.hour, r.sentiment): r.n for r in summaries.hourly_sentiment_counts(spark, odd_dir).collect()}
    assert got == dict(hourly)
    per_user = collections.defaultdict(list)
    for (user, tag), n in tags.items():
        per_user[user].append((-n, tag))
    expected = {(u, i + 1, t, -n) for u, lst in per_user.items()
                for i, (n, t) in enumerate(sorted(lst)[:3])}
    got = {(r.user, r.rank, r.hashtag, r.n) for r in summaries.author_top_hashtags(spark, odd_dir).collect()}
    assert got == expected


def test_large_lexicon_scores_like_plain_python(spark):
    from tidings.operators.sentiment import polarity
    entries = {f"word{k}": (k % 7 - 3) / 4 for k in range(25_000)} | {"": 5.0, "it's \\ é": 1.0}
    texts = [" ".join(f"word{(k * 37 + j) % 26_000}" for j in range(9)) for k in range(200)] + ["", "word1 none word1"]
    got = (spark.createDataFrame([(t,) for t in texts], "t string")
           .select("t", polarity(F.col("t"), entries).alias("p")).collect())
    assert all(abs(r.p - sum(entries.get(w, 0.0) for w in r.t.split(" "))) < 1e-6 for r in got)


def test_only_standard_json_objects_are_posts(spark):
    # Payloads made up for the test.
    cases = {'{"tweet":"a"}': "valid", "{'tweet':'a'}": "not_json", '{"tweet":"a\tb"}': "not_json",
             '{"tweet":"a"} x': "not_json", '{"tweet":"a"}}': "not_json", '{"x":1,"x":2}': "no_tweet",
             '{"x":1,"x":2,"tweet":"hi"}': "valid", '[{"tweet":"a"}]': "not_object", " null ": "not_object",
             "5": "not_object", "": "not_json", '{"tweet":"a","x":NaN}': "not_json", ' {"tweet":null} ': "no_tweet"}
    records = spark.createDataFrame([(0, k, None, text.encode()) for k, text in enumerate(cases)],
                                    "msg_partition int, msg_offset long, broker_ts timestamp, payload binary")
    got = {r.msg_offset: r.outcome for r in P.classify_records(records).collect()}
    assert got == dict(enumerate(cases.values()))
    assert P.parse_posts(records).count() == 2


def test_typed_values_reject_a_trailing_line_break(spark):
    from tidings.functions.values import parse_count, parse_post_time
    row = spark.range(1).select(parse_count(F.lit("12\n")).alias("a"), parse_count(F.lit("12")).alias("b"),
                                parse_post_time(F.lit("2026-01-05T08:09:10Z\n")).alias("c")).first()
    assert (row.a, row.b, row.c) == (None, 12, None)
