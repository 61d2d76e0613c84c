"""The history of authors' profiles against plain Python, in any order of merging."""

import datetime as dt
import random

import duckdb

from tidings.operators.search import AUTHOR_COLUMNS
from tidings.plans.collect import author_profile_history, merge_profiles
from tidings.schemas import SEARCH_RESPONSES
from tidings.sources.versions import VersionedTable


def expected_spans(responses):
    """``(user, start, end, profile, sightings)`` from ``(response_id, fetched_at, users)``."""
    seen = {}
    for response, fetched, users in sorted(responses, key=lambda row: row[0]):
        for user in users:
            if user and user["id"] is not None:
                seen.setdefault(user["id"], {})[fetched] = tuple(user[name] for name in AUTHOR_COLUMNS)
    spans = set()
    for user, profiles in seen.items():
        series = []
        for fetched in sorted(profiles):
            if series and series[-1][1] == profiles[fetched]:
                series[-1][2] += 1
            else:
                series.append([fetched, profiles[fetched], 1])
        ends = [start for start, _, _ in series[1:]] + [None]
        spans |= {(user, start, end, profile, count) for (start, profile, count), end in zip(series, ends)}
    return spans


def spans_of(table):
    return [(row.user_id, row.valid_from, row.valid_to, tuple(row[name] for name in AUTHOR_COLUMNS), row.sightings)
            for row in table.collect()]


def test_late_and_repeated_responses(spark, scratch):
    # Made-up profiles: names come and go, some fields are unknown, two responses share a time.
    source = random.Random(3)
    responses = []
    for number in range(24):
        users = [{"id": user, "username": user, "name": source.choice(["a", "b", None]), "verified": None, "profile_image_url": None,
                  "location": None} for user in ("1", "2", "3", "1", None) if source.random() < 0.8]
        responses.append((number, dt.datetime(2026, 1, 1 + number // 2 * 7 % 12), [*users, None]))
    table = spark.createDataFrame([(number, fetched, "q", 200, None, ([user and tuple(user.values()) for user in users],))
                                   for number, fetched, users in responses], SEARCH_RESPONSES)
    for chosen in ("response_id % 3 = 1", "response_id % 3 = 0", "response_id % 2 = 0", "true", "true"):
        merge_profiles(table.where(chosen), scratch, parts=2)
    found = spans_of(VersionedTable(spark, f"{scratch}/history").read())
    assert len(found) == len(set(found)) and set(found) == expected_spans(responses)


def test_profiles_of_the_given_responses(spark, odd_dir):
    rows = duckdb.sql(f"select response_id, fetched_at, includes.users from '{odd_dir}/search_responses.parquet'").fetchall()
    found = spans_of(author_profile_history(spark, odd_dir))
    expected = expected_spans([(number, fetched.replace(tzinfo=None), users or []) for number, fetched, users in rows])
    assert len(found) == len(set(found)) and set(found) == expected


def test_no_profiles(spark, scratch):
    merge_profiles(spark.createDataFrame([], SEARCH_RESPONSES), scratch)
    assert VersionedTable(spark, f"{scratch}/history").read() is None
