"""Hashtags and the two cleaners on the documented edge cases and random text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute as B
from tidings.functions.text import clean_text, hashtags, remove_stop_words

# (input, hashtags, ASCII clean, Unicode clean)
CASES = [
    ("I LOVE #Spark 4! https://t.co/x @bob", ["#Spark"], "i love spark", "i love spark"),
    ("Café déjà vu #été", ["#été"], "caf dj vu t", "café déjà vu été"),
    ("#AI, #ai #AI #AI", ["#AI,", "#ai", "#AI", "#AI"], "ai ai ai ai", "ai ai ai ai"),
    ("one\n#two #three\n#four", ["#three\n#four"], "one two three four", "one two three four"),
    ("# a#b ##c", ["#", "##c"], "ab c", "ab c"),
    ("awwww so cute", [], "a so cute", "a so cute"),
    ("<b>Don't</b> stop_me", [], "dont stop_me", "dont stop_me"),
    ('<a href="http://x.y">link</a> end', [], "a href end", "a href end"),
    ("mail bob@example.com", [], "mail bobcom", "mail bobcom"),
    ("@bob 123 !!!", [], "", ""),
    ("a b", [], "ab", "a b"),
    ("a\u000bb", [], "a b", "a b"),
    ("café", [], "cafe", "cafe"),
    ("x² y", [], "x y", "x² y"),
    ("a <b\nc> d", [], "a b c d", "a b c d"),
    ("a <b\rc> d", [], "a b c d", "a d"),
    ("", [], "", ""),
    (None, [], "", ""),
    ("two  spaces  #x  #y", ["#x", "#y"], "two spaces x y", "two spaces x y"),
    ("http alone and www", [], "http alone and www", "http alone and www"),
]


def test_documented_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    out = df.select("i", hashtags(F.col("t")).alias("h"), clean_text(F.col("t")).alias("a"),
                    clean_text(F.col("t"), unicode=True).alias("u")).orderBy("i").collect()
    for row, (text, tags, ascii_clean, unicode_clean) in zip(out, CASES):
        assert row.h == tags, text
        assert row.a == ascii_clean, text
        assert row.u == unicode_clean, text


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("the cat and the cat dont",), ("the and",), ("",)], "t string")
    out = [r.s for r in df.select(remove_stop_words(F.col("t"), ["the", "and", "don't"])
                                  .alias("s")).collect()]
    assert out == ["cat cat dont", "", ""]


ALPHABET = st.sampled_from(list("aZ09_ #@<>\n\r\t\x0b\x85 　é²́!.,:/hwtp") +
                           ["http", "www", "#ai", "@x", "<b>", "İ", " ", "ſ", "🤔"])


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(ALPHABET, max_size=25).map("".join), min_size=1, max_size=20))
def test_cleaners_match_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", hashtags(F.col("t")).alias("h"), clean_text(F.col("t")).alias("a"),
                     clean_text(F.col("t"), unicode=True).alias("u")).orderBy("i").collect()
    for row, text in zip(rows, texts):
        assert row.h == B.hashtags(text)
        assert row.a == B.clean_ascii(text)
        assert row.u == B.clean_unicode(text)
