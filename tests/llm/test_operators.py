"""Each training-data operator on small rows, odd ones included."""

import hashlib
import math
import os
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.llm import (archives, decontamination, mixing, near_copies, quality, token_counts, toxicity,
                         url_filter, vector_search)
from tidings.llm.components import components

#: Columns that the operators also use as names of their own.
CLASHING = ["*", "1 AS score", "'x' AS component", "CAST(NULL AS STRING) AS value", "0 AS words", "'y' AS digest"]


def documents(spark, rows):
    """Documents from ``(doc_id, text, source)`` rows."""
    return spark.createDataFrame([(*row, "s")[:3] for row in rows], "doc_id long, text string, source string").selectExpr(*CLASHING)


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 5), (7, 7), (8, 9), (20, 3), (None, 1)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {3: 3, 4: 3, 5: 3, 20: 3, 8: 8, 9: 8}
    assert components(edges.limit(0)).count() == 0


def brute_groups(texts, width):
    """Smallest reachable id for each document, from all pairs."""
    sets = {}
    for key, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {key: key for key in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group, {key: len(found) for key, found in sets.items()}


def test_near_copies_equal_all_pairs(spark, prose, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)   # several blocks even here
    texts = {k: prose(k, 60) for k in range(8)} | {20: None, 21: "", 22: " \n", 23: "one two", 24: "ONE two", 25: "one"}
    for k in range(14):   # near-copies of one text, each further from it
        words = prose(0, 60).split()
        words[k % 5::23 - k] = ["changed"] * len(words[k % 5::23 - k])
        texts[40 + k] = " ".join(words)
    texts |= {60: texts[3], 61: texts[3], 70: prose(9, 30_000), 71: prose(9, 29_000)}
    expected, sizes = brute_groups(texts, 4)
    rows = [*texts.items(), (3, texts[3]), (None, texts[3])]
    found = near_copies.near_copy_groups(documents(spark, rows), width=4).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.component_id, row.n_shingles) == (expected[row.doc_id], sizes[row.doc_id])
            assert row.kept == (row.component_id == row.doc_id)


def test_dropping_near_copies_keeps_columns(spark, prose):
    docs = documents(spark, [(1, prose(1, 40)), (2, prose(1, 40)), (3, None), (None, "a")])
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3, None}
    assert near_copies.without_near_copies(docs.limit(0)).count() == 0


def labelled(spark, prose, spoil, column):
    """200 documents of which every fourth is spoilt, with labels for most."""
    rows = [(k, spoil(prose(k, 80)) if k % 4 == 0 else prose(k, 80)) for k in range(200)]
    labels = spark.createDataFrame([(k, int((k % 4 == 0) == (column == "toxic"))) for k in range(150)] + [(None, 1), (151, None)],
                                   f"doc_id long, {column} int")
    return documents(spark, [*rows, (900, None), (901, ""), (902, prose(902, 40_000)), (None, "some text")]), labels


def test_quality_on_held_out_documents(spark, prose):
    docs, labels = labelled(spark, prose, lambda text: text.replace(" ", "%%% "), "quality")
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert sum((k in ids) == (k % 4 != 0) for k in range(150, 200)) >= 48
    assert quality.good_documents(docs, labels.limit(0)).count() == 0   # every score is 0.5


def test_toxic_words_are_found(spark, prose):
    # The insult is made up for the test.
    docs, labels = labelled(spark, prose, lambda text: text[:100] + " zworgle zworglish " + text[100:], "toxic")
    ids = {r.doc_id for r in toxicity.clean_documents(docs, labels).select("doc_id").collect()}
    assert sum((k in ids) == (k % 4 != 0) for k in range(150, 200)) >= 48 and {900, 901, None} <= ids
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels, "toxic", 100))
    row = documents(spark, [(1, f"É {prose(5, 9)} zworgle end")]).select("text", toxicity.toxicity(F.col("text"), model).alias("t")).first()
    assert [row.text.encode()[span.start:span.end] for span in row.t.spans] == [b"zworgle"]
    assert toxicity.clean_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_forward_backward_equals_all_paths():
    random = np.random.default_rng(1)
    odds, moves = random.uniform(0.1, 5, 6), random.uniform(0.5, 2, (2, 2))
    weights = np.zeros((6, 2))
    for path in np.ndindex(*[2] * 6):
        weight = np.prod([odds[k] ** s for k, s in enumerate(path)]) * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
        weights[range(6), path] += weight
    first, last = np.arange(6) == 0, np.arange(6) == 5
    total = odds * toxicity._messages(odds, first, 1.0, moves) * toxicity._messages(odds[::-1], last[::-1], 1.0, moves.T)[::-1]
    assert np.allclose(total / (1 + total), weights[:, 1] / weights.sum(axis=1))


def test_mixture_meets_targets(spark, prose):
    rows = [(k, prose(k, 5 + k % 30), None if k % 10 == 0 else f"s{k % 3}") for k in range(300)]
    docs = documents(spark, [*rows, (900, None, "s0"), (901, "", "zero"), (None, "x y", "s1"), (5, rows[5][1], rows[5][2])])
    found = mixing.mix_sources(docs).collect()
    assert len(found) == 304
    taken, target, size = Counter(), {}, {}
    for row in found:
        words = sum(use.words for use in row.passes)
        assert words <= 2 * row["size"] and all(0 <= use.position < 1 for use in row.passes)
        taken[row.source] += words
        target[row.source], size[row.source] = row.target, row.source_size
    assert all(abs(taken[source] - target[source]) <= 1 for source in target)
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    assert all(target[source] <= 2 * size[source] for source in target)
    order = [r.position for r in mixing.training_order(docs).collect()]
    assert order == sorted(order)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_token_counts_equal_the_tokenizer(spark, prose):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "  ", "It's a CAFÉ ́x 12.5", "<|endoftext|> a<|endoftext|>b", " 　wide space", prose(1, 30_000), "x" * 5000]
    counts = documents(spark, list(enumerate(texts))).select("doc_id", token_counts.token_count(F.col("text"), path).alias("n"))
    tokenizer = Tokenizer.from_file(path)
    assert {r.doc_id: r.n for r in counts.collect()} == {
        k: len(tokenizer.encode(text or "", add_special_tokens=False)) for k, text in enumerate(texts)}


def test_archives_round_trip(spark, scratch):
    long, other = "<p>" + "é" * 800, "y" * 1000
    pages = [(1, "https://a.org/x y\r\nBad: 1", long), (7, None, long), (3, "b", long), (4, "c", None), (5, "d", "short"),
             (6, "e", "short"), (8, "f", other), (None, "g", other), (9, "h", "z" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr(*CLASHING)
    archives.write_archives(table, f"{scratch}/archives", frames_each=4)
    found = {r.page_id: r for r in archives.read_archives(spark, f"{scratch}/archives").collect()}
    refers = {1: 7, 3: 7, None: 8}
    for page, _, html in pages:
        payload = (html or "").encode()
        row = found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.refers_to == refers.get(page)
        assert row.payload == (None if page in refers else payload)
    archives.write_archives(table.limit(0), f"{scratch}/none")
    assert archives.read_archives(spark, f"{scratch}/none").count() == 0


def test_leaks_with_other_values(spark, prose):
    # Questions made up for the test.
    question = "a train leaves the town of Bellmar at 7 and drives 40 km while the driver Anna counts 7 bridges on the way"
    other = question.replace("7", "9").replace("40", "55").replace("Bellmar", "Torvik").replace("Anna", "Maria")
    uneven = question.replace("at 7", "at 8").replace("40", "55")
    benchmark = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string").selectExpr(*CLASHING)
    filler = prose(1, 50)
    docs = documents(spark, [(1, f"{filler} {question}. {filler}"), (2, f"{filler}. {other}"), (3, f"{filler}. {uneven} {filler}"),
                             (4, filler), (5, None), (6, ""), (7, question.upper()), (1, f"{filler} {question}. {filler}")])
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert {(1, 1), (2, 1)} <= found and not {(3, 1), (4, 1), (5, 1), (6, 1)} & found
    clean = decontamination.uncontaminated(docs, benchmark)
    assert clean.columns == docs.columns and {3, 4, 5, 6} <= {r.doc_id for r in clean.collect()} and clean.where("doc_id = 1").isEmpty()
    assert decontamination.benchmark_leaks(docs.limit(0), benchmark.limit(0)).count() == 0


def leaked(spark, item, *texts):
    """The places of the texts that leak the item."""
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    return {r.doc_id for r in decontamination.benchmark_leaks(documents(spark, list(enumerate(texts))), benchmark).collect()}


def test_leaks_after_running_text(spark):
    # Questions made up for the test.
    item = "Tom has 5 apples and 3 pears, then he buys 5 more"
    assert leaked(spark, item, f"we were asked {item} and so on", item.lower(), item.replace("5 more", "6 more"),
                  f"we were asked {item.replace('5 more', '6 more')}") == {0, 1}
    assert leaked(spark, "Tom has apples and pears at home", "they say Tom has apples and pears at home today") == {0}
    longer = f"{item} in the small shop at the corner of the street, pays 9 coins and walks home with 5 friends"
    assert leaked(spark, longer, longer.replace("small shop", "small old shop"),
                  longer.replace("small shop", "small old shop").replace("5 friends", "4 friends")) == {0}


def test_leaks_with_names_at_sentence_starts(spark):
    # Questions made up for the test.
    item = ("Natalia sold clips to 48 friends in April. Natalia then sold half as many clips in May. "
            "How many clips did Natalia sell? Explain.")
    renamed = item.replace("Natalia", "Maria").replace("48", "60")
    assert leaked(spark, item, renamed, f"Here is one: {renamed}", renamed.replace("Maria then", "Anna then"),
                  item.lower().replace("48", "60")) == {0, 1, 3}
    assert leaked(spark, "What is the capital city of France?", "Rome is the capital city of Italy.",
                  "what is the capital city of Italy?") == {1}


def test_leaks_of_short_items(spark):
    # Questions made up for the test.
    for item in ("What is the capital of France?", "Name the capital of France.", "Who wrote Hamlet?", "What is 2 + 3?"):
        assert leaked(spark, item, item, f"a {item}", f"a b {item} c", f"A b c {item} D e f", "What is the", "Tom wrote Emma. What is 2 + 4?",
                      "Rome is the capital of Italy", None) == {0, 1, 2, 3}


def test_url_rules_and_model(spark):
    urls = [f"https://site{k}.good.org/fr/{k}" for k in range(60)] + [f"http://spam{k}.net/buy/{k}" for k in range(60)]
    odd = ["http://Example.NET/en/1?x#y", "http://net", "http://net/", "nothing", None, "", "http://x.example.com/de/", "https://a.good.com/fr/9", "http://spam.com/buy/9"]
    pages = spark.createDataFrame(list(enumerate([*odd, *urls])), "page_id long, url string").selectExpr(*CLASHING)
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(found) == len(odd) + len(urls)
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(7)] == [
        ("example.net", "/en/1", "example.net/en/"), ("net", "", None), ("net", "/", "net/"), ("", "", None), ("", "", None),
        ("", "", None), ("x.example.com", "/de/", "example.com/de/")]
    assert [found[k].verdict for k in (0, 2, 6, 7, 8)] == ["allow", "block", "block", "allow", "block"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages.where("page_id in (3, 4)")).collect()} == {"allow"}


@pytest.mark.parametrize("part", [7, 4096])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(vector_search, "PART", part)
    random = np.random.default_rng(3)
    vectors = random.normal(0, 0.3, (300, 8)).round(2)
    vectors[100:180] = vectors[0]   # ties
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0] * 3), (None, [1.0] * 8), (904, [float("inf")] * 8)]
    repeated = [(k, vectors[k].tolist()) for k in (0, 50, 100, 101, 250) for _ in range(8)]
    table = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(vectors)), *odd, *repeated],
                                  "vec_id long, embedding array<double>").selectExpr(*CLASHING)
    # The short vector counts with zeros in its missing places.
    whole = np.floor(np.vstack([vectors, [1.0] * 3 + [0.0] * 5]) * 256)
    ids = np.append(np.arange(300), 903)
    expected = set()
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        best = [k for k in np.lexsort((ids, -scores)) if k != query][:5]
        expected |= {(query, rank, int(ids[k]), int(scores[k])) for rank, k in enumerate(best, 1)}
    usable = vector_search.whole_vectors(table)
    found = vector_search.nearest(usable, lambda name: F.col(name) % 50 == 0, 5)
    assert {tuple(row) for row in found.collect()} == expected
    few = vector_search.nearest(usable.where("vec_id < 3"), lambda name: F.col(name) % 50 == 0, 5)
    assert few.count() == 2 and vector_search.nearest(usable.limit(0), lambda name: F.col(name) == 0, 5).count() == 0


def test_folds_follow_the_checksum(spark):
    from tidings.llm.samples import fold
    found = {r.doc_id: r.f for r in spark.range(20).toDF("doc_id").select("doc_id", fold(5).alias("f")).collect()}
    assert found == {k: zlib.crc32(str(k).encode()) % 5 for k in range(20)}
