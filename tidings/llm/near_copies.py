"""Near-duplicate documents by bottom-k sketches from one hash function.

1. A document's set holds the hashes of its word shingles; its sketch holds the
   ``SKETCH`` smallest. Documents with equal sets form a class at once.
2. Inverted lists of sketch values bring similar classes together. Two sets that
   are similar enough share at least about half of their sketches, so each class
   enters only as many lists as that leaves room for, rarest values first. Values
   that very many documents hold are then hardly ever needed.
3. Classes that meet in lists form neighbourhoods. Inside one, the sketch of each
   pair's union estimates the similarity, and full sets confirm it.
4. Connected components of the confirmed links are the groups.

A large neighbourhood is compared in pairs of blocks, each block pair in a task of
its own, and a task returns a spanning set of links instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.components import components
from tidings.llm.storage import corpus_table, kept
from tidings.llm.words import mix, sliced, split_words

#: Hash values kept for each document.
SKETCH = 64
#: Documents in a block; a task compares two blocks.
BLOCK = 512
#: Standard deviations by which a sketch may understate a similarity: about one pair in a billion is beyond.
MARGIN = 6


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text of fewer than ``width`` words has one shingle, all its words; a text
    without words has none.
    """
    words = split_words(texts)
    lengths = words.lengths()
    counts = np.where(lengths >= width, lengths - width + 1, np.minimum(lengths, 1))
    ends = np.cumsum(counts)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.rows[:-1] - (ends - counts), counts)
    inside = np.repeat(lengths, counts)
    hashes = np.concatenate([words.hashes(), np.zeros(width, dtype=np.uint64)])
    shingles = np.repeat(np.minimum(lengths, width), counts).astype(np.uint64)
    for k in range(width):
        shingles = mix(shingles + np.uint64(k + 1)) + np.where(inside > k, hashes[at + k], np.uint64(0))
    shingles = mix(shingles)
    return [np.unique(shingles[end - count:end]) for count, end in zip(counts.tolist(), ends.tolist())]


def _sketches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(low, high - low) for b in batches for low, high in sliced(b.column("text"))):
        sets = shingle_sets(batch.column("text"), width)
        sketches = [values[:SKETCH] for values in sets]
        offsets = np.cumsum([0, *map(len, sketches)])
        flat = np.concatenate([np.empty(0, dtype=np.uint64), *sketches]).view(np.int64)
        sums = np.array([[values.sum(), mix(values).sum()] for values in sets], dtype=np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(values) for values in sets], pa.int64()),
             pa.array(sums[:, 0]), pa.array(sums[:, 1]),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
            names=["doc_id", "n_shingles", "sum_a", "sum_b", "sketch"])


class _Block:
    """Sets of one neighbourhood's documents, coded so that one can be compared with all at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(values) for values in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.values, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.places = np.arange(len(self.codes)) - np.repeat(self.starts, self.sizes)
        self.rank = np.zeros(len(self.values), dtype=np.int64)

    def shared(self, x: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the values that document x holds too, and x's own places for them."""
        own = self.codes[self.starts[x]:self.starts[x] + self.sizes[x]]
        self.rank[own] = np.arange(1, len(own) + 1)
        ranks = self.rank[self.codes]
        self.rank[own] = 0
        found = np.flatnonzero(ranks)
        return found, ranks[found]


def _overlaps(full: _Block, sketch: _Block, x: int, threshold: float) -> np.ndarray:
    """Documents whose full sets are at least ``threshold`` per cent similar to that of document x."""
    found, ranks = sketch.shared(x)
    row = np.searchsorted(sketch.starts, found, side="right") - 1
    first = np.searchsorted(found, sketch.starts)
    both = np.arange(len(found)) - first[row] + 1
    in_union = ranks + sketch.places[found] + 1 - both
    hits = np.bincount(row[in_union <= SKETCH], minlength=len(sketch.sizes))
    least = np.minimum(SKETCH, np.maximum(full.sizes, full.sizes[x]))
    likely = hits >= least_shared(threshold / 100) * least
    likely[x] = False
    if not likely.any():
        return np.empty(0, dtype=np.int64)
    found, _ = full.shared(x)
    hits = np.diff(np.searchsorted(found, np.append(full.starts, len(full.codes))))
    return np.flatnonzero(likely & (100 * hits >= threshold * (full.sizes + full.sizes[x] - hits)))


def least_shared(similarity: float) -> float:
    """Share of a sketch that two sets of this similarity have in common, chance included."""
    return max(0.05, similarity - MARGIN * math.sqrt(similarity * (1 - similarity) / SKETCH))


def _links(table: pa.Table, width: int, threshold: float) -> pa.Table:
    """Links between the two blocks of one task: enough to join all that are similar."""
    ids, first = np.unique(table.column("doc_id").to_numpy(), return_index=True)
    table = table.take(pa.array(first))
    block = table.column("block").to_numpy()
    sets = shingle_sets(table.column("text"), width)
    full, sketch = _Block(sets), _Block([values[:SKETCH] for values in sets])
    group, links = np.arange(len(ids)), []
    for x in np.flatnonzero(block == block.min()):
        for y in _overlaps(full, sketch, x, threshold):
            if group[x] != group[y]:
                group[group == group[x]] = group[y]
                links.append((ids[x], ids[y]))
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _neighbourhoods(classes: DataFrame, similarity: float) -> DataFrame:
    """``(node, component)`` for the classes that share enough of their sketches with another."""
    postings = classes.select("doc_id", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    common = postings.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    lists = (postings.join(common, "value").groupBy("doc_id", "kept")
             .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared")))
    single = F.col("kept") - F.size("shared")
    entered = F.col("kept") - F.floor(F.col("kept") * least_shared(similarity)) + 1 - single
    entries = kept(lists.where(entered > 0)
                   .select("doc_id", F.explode(F.slice("shared", 1, entered.cast("int")).getField("value"))
                           .alias("value")), "lists")
    heads = entries.groupBy("value").agg(F.min("doc_id").alias("head"))
    return components(entries.join(heads, "value").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))


def near_copy_groups(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``threshold`` per cent or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The
    overlap is that of intersection and union. Returns ``doc_id, n_shingles,
    component_id, kept``: the set's size, the smallest ``doc_id`` that links
    lead to, and whether that is the document itself. A null, empty or blank text
    is linked with nothing. Rows that repeat a ``doc_id`` count as one document;
    rows without one are kept, linked with nothing, with a null ``component_id``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = kept(texts.mapInArrow(
        partial(_sketches, width=width),
        "doc_id long, n_shingles long, sum_a long, sum_b long, sketch array<long>"), "sketches")
    same = ["sum_a", "sum_b", "n_shingles"]
    classes = kept(sketches.where("doc_id is not null and n_shingles > 0").groupBy(*same)
                   .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")), "classes")

    members = _neighbourhoods(classes, threshold / 100)
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), "blocks").alias("block"))
    # The list of members grows with the documents, so it is sorted, never broadcast.
    tasks = (texts.join(members.hint("merge"), "doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def linked_pairs(table: pa.Table) -> pa.Table:
        return _links(table, width, threshold)

    links = (tasks.select("component", "low", "high", "block", "doc_id", "text")
             .groupBy("component", "low", "high").applyInArrow(linked_pairs, "a long, b long"))

    groups = components(links)
    classes = (classes.join(groups, classes.doc_id == groups.node, "left")
               .select(*same, F.coalesce("component", "doc_id").alias("component_id")))
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    found = sketches.where(linked).join(classes, same)
    alone = sketches.where(~linked).withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return (found.select(*columns).unionByName(alone.select(*columns))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, by 4-word shingles."""
    return near_copy_groups(corpus_table(spark, base_dir, "documents"), width=4)


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near-copies, with all columns of ``docs``.

    The document with the smallest ``doc_id`` stays. Rows without a ``doc_id``
    and repeated rows of one that stays are all kept.
    """
    copies = kept(near_copy_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("copy")).distinct(), "copies")
    return docs.join(copies.hint("merge"), docs["doc_id"] == copies["copy"], "left_anti")
