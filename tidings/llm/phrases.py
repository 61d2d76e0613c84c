"""Phrases whose words keep company, mined with one compressed text index per shard.

A shard holds the words of a bounded amount of text. Its index is the Burrows-Wheeler
transform of all its pieces (stretches between punctuation marks), over word numbers: the
suffixes are sorted, and for each the word before it is kept. All phrases of one length are
intervals of that order. The transform leads from each suffix to the next one, so every interval
grows by a word to the left in one step; by a word to the right it splits into smaller
intervals. The lengths of intervals are counts, which are summed across shards.

Shards first report single words and pairs, by hash. Only those that are frequent in all shards
together go on, and only phrases made of them are then spelled out and counted by their text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.storage import corpus_table, kept
from tidings.llm.words import Words, mix, sliced, split_words

#: Words in a shard; a longer text is a shard of its own.
SHARD_WORDS = 1_000_000
UNKNOWN = "und"

INDEX = "names array<binary>, langs array<string>, size int, transform binary"

#: A-Z lower-cased and the marks that end a piece turned into line breaks.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[np.frombuffer(b".,;:!?\x0b\x0c\r", dtype=np.uint8)] = 10


def _plain(texts: pa.Array) -> pa.Array:
    """Texts as lower-cased bytes with a line break for each mark that ends a piece."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = PLAIN[np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)])


class _Shard:
    """The words of some texts as numbers, 0 at the end of every piece, with a table of the distinct words."""

    def __init__(self) -> None:
        self.size = 0
        self.codes: list[np.ndarray] = []
        self.tables: list[pa.Table] = []

    def add(self, texts: pa.Array, langs: pa.Array) -> None:
        words = split_words(_plain(texts))
        rows = np.repeat(np.arange(len(texts)), words.lengths())
        codes = _codes(words, langs, rows)
        distinct, first = np.unique(codes, return_index=True)
        self.tables.append(pa.table({"code": distinct, "name": _spelled(words, first),
                                     "lang": langs.take(pa.array(rows[first]))}))
        breaks = np.zeros(len(words.data) + 1, dtype=np.int64)
        np.cumsum(words.data == 10, out=breaks[1:])
        piece = breaks[words.starts] + rows
        ends = np.flatnonzero(np.append(piece[1:] != piece[:-1], True)[:len(piece)]) + 1
        self.codes.append(np.insert(codes, ends, 0))
        self.size += len(codes)

    def index(self) -> pa.RecordBatch:
        """The index of all texts so far, with frequent words numbered first, which packs best."""
        table = pa.concat_tables(self.tables).combine_chunks()
        codes, first = np.unique(table.column("code").to_numpy(), return_index=True)
        text = np.concatenate(self.codes)
        numbers = np.searchsorted(codes, text) + 1
        numbers[text == 0] = 0
        common = np.argsort(-np.bincount(numbers, minlength=len(codes) + 1)[1:], kind="stable")
        places = np.zeros(len(codes) + 1, dtype=np.int64)
        places[common + 1] = np.arange(1, len(codes) + 1)
        table = table.take(pa.array(first[common]))
        whole = lambda name: pa.ListArray.from_arrays(pa.array([0, len(codes)], pa.int32()),
                                                      table.column(name).combine_chunks())
        return pa.RecordBatch.from_arrays(
            [whole("name"), whole("lang"), pa.array([len(text)], pa.int32()),
             pa.array([_packed(transform(places[numbers]))], pa.binary())], names=["names", "langs", "size", "transform"])


def _codes(words: Words, langs: pa.Array, rows: np.ndarray) -> np.ndarray:
    """A number other than 0 for every word in its row's language, the same in all shards."""
    langs = pc.dictionary_encode(langs)
    spelled = pa.array([lang.encode().hex().encode() + b"-" for lang in langs.dictionary.to_pylist()], pa.binary())
    own = split_words(spelled).hashes()
    return mix(words.hashes(lower=False) ^ own[langs.indices.to_numpy()[rows]]) | np.uint64(1)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^31, compressed with their first bytes together, then their second ones, and so on."""
    return pa.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


class _Index:
    """One row of the index table, ready for use."""

    def __init__(self, table: pa.Table | pa.RecordBatch, row: int = 0):
        size = table.column("size")[row].as_py()
        data = pa.decompress(table.column("transform")[row].as_buffer(), decompressed_size=4 * size, codec="zstd")
        self.transform = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<i4").ravel()
        self.names, self.langs = table.column("names")[row].values, table.column("langs")[row].values
        self.codes = _codes(split_words(self.names), self.langs, np.arange(len(self.names)))


def _spelled(words: Words, chosen: np.ndarray) -> pa.Array:
    """The bytes of the chosen words."""
    starts, lengths = words.starts[chosen], (words.ends - words.starts)[chosen]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(offsets.astype(np.int32)),
                                                           pa.py_buffer(np.ascontiguousarray(words.data[at]))])


def _in_order(numbers: np.ndarray) -> np.ndarray:
    """The places of numbers below 2^31 in rising order, equal ones by place."""
    packed = (numbers.astype(np.int64) << 32) | np.arange(len(numbers))
    packed.sort()
    return packed & 0xFFFFFFFF


def transform(text: np.ndarray) -> np.ndarray:
    """The word before each suffix, in the order of the suffixes; 0 before the first word of a piece.

    ``text`` holds word numbers from 1, and 0 after every piece. The ends of pieces
    sort before all words and among themselves by place, so no two suffixes are equal.
    """
    size, ends = len(text), np.flatnonzero(text == 0)
    rank = text + len(ends) - 1
    rank[ends] = np.arange(len(ends))
    step, order = 1, _in_order(rank)
    while True:
        ordered = rank[order]
        fresh = np.append(True, ordered[1:] != ordered[:-1])
        if fresh.all():
            break
        rank[order] = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        open_rows = np.flatnonzero(tied)
        members = order[open_rows]
        later = rank[np.minimum(members + step, size - 1)]
        again = np.argsort((rank[members] << 32) | later)
        order[open_rows] = members[again]
        group, later = rank[members[again]], later[again]
        new = np.append(True, (group[1:] != group[:-1]) | (later[1:] != later[:-1]))
        rank[order[open_rows]] = open_rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        step *= 2
    return text[order - 1]


def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index for about ``SHARD_WORDS`` words of text; texts are never split."""
    shard = _Shard()
    for batch in batches:
        texts, langs = batch.column("text"), batch.column("lang")
        for low, high in sliced(texts):
            shard.add(texts.slice(low, high - low), langs.slice(low, high - low))
            if shard.size >= SHARD_WORDS:
                yield shard.index()
                shard = _Shard()
    if shard.size:
        yield shard.index()


class Intervals:
    """All phrases of one length as intervals of a shard's sorted suffixes, grown word by word."""

    def __init__(self, transformed: np.ndarray):
        following = _in_order(transformed)
        self.ends = int(np.searchsorted(transformed[following], 1))
        #: For every suffix that starts with a word, that word and the row of the suffix after it.
        self.word, self.next = transformed[following[self.ends:]], following[self.ends:] - self.ends
        self.phrase = np.cumsum(np.append(True, self.word[1:] != self.word[:-1])[:len(self.word)]) - 1
        self.alive = np.ones(len(self.word), dtype=bool)

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The first row and the length of every interval that is still wanted."""
        rows = np.flatnonzero(self.alive)
        starts = np.flatnonzero(np.append(True, self.phrase[rows][1:] != self.phrase[rows][:-1])[:len(rows)])
        return rows[starts], np.diff(np.append(starts, len(rows)))

    def keep(self, firsts: np.ndarray, wanted: np.ndarray) -> None:
        """Drop the intervals that start at ``firsts`` and aren't wanted."""
        good = np.zeros(len(self.word) + 1, dtype=bool)
        good[self.phrase[firsts[wanted]]] = True
        self.alive &= good[self.phrase]

    def extend(self, allowed: np.ndarray | None = None) -> None:
        """Put one more word in front of every phrase; ``allowed`` marks the suffixes where that may happen."""
        inside = self.next >= 0
        after = np.where(inside, self.next, 0)
        alive = inside & self.alive[after]
        if allowed is not None:
            alive &= allowed
        rest = np.where(alive, self.phrase[after], -1)
        fresh = (self.word[1:] != self.word[:-1]) | (rest[1:] != rest[:-1])
        self.phrase = np.cumsum(np.append(True, fresh)[:len(rest)]) - 1
        self.alive = alive


def _hashes(codes: np.ndarray, intervals: Intervals, rows: np.ndarray, length: int) -> np.ndarray:
    found = codes[intervals.word[rows] - 1]
    if length == 2:
        found = mix(found * np.uint64(3) + codes[intervals.word[intervals.next[rows]] - 1])
    return found


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words and pairs of each shard, by hash, with their counts."""
    for batch in batches:
        for row in range(batch.num_rows):
            index = _Index(batch, row)
            intervals = Intervals(index.transform)
            for length in (1, 2):
                if length == 2:
                    intervals.extend()
                rows, counts = intervals.counted()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), batch.column("shard")[row].as_py())),
                     pa.array(_hashes(index.codes, intervals, rows, length).view(np.int64)), pa.array(counts.astype(np.int32))],
                    names=["shard", "phrase", "n"])


def _spell(shard: pa.Table, frequent: pa.Table, longest: int) -> pa.Table:
    """The text and count of every phrase of a shard that is made of frequent words and pairs."""
    parts = [pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()),
                       "words": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})]
    if shard.num_rows and frequent.num_rows:
        index = _Index(shard)
        names = index.names.cast(pa.string())
        known = np.sort(frequent.column("phrase").to_numpy().view(np.uint64))
        intervals = Intervals(index.transform)
        allowed = None
        for length in range(1, longest + 1):
            if length > 1:
                intervals.extend(allowed)
            rows, counts = intervals.counted()
            if length <= 2:
                hashes = _hashes(index.codes, intervals, rows, length)
                wanted = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
                intervals.keep(rows, wanted)
                rows, counts = rows[wanted], counts[wanted]
            if length == 2:
                allowed = intervals.alive.copy()
            if not len(rows):
                break
            first, spelled, at = intervals.word[rows], [], rows
            for _ in range(length):
                spelled.append(names.take(pa.array(intervals.word[at] - 1)))
                at = np.maximum(intervals.next[at], 0)
            parts.append(pa.table({
                "lang": index.langs.take(pa.array(first - 1)), "phrase": pc.binary_join_element_wise(*spelled, " "),
                "words": pa.array(np.full(len(rows), length, dtype=np.int32)), "n": pa.array(counts.astype(np.int64))}))
    return pa.concat_tables(parts)


def frequent_phrases(index: DataFrame, longest: int, least: int) -> DataFrame:
    """``(lang, phrase, words, n)``: phrases of up to ``longest`` words that occur ``least`` times in all shards."""
    total = F.sum("n").over(Window.partitionBy("phrase"))
    frequent = (index.mapInArrow(_report, "shard long, phrase long, n int")
                .withColumn("total", total).where(F.col("total") >= least).select("shard", "phrase"))
    return kept(index.groupBy("shard").cogroup(frequent.groupBy("shard"))
                .applyInArrow(lambda shard, known: _spell(shard, known, longest),
                              "lang string, phrase string, words int, n long")
                .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")


def _words(phrase: str, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def _maximal(phrases: DataFrame, share: int) -> DataFrame:
    """Phrases of two words or more that no longer phrase holds in at least ``share`` percent of their places.

    A phrase is no more frequent than its parts, so those with one more word on either side decide.
    """
    sides = F.array(_words("phrase", 1, F.col("words") - 1), _words("phrase", 2, F.col("words") - 1))
    around = (phrases.where("words > 2").select("lang", F.explode(sides).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    return (phrases.where("words > 1").join(around, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * share)).drop("longer"))


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, share: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart.

    A phrase of 2 to ``longest`` words occurs ``least`` times or more. It is cut into two parts where these explain
    it best: its score is the lowest ``1000 * a * n / (l * r)``, rounded down, for its count ``a``, those of its parts
    ``l`` and ``r``, and the language's number of words ``n``. Phrases are dropped that a longer one holds in at least
    ``share`` percent of their places. Returns ``lang, rank, phrase, a, l, r, n, score`` for the best ``top``. A null
    language is ``und``; null and empty texts have no words; repeated rows count each; further columns are ignored.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    index = kept(texts.mapInArrow(build_shards, INDEX).withColumn("shard", F.monotonically_increasing_id()), "shards")
    phrases = frequent_phrases(index, longest, least)
    sizes = kept(index.mapInArrow(_sizes, "lang string, n long")
                 .groupBy("lang").agg(F.sum("n").alias("n")), "sizes")

    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = (_maximal(phrases, share).withColumnRenamed("n", "a").select("*", cut.alias("cut"))
            .withColumn("left", _words("phrase", 1, F.col("cut")))
            .withColumn("right", _words("phrase", F.col("cut") + 1, F.col("words") - F.col("cut"))))
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(counts.select("lang", F.col("part").alias("left"), F.col("count").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("part").alias("right"), F.col("count").alias("r")), ["lang", "right"])
              .join(sizes, "lang")
              .withColumn("over", whole("a") * 1000 * whole("n")).withColumn("under", whole("l") * whole("r"))
              .withColumn("score", F.expr("over div under")))
    best = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each language in each shard."""
    for batch in batches:
        for row in range(batch.num_rows):
            index = _Index(batch, row)
            words, langs = index.transform, pc.dictionary_encode(index.langs)
            found = np.bincount(langs.indices.to_numpy()[words[words > 0] - 1], minlength=len(langs.dictionary))
            yield pa.RecordBatch.from_arrays([langs.dictionary, pa.array(found.astype(np.int64))], names=["lang", "n"])


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations(corpus_table(spark, base_dir, "documents"))
