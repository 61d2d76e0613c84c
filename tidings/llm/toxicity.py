"""Toxic spans by a linear-chain conditional random field over words.

Each word is in one of two states, clean or toxic. A word's score comes from
hashed features (the word's first 4, 6 and 8 bytes, as endings vary), the pair of
states from a transition table. The forward and backward recursions give every word's
probability of being toxic. A document's score follows from the expected number
of toxic words; its offending offsets are the runs of words more likely toxic.

Labels exist for documents only. Words are therefore labelled first: a word of a
toxic document is toxic if one of its features occurs in toxic documents nearly
alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.near_copies import shingle_sets
from tidings.llm.samples import Sample, fold, labelled_sample
from tidings.llm.storage import corpus_table
from tidings.llm.words import Words, sliced, split_words

#: Labelled documents of each class to fit on.
PER_CLASS = 1000
BUCKET_BITS = 18
#: Words whose recursions run side by side, and those run before them to forget the cut.
CHUNK, RUN_UP = 256, 64
#: Log odds of a word without known features: it is taken as clean.
UNKNOWN = -7.0
#: Toxic documents that a telling feature occurs in at least, as a number and a share; fewer are often chance.
LEAST_SEEN, LEAST_SHARE = 10, 0.015
#: Least score of a toxic document.
TOXIC = 0.5


def word_features(words: Words) -> np.ndarray:
    """One row of buckets for each kind of feature, one column for each word."""
    shift = np.uint64(64 - BUCKET_BITS)
    kinds = [words.hashes(first=length) for length in (8, 4, 6)]
    return np.stack([(hashes >> shift).astype(np.int32) + np.int32(k << BUCKET_BITS) for k, hashes in enumerate(kinds)])


def _messages(odds: np.ndarray, first: np.ndarray, start: float, moves: np.ndarray) -> np.ndarray:
    """The odds of the toxic state that each word's predecessors pass on to it.

    ``moves[i, j]`` weighs state i before state j. The chain is cut into chunks
    that run side by side. Each begins ``RUN_UP`` words early, after which its
    unknown past no longer matters: the transitions shrink every difference by
    a fixed factor per word.
    """
    count = len(odds)
    chunks = -(-count // CHUNK)
    at = np.arange(chunks) * CHUNK - RUN_UP
    message, found = np.full(chunks, start), np.empty((CHUNK, chunks))
    padded = np.concatenate([np.ones(RUN_UP), odds, np.ones(chunks * CHUNK - count)])
    begins = np.concatenate([np.ones(RUN_UP, dtype=bool), first, np.ones(chunks * CHUNK - count, dtype=bool)])
    past = np.ones(chunks)
    for step in range(RUN_UP + CHUNK):
        here = at + step + RUN_UP
        message = (moves[0, 1] + moves[1, 1] * past) / (moves[0, 0] + moves[1, 0] * past)
        message = np.where(begins[here], start, message)
        past = padded[here] * message
        if step >= RUN_UP:
            found[step - RUN_UP] = message
    return found.T.reshape(-1)[:count]


@dataclass
class ToxicityModel:
    weights: np.ndarray
    start: float
    moves: np.ndarray
    slope: float
    offset: float

    def recursions(self, features: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's own odds of being toxic, and those that the words before and after it add."""
        odds = np.exp(np.clip(self.weights[features].sum(axis=0) + UNKNOWN, -30, 30))
        first, last = np.zeros(len(odds), dtype=bool), np.zeros(len(odds), dtype=bool)
        full = np.flatnonzero(np.diff(rows))
        first[rows[full]] = last[rows[full + 1] - 1] = True
        before = _messages(odds, first, self.start, self.moves)
        after = _messages(odds[::-1], last[::-1], 1.0, self.moves.T)[::-1]
        return odds, before, after

    def marginals(self, words: Words) -> np.ndarray:
        """Each word's probability of being toxic."""
        odds, before, after = self.recursions(word_features(words), words.rows)
        total = odds * before * after
        return total / (1 + total)

    def score(self, marginals: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * expected(marginals, rows) + self.offset, -40, 40)))


def expected(marginals: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The expected number of toxic words in each row, on a log scale."""
    sums = np.concatenate([[0.0], np.cumsum(marginals)])
    return np.log(np.maximum(sums[rows[1:]] - sums[rows[:-1]], 0) + 0.01)


def _unlike(texts: pa.Array) -> np.ndarray:
    """Rows that share less than half of their 8 smallest shingle hashes with the rows before them."""
    seen, unlike = set(), []
    for row, values in enumerate(shingle_sets(texts, 5)):
        least = values[:8].tolist()
        if 2 * len(seen.intersection(least)) < len(least):
            unlike.append(row)
        seen.update(least)
    return np.array(unlike, dtype=np.int64)


def _label_words(features: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """1 for the words of toxic documents that have a feature found there nearly alone."""
    row = np.repeat(np.arange(len(labels)), np.diff(rows))
    telling = np.zeros(3 << BUCKET_BITS, dtype=bool)
    for kind in features:
        pairs = np.unique(row * (3 << BUCKET_BITS) + kind)
        buckets, toxic = pairs % (3 << BUCKET_BITS), labels[pairs // (3 << BUCKET_BITS)] == 1
        bad = np.bincount(buckets[toxic], minlength=len(telling))
        good = np.bincount(buckets[~toxic], minlength=len(telling)) * (labels == 1).sum() / max(1, (labels == 0).sum())
        telling |= (bad >= max(LEAST_SEEN, LEAST_SHARE * (labels == 1).sum())) & (bad >= 20 * good)
    return telling[features].any(axis=0) & (labels[row] == 1)


def _fit_calibration(x: np.ndarray, sample: Sample) -> tuple[float, float]:
    """Slope and offset of the logistic curve from expected toxic words to the label, by Newton steps."""
    inputs, line = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ ((sample.labels - share) * sample.weights) - 0.1 * line
        bend = (inputs * (share * (1 - share) * sample.weights)[:, None]).T @ inputs + 0.1 * np.eye(2)
        line = line + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return max(float(line[0]), 0.0), float(line[1])


def fit_toxicity(sample: Sample, steps: int = 40) -> ToxicityModel:
    """Fit the field to the sample's words by gradient steps, then the document score.

    Near-copies count once, or the chance words that they share would look toxic.
    Without labelled texts every score is 0.5.
    """
    unlike = _unlike(sample.texts)
    sample = Sample(sample.texts.take(pa.array(unlike)), sample.labels[unlike], sample.weights[unlike])
    words = split_words(sample.texts)
    features = word_features(words)
    wanted = _label_words(features, words.rows, sample.labels)
    weights = np.zeros(3 << BUCKET_BITS)
    model = ToxicityModel(weights, 1.0, np.ones((2, 2)), 0.0, 0.0)
    if not len(wanted):
        return model
    inner = np.ones(len(wanted), dtype=bool)
    inner[words.rows[:-1][np.diff(words.rows) > 0]] = False
    inner = np.flatnonzero(inner)
    seen = np.bincount(2 * wanted[inner - 1] + wanted[inner], minlength=4).reshape(2, 2) / max(1, len(inner))
    squares, move_squares, moves = np.full(len(weights), 1e-3), np.full((2, 2), 1e-6), np.zeros((2, 2))
    for _ in range(steps):
        odds, before, after = model.recursions(features, words.rows)
        total = odds * before * after
        error = wanted - total / (1 + total)
        slope = sum(np.bincount(kind, weights=error, minlength=len(weights)) for kind in features) - 1e-3 * weights
        squares += slope ** 2
        weights += 0.7 * slope / np.sqrt(squares)
        past, rest = (odds * before)[inner - 1], (odds * after)[inner]
        whole = model.moves[0, 0] + model.moves[0, 1] * rest + past * (model.moves[1, 0] + model.moves[1, 1] * rest)
        held = np.array([[np.sum(1 / whole), np.sum(rest / whole)], [np.sum(past / whole), np.sum(past * rest / whole)]])
        slope = seen - model.moves * held / max(1, len(inner))
        move_squares += slope ** 2
        moves = np.clip(moves + 0.1 * slope / np.sqrt(move_squares), -1, 1)
        model.moves = np.exp(moves)
    model.slope, model.offset = _fit_calibration(expected(model.marginals(words), words.rows), sample)
    model.weights = weights.astype(np.float32)
    return model


def _spans(words: Words, marginals: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """How many runs of toxic words each row has, and their byte offsets in the row's text."""
    toxic = marginals >= 0.5
    row = np.repeat(np.arange(len(words.rows) - 1), words.lengths())
    goes_on = np.zeros(len(toxic) + 1, dtype=bool)
    goes_on[1:-1] = toxic[1:] & toxic[:-1] & (row[1:] == row[:-1])
    first, last = np.flatnonzero(toxic & ~goes_on[:-1]), np.flatnonzero(toxic & ~goes_on[1:])
    origin = words.origins[row[first]]
    spans = pa.StructArray.from_arrays([pa.array(words.starts[first] - origin, pa.int64()),
                                        pa.array(words.ends[last] - origin, pa.int64())], names=["start", "end"])
    return np.bincount(row[first], minlength=len(words.rows) - 1), spans


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score`` (0 to 1) and ``spans``, the byte offsets of toxic runs; a null text counts as empty."""
    @F.arrow_udf("score double, spans array<struct<start: bigint, end: bigint>>")
    def tag(texts: pa.Array) -> pa.Array:
        scores, counts, spans = [np.empty(0)], [np.zeros(1, dtype=np.int64)], []
        for low, high in sliced(texts):
            words = split_words(texts.slice(low, high - low))
            marginals = model.marginals(words)
            scores.append(model.score(marginals, words.rows))
            count, found = _spans(words, marginals)
            counts.append(count)
            spans.append(found)
        kind = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        offsets = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
        spans = pa.ListArray.from_arrays(offsets, pa.chunked_array(spans, kind).combine_chunks())
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), spans], names=["score", "spans"])

    return tag(text.cast("binary"))


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``TOXIC``, with all their columns.

    Nulls in other columns, repeated rows and further columns pass through.
    """
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", PER_CLASS))
    return docs.where(toxicity(F.col("text"), model)["score"] < TOXIC)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from labels outside the held-out fold."""
    docs = corpus_table(spark, base_dir, "documents")
    held_out = fold(5) == 0
    labels = corpus_table(spark, base_dir, "labels").where(~held_out)
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", PER_CLASS))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"),
                    "found.spans"))
