"""Document quality from random-indexing word vectors and a two-layer network.

Every word has a fixed sparse random index vector, found by hashing. A word's
vector is the sum of the index vectors of its neighbours in the sample, so words
used alike get vectors alike. Word endings get vectors in the same way, which
covers words that the sample lacks. A document is the mean of its words' vectors
and of its endings' vectors. The network is fitted on three quarters of the
sample; the rest sets the temperature that its probabilities are divided by.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.samples import Sample, fold, labelled_sample
from tidings.llm.storage import corpus_table
from tidings.llm.words import Words, mix, sliced, split_words

#: Labelled documents of each class to fit on.
PER_CLASS = 2000
BUCKET_BITS = 14
DIMENSIONS = 24
HIDDEN = 32
#: Least score of a document that is good enough.
ACCEPTED = 0.7


def index_vectors() -> np.ndarray:
    """Sparse vectors of -1, 0 and 1, one for each bucket."""
    cells = mix(np.arange(1, (1 << BUCKET_BITS) * DIMENSIONS + 1, dtype=np.uint64)) % np.uint64(12)
    return ((cells == 0).astype(np.float32) - (cells == 1)).reshape(-1, DIMENSIONS)


def _streams(words: Words) -> list[np.ndarray]:
    """Buckets of all words, and of all word endings."""
    shift = np.uint64(64 - BUCKET_BITS)
    return [(hashes >> shift).astype(np.int64)
            for hashes in (words.hashes(lower=False), words.hashes(lower=False, last=3))]


def _row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the values of each row's words; 0 for rows without words."""
    found = np.zeros((len(rows) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(rows))
    if len(full):
        found[full] = np.add.reduceat(values, rows[full])
    return found


def context_vectors(texts: pa.Array) -> list[np.ndarray]:
    """For words and for endings, each bucket's mean of its neighbours' index vectors, at length 1."""
    index = index_vectors()
    totals = [np.zeros_like(index) for _ in range(2)]
    for low, high in sliced(texts):
        for buckets, total in zip(_streams(split_words(texts.slice(low, high - low))), totals):
            near = np.zeros((len(buckets), DIMENSIONS), dtype=np.float32)
            for step in (1, 2):
                near[step:] += index[buckets[:-step]]
                near[:-step] += index[buckets[step:]]
            order = np.argsort(buckets, kind="stable")
            present, first = np.unique(buckets[order], return_index=True)
            if len(present):
                total[present] += np.add.reduceat(near[order], first)
    vectors = []
    for total in totals:
        unseen = ~total.any(axis=1)
        total[unseen] = index[unseen]
        vectors.append(total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6))
    return vectors


def document_vectors(texts: pa.Array, vectors: list[np.ndarray]) -> np.ndarray:
    """Pooled vectors, the share of words equal to the one before, and the number of words (log)."""
    parts = [np.empty((0, 2 * DIMENSIONS + 2))]
    for low, high in sliced(texts):
        words = split_words(texts.slice(low, high - low))
        counts, streams = words.lengths(), _streams(words)
        again = np.zeros(len(streams[0]), dtype=np.float32)
        again[1:] = streams[0][1:] == streams[0][:-1]
        pooled = [_row_sums(table[buckets], words.rows) for table, buckets in zip(vectors, streams)]
        pooled.append(_row_sums(again, words.rows)[:, None])
        parts.append(np.hstack([*(p / np.maximum(counts, 1)[:, None] for p in pooled), np.log1p(counts)[:, None]]))
    return np.concatenate(parts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    vectors: list[np.ndarray]
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((inputs - self.centre) / self.spread @ first + bias) @ second + last

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        return _sigmoid(self.logits(document_vectors(texts, self.vectors)) / self.temperature)


def _fit_layers(inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 400) -> list[np.ndarray]:
    """Both layers by full-batch Adam on the weighted log loss."""
    random = np.random.default_rng(0)
    share = np.clip(np.average(labels, weights=weights), 1e-3, 1 - 1e-3)
    layers = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, 0.1, HIDDEN), np.array(np.log(share / (1 - share)))]
    means, squares = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    for step in range(1, steps + 1):
        hidden = np.tanh(inputs @ layers[0] + layers[1])
        error = (_sigmoid(hidden @ layers[2] + layers[3]) - labels) * weights / len(labels)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [inputs.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
        for k, slope in enumerate(slopes):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope ** 2
            layers[k] = layers[k] - 0.02 * (means[k] / (1 - 0.9 ** step)) / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)
    return layers


def fit_quality(sample: Sample) -> QualityModel:
    """Fit on a sample. Without labelled texts every score is 0.5."""
    vectors = context_vectors(sample.texts)
    inputs = document_vectors(sample.texts, vectors)
    if not len(inputs):
        inputs = np.zeros((1, inputs.shape[1]))
        sample = Sample(pa.array([b""]), np.array([0.5]), np.ones(1))
    centre, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    held = np.arange(len(inputs)) % 4 == 3
    layers = _fit_layers((inputs[~held] - centre) / spread, sample.labels[~held], sample.weights[~held])
    model = QualityModel(vectors, centre, spread, layers, 1.0)
    if held.any():
        logits, labels = model.logits(inputs[held]), sample.labels[held]

        def loss(temperature: float) -> float:
            right = _sigmoid(np.where(labels == 1, logits, -logits) / temperature)
            return float(-(np.log(right) * sample.weights[held]).sum())

        model.temperature = min(np.geomspace(0.5, 8, 41).tolist(), key=loss)
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is good; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text.cast("binary"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores ``ACCEPTED`` or more, with all their columns.

    Nulls in other columns, repeated rows and further columns pass through.
    """
    model = fit_quality(labelled_sample(docs, labels, "quality", PER_CLASS))
    return docs.where(quality_score(F.col("text"), model) >= ACCEPTED)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learnt from labels outside the held-out fold."""
    docs = corpus_table(spark, base_dir, "documents")
    held_out = fold(4) == 2
    labels = corpus_table(spark, base_dir, "labels").where(~held_out)
    model = fit_quality(labelled_sample(docs, labels, "quality", PER_CLASS))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
