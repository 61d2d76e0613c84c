"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The part of a fixed split that a document belongs to, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


@dataclass
class Sample:
    """Texts with 0/1 labels. ``weights`` restore the share that each label has among all labelled rows."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> Sample:
    """At most ``per_class`` documents of each label, picked by a hash of their id.

    ``labels`` has one row for each ``doc_id``; rows with a null id or label are
    left out. At most ``2 * per_class`` texts come to the driver.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", label)
    counts = {row[label]: row["count"] for row in labels.groupBy(label).count().collect()}
    chosen = [labels.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for value in (0, 1)]
    table = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
             .join(chosen[0].unionByName(chosen[1]), "doc_id").orderBy("doc_id").toArrow())
    values = table.column(label).to_numpy().astype(np.int64)
    present = np.maximum(np.bincount(values, minlength=2), 1)
    weights = np.array([counts.get(0, 0), counts.get(1, 0)]) / present
    total = max(float(weights[values].sum()), 1e-9)
    texts = table.column("text").fill_null(b"").cast(pa.binary())
    return Sample(pa.chunked_array(texts.chunks, pa.binary()).combine_chunks(),
                  values, weights[values] * len(values) / total)
