"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna summary behind ``percentile_approx``).
Spark's ``approx_top_k`` leaves out items whose counts lie within its error, so it can
return fewer than k, even none. Each partition therefore keeps a
Misra-Gries summary of at most ``capacity`` counters (vectorised in pandas
inside ``mapInPandas``); the summaries are merged by a distributed sum. Each
partition undercounts a key by at most its own total / (capacity + 1), so the
merged estimate undercounts by at most T / (capacity + 1) overall.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.summaries import ranked


def _misra_gries_reduce(counts: pd.Series, capacity: int) -> pd.Series:
    """Subtract the (capacity+1)-th largest count from all and keep the positives."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def heavy_hitter_summaries(items: DataFrame, column: str, capacity: int, spares: int = 0) -> DataFrame:
    """Per partition, at most ``capacity`` (item, count) pairs (Misra-Gries).

    Up to ``spares`` items whose counters were dropped are also emitted with
    count 0, so a top-k over the merged summaries can always return k items
    when k exist. A dropped item's true count is at most the error bound, so
    0 is a valid estimate for it.
    """
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        dropped: dict[str, None] = {}
        for pdf in batches:
            batch = pdf[column].value_counts()
            counts = counts.add(batch, fill_value=0).astype("int64")
            reduced = _misra_gries_reduce(counts, capacity)
            if spares and len(reduced) < len(counts) and len(dropped) < spares:
                for item in counts.index.difference(reduced.index)[:spares - len(dropped)]:
                    dropped[item] = None
            counts = reduced
        extra = [item for item in dropped if item not in counts.index]
        names = [str(item) for item in counts.index] + [str(item) for item in extra]
        ns = np.concatenate([counts.to_numpy(dtype="int64"), np.zeros(len(extra), dtype="int64")])
        yield pd.DataFrame({column: pd.Series(names, dtype=object), "n": ns})

    return items.select(column).mapInPandas(summarise, f"{column} string, n bigint")


def approx_top_items(items: DataFrame, column: str, k: int = 10,
                     relative_error: float = 0.001) -> DataFrame:
    """The ``k`` most frequent items with estimates within ``relative_error`` x total."""
    capacity = math.ceil(1.0 / relative_error)
    merged = (heavy_hitter_summaries(items, column, capacity, spares=k)
              .groupBy(column).agg(F.sum("n").alias("n_est")))
    return ranked(merged, k, [F.desc("n_est"), F.asc(column)]).select("rank", column, "n_est")


def approx_distinct(df: DataFrame, columns: dict[str, str], rsd: float = 0.01) -> list:
    """``approx_count_distinct`` expressions (HyperLogLog++) for each output name."""
    return [F.approx_count_distinct(src, rsd).alias(name) for name, src in columns.items()]


def approx_quantiles(values: DataFrame, column: str, qs=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """One row per q: an observed value whose rank is within N / accuracy of q x N, and N."""
    agg = values.agg(
        F.percentile_approx(column, list(qs), accuracy).alias("vals"),
        F.count(column).alias("n_values"))
    qs_col = F.array(*[F.lit(float(q)) for q in qs])
    return (agg.select(F.posexplode(qs_col).alias("i", "q"), "vals", "n_values")
            .select("q", F.when(F.col("n_values") > 0, F.col("vals")[F.col("i")])
                    .cast("double").alias("engagement"), "n_values"))
