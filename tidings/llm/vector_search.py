"""Exact nearest neighbours by inner product, with a pivot-distance index.

One more component gives all vectors the same length, after which the largest
inner product is the smallest distance. Each vector belongs to its nearest pivot
and is sorted by its distance from it. A query first searches its own pivot's
cell. Its best scores there bound the distance of better ones, and by the triangle
inequality only a ring of each other cell can hold those. Cells without such a ring
are never read for the query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.storage import corpus_table, kept

#: Vectors picked as pivots, by a hash of their id.
PIVOTS = 32
#: Vectors, and queries, that a task compares.
PART = 4096
SCALE = 256
#: Slack for rounding in distances.
ROUNDING = 1e-6

INDEXED = "vec_id long, cell int, distance double, vector array<double>"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` with whole-number components, ``floor(256 * x)``.

    Rows with a null id, a null vector, or null or non-finite components are left out, and
    repeated rows count once. Shorter vectors are filled up with zeros, so that their missing
    components add nothing to a score.
    """
    usable = embeddings.where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))
    width = max(usable.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    missing = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))
    return usable.select("vec_id", F.concat(whole, missing).alias("vector")).distinct()


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of vectors with an extra component from the pivots, whose last component is theirs."""
    inner = vectors @ pivots[:, :-1].T + np.outer(extra, pivots[:, -1])
    squares = (vectors ** 2).sum(axis=1) + extra ** 2
    return np.sqrt(np.maximum(squares[:, None] + (pivots ** 2).sum(axis=1) - 2 * inner, 0))


def _index(batches: Iterable[pa.RecordBatch], pivots: np.ndarray, longest: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column("vector"))
            extra = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))
            distances = _distances(vectors, extra, pivots)
            cells = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cells, pa.int32()), pa.array(distances.min(axis=1)),
                 batch.column("vector")], names=["vec_id", "cell", "distance", "vector"])


def _best(data: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one part of a cell for each query, inside the query's ring."""
    data = data.sort_by("distance")
    ids, distances = data.column("vec_id").to_numpy(), data.column("distance").to_numpy()
    asked = queries.column("query_id").to_numpy()
    found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
    if len(ids) and len(asked):
        vectors = _matrix(data.column("vector"))
        lows = np.searchsorted(distances, queries.column("low").to_numpy())
        highs = np.searchsorted(distances, queries.column("high").to_numpy(), side="right")
        for query, vector, low, high in zip(asked, _matrix(queries.column("vector")), lows, highs):
            scores = (vectors[low:high] @ vector).astype(np.int64)
            best = np.lexsort((ids[low:high], -scores))[:k + 1]
            best = best[ids[low:high][best] != query][:k]
            found.append((np.full(len(best), query), ids[low:high][best], scores[best]))
    columns = [np.concatenate(parts) for parts in zip(*found)]
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))


def _search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best ``k`` for each query over the rings ``(query_id, vector, cell, low, high)``."""
    parts = index.groupBy("cell").agg(F.ceil(F.count("*") / PART).alias("parts"))
    askers = queries.groupBy("cell").agg(F.ceil(F.count("*") / PART).alias("askers"))
    sizes = parts.join(askers, "cell")
    split = lambda key, count: F.pmod(F.xxhash64(key), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    data = (index.join(sizes, "cell").withColumn("part", split("vec_id", F.col("parts")))
            .withColumn("asker", every("askers")).drop("parts", "askers"))
    queries = (queries.join(sizes, "cell").withColumn("asker", split("query_id", F.col("askers")))
               .withColumn("part", every("parts")).drop("parts", "askers"))
    queries = queries.select(*(F.col(name).alias(name) for name in queries.columns))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        return _best(left, right, k)

    task = ["cell", "part", "asker"]
    return _ranked(data.groupBy(*task).cogroup(queries.groupBy(*task))
                   .applyInArrow(best, "query_id long, vec_id long, score long"), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rings(batches: Iterable[pa.RecordBatch], pivots: np.ndarray, longest: float) -> Iterator[pa.RecordBatch]:
    """For each query, the cells other than its own and the distances from their pivots that can hold better rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _matrix(batch.column("vector"))
        squares = (vectors ** 2).sum(axis=1)
        reach = np.sqrt(np.maximum(squares + longest - 2 * batch.column("score").to_numpy(), 0))
        away = _distances(vectors, np.zeros(len(vectors)), pivots)
        slack = ROUNDING * (1 + away + reach[:, None])
        lows, highs = away - reach[:, None] - slack, away + reach[:, None] + slack
        query, cell = np.nonzero(np.arange(len(pivots)) != batch.column("cell").to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays(
            [batch.column("query_id").take(pa.array(query)), batch.column("vector").take(pa.array(query)),
             pa.array(cell, pa.int32()), pa.array(lows[query, cell]), pa.array(highs[query, cell])],
            names=["query_id", "vector", "cell", "low", "high"])


def nearest(vectors: DataFrame, wanted: Callable[[str], Column], k: int) -> DataFrame:
    """The ``k`` other vectors with the largest inner product, for the vectors that ``wanted`` picks by id.

    ``vectors`` has ``vec_id`` and ``vector`` as from :func:`whole_vectors`.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller id, fewer rows
    if there are fewer vectors. Rows that repeat an id and vector count once.
    """
    schema = "query_id long, rank int, vec_id long, score long"
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = vectors.agg(F.max(squares)).first()[0]
    if longest is None:
        return vectors.sparkSession.createDataFrame([], schema)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    pivots = np.unique(_matrix(chosen.column("vector")), axis=0)
    pivots = np.hstack([pivots, np.sqrt(np.maximum(longest - (pivots ** 2).sum(axis=1), 0))[:, None]])
    index = kept(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
                 .mapInArrow(partial(_index, pivots=pivots, longest=longest), INDEXED), "index")

    queries = index.where(wanted("vec_id")).select(F.col("vec_id").alias("query_id"), "vector", "cell")
    everywhere = queries.select("*", F.lit(0.0).alias("low"), F.lit(float("inf")).alias("high"))
    near = kept(_search(index, everywhere, k), "near")
    bounds = near.where(F.col("rank") == k).select("query_id", "score")
    reached = queries.join(bounds, "query_id", "left").fillna({"score": -(1 << 52)})
    ranges = index.groupBy("cell").agg(F.min("distance").alias("first"), F.max("distance").alias("last"))
    rings = (reached.mapInArrow(partial(_rings, pivots=pivots, longest=longest),
                                "query_id long, vector array<double>, cell int, low double, high double")
             .join(ranges, "cell").where("low <= last and high >= first").drop("first", "last"))
    found = near.drop("rank").unionByName(_search(index, rings, k).drop("rank"))
    return _ranked(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = whole_vectors(corpus_table(spark, base_dir, "embeddings"))
    return nearest(vectors, lambda vec_id: F.col(vec_id) % 50 == 0, 5)
