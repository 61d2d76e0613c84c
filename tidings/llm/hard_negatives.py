"""Hard negatives for contrastive training, found with an R-tree of bounding boxes.

Rows are packed by the sort-tile-recursive rule: sorted by label and one component into
tiles, within a tile cut into slabs by a second component, and each slab into boxes by a
third. For a box, the largest and smallest product of each component with the anchor's
add up to an interval that holds the scores of all its rows. A search takes the boxes
from the highest bound down. It skips those outside the wanted scores or labels, and
stops at the first that lies below its worst kept score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.storage import corpus_table, kept

#: Rows in a tile of the tree, and searches that a task runs over a tile.
TILE = 8192
#: Rows in a box.
BOX = 128
SCALE = 256

BOXES = ("tile int, labels array<long>, ids array<long>, vectors array<double>, "
         "lows array<double>, highs array<double>")
FOUND = "anchor_id long, about long, vec_id long, score long"


def labelled_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` with whole-number components, ``floor(256 * x)``.

    Rows with a null id, label or vector, or with a null or non-finite component, are left
    out; repeated rows count once. Shorter vectors are filled up with zeros, so that their
    missing components add nothing to a score.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = embeddings.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       F.concat(whole, missing).alias("vector")).distinct()


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks()
    if isinstance(flat, pa.ChunkedArray):
        flat = pa.concat_arrays(flat.chunks)
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _slabs(order: np.ndarray, key: np.ndarray, rows: int) -> list[np.ndarray]:
    """The rows of ``order`` sorted by ``key`` and cut into slabs of so many rows."""
    order = order[np.argsort(key[order], kind="stable")]
    return [order[at:at + rows] for at in range(0, len(order), rows)]


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a tile into boxes of rows that are close in label and in the components that vary most."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    vectors = _matrix(table.column("vector"), len(ids))
    if not vectors.shape[1]:
        vectors = np.zeros((len(ids), 1))
    second, third = np.resize(np.argsort(-vectors.var(axis=0), kind="stable"), 2)
    boxes = []
    for value in np.unique(labels):
        rows = np.flatnonzero(labels == value)
        across = int(np.ceil(np.sqrt(len(rows) / BOX)))
        for slab in _slabs(rows, vectors[:, second], across * BOX):
            boxes += _slabs(slab, vectors[:, third], BOX)
    nested = lambda parts: pa.array(parts, pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays(
        [pa.array([table.column("tile")[0].as_py()] * len(boxes), pa.int32()),
         pa.array([labels[box] for box in boxes], pa.list_(pa.int64())),
         pa.array([ids[box] for box in boxes], pa.list_(pa.int64())),
         nested([vectors[box].ravel() for box in boxes]), nested([vectors[box].min(axis=0) for box in boxes]),
         nested([vectors[box].max(axis=0) for box in boxes])],
        names=["tile", "labels", "ids", "vectors", "lows", "highs"])


def build_tree(vectors: DataFrame) -> DataFrame:
    """The boxes of the tree, one in each row, written once."""
    tiles = vectors.count() // TILE + 1
    return kept(vectors.withColumn("first", F.get("vector", F.lit(0)))
                .repartitionByRange(tiles, "label", "first", "vec_id")
                .select("vec_id", "label", "vector", F.spark_partition_id().alias("tile"))
                .mapInArrow(_pack, BOXES), "boxes")


def _search_tile(boxes: pa.Table, asks: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The ``k`` best rows of one tile for each search, from the most promising box down."""
    found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 4]
    if boxes.num_rows and asks.num_rows:
        lows, highs = _matrix(boxes.column("lows"), boxes.num_rows), _matrix(boxes.column("highs"), boxes.num_rows)
        ids = [np.array(x.values) for x in boxes.column("ids")]
        vectors = [np.array(x.values).reshape(-1, lows.shape[1]) for x in boxes.column("vectors")]
        labels = np.array([x.values[0].as_py() for x in boxes.column("labels")])
        points = _matrix(asks.column("vector"), asks.num_rows)
        if not points.shape[1]:
            points = np.zeros((len(points), 1))
        rising, falling = np.maximum(points, 0), np.minimum(points, 0)
        most, least = rising @ highs.T + falling @ lows.T, rising @ lows.T + falling @ highs.T
        anchors, abouts = asks.column("anchor_id").to_numpy(), asks.column("about").to_numpy()
        own, floors, tops = (asks.column(name).to_numpy() for name in ("label", "low", "high"))
        for i, point in enumerate(points):
            fits = (labels == own[i]) == same_label
            queue = np.flatnonzero(fits & (most[i] >= floors[i]) & (least[i] <= tops[i]))
            best, scores = np.empty(0, np.int64), np.empty(0)
            for box in queue[np.argsort(-most[i, queue], kind="stable")]:
                if len(best) == k and most[i, box] < scores[-1]:
                    break
                new = vectors[box] @ point
                worst = scores[-1] if len(best) == k else floors[i]
                wanted = np.flatnonzero((new >= worst) & (new <= tops[i]) & (ids[box] != anchors[i]))
                if len(wanted):
                    best, scores = np.append(best, ids[box][wanted]), np.append(scores, new[wanted])
                    first = np.lexsort((best, -scores))[:k]
                    best, scores = best[first], scores[first]
            found.append((np.full(len(best), anchors[i]), np.full(len(best), abouts[i]), best, scores.astype(np.int64)))
    columns = [np.concatenate(parts) for parts in zip(*found)]
    return pa.table(dict(zip(["anchor_id", "about", "vec_id", "score"], columns)))


def search(tree: DataFrame, asks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` rows with the highest scores for each search, with their ``rank``.

    A search ``(anchor_id, about, label, vector, low, high)`` wants scores from ``low`` to
    ``high`` among the rows of its own label or, if not ``same_label``, of all others.
    Ties go to the smaller ``vec_id``. Tiles and blocks of searches meet pair by pair.
    """
    tiles = (tree.agg(F.max("tile")).first()[0] or 0) + 1
    blocks = asks.count() // TILE + 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asks = (asks.withColumn("block", F.pmod(F.xxhash64("anchor_id", "about"), F.lit(blocks)).cast("int"))
            .withColumn("tile", every(tiles)))
    order = Window.partitionBy("anchor_id", "about").orderBy(F.desc("score"), "vec_id")
    return (tree.withColumn("block", every(blocks)).groupBy("tile", "block")
            .cogroup(asks.groupBy("tile", "block"))
            .applyInArrow(lambda boxes, block: _search_tile(boxes, block, k, same_label), FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def mine(vectors: DataFrame, anchors: Callable[[str], Column], positives: int = 5, negatives: int = 3,
         low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels that score clearly less.

    ``vectors`` is as from :func:`labelled_vectors`, ``anchors`` picks anchors by id. An anchor's
    positives are the rows of its label that score highest with it. A negative scores between ``low``
    and ``high`` percent of the positive. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; a positive without such rows, or with a negative score, has none.
    """
    tree = build_tree(vectors)
    chosen = vectors.where(anchors("vec_id")).withColumnRenamed("vec_id", "anchor_id")
    everything = chosen.select("*", F.lit(0).cast("long").alias("about"), F.lit(float("-inf")).alias("low"),
                               F.lit(float("inf")).alias("high"))
    pairs = kept(search(tree, everything, positives, True)
                 .select("anchor_id", F.col("vec_id").alias("about"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    percent = lambda share, extra: F.expr(f"(positive_score * {share} + {extra}) div 100").cast("double")
    windows = (pairs.where(score >= 0).join(chosen, "anchor_id")
               .select("anchor_id", "about", "label", "vector", percent(low, 99).alias("low"), percent(high, 0).alias("high")))
    return (search(tree, windows, negatives, False).join(pairs, ["anchor_id", "about"])
            .select("anchor_id", F.col("about").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                    F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh embedding counts to the next label."""
    embeddings = corpus_table(spark, base_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(labelled_vectors(embeddings.withColumn("label", label)), lambda vec_id: F.col(vec_id) % 50 == 0)
