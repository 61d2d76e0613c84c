"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.storage import kept


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours, then its smaller ones, to the smallest of them.

    Components stay as they are while paths shorten towards the smallest node.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    larger = (both.join(least, "a").where(F.col("b") > F.col("a"))
              .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").select("a", "b", "least")
    return (smaller.select("a", F.col("least").alias("b"))
            .unionByName(smaller.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    ``component`` is the smallest node that can be reached, so a component's
    smallest node names itself. Loops and repeated edges change nothing; edges
    with a null end are left out. Every pass is written to the shared folder.
    """
    edges = kept(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before = edges.select(state).first()
    while True:
        edges = kept(_to_smallest(edges), "edges")
        after = edges.select(state).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
