"""A training order that mixes sources by weights that change over time.

A source's schedule gives its weight in equal phases of training; the integral is
its share of all words. Its documents, in a fixed random order and repeated as
often as needed, fill its share. The word at which a document begins says how much
of the source's demand comes before it. The inverse of the cumulative demand turns
that into a position between 0 and 1, and documents are sorted by position.

Running sums over a source go through groups of about the square root of all
documents, so no task sees a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.storage import corpus_table, kept

WORD = r"[^\x20\x09-\x0D]+"
#: Times that a document may be repeated in full.
MAX_REPEATS = 2
#: Words of the mix for each word of the sources.
TOTAL_SHARE = 1.5
#: Weights in three phases, dealt to the sources in turn. Their means are 3, 1 and 2.
SCHEDULES = [[4.5, 3.0, 1.5], [0.5, 1.0, 1.5], [2.0, 2.0, 2.0]]


def source_targets(sizes: DataFrame, schedules: list[list[float]] = SCHEDULES, total_share: float = TOTAL_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words to take from each source.

    ``sizes`` has one row for each source with its ``source_size``. Sources are
    numbered by name, null last, and take the schedules in turn. A target stops
    at ``max_repeats`` times the source; the rest goes to the others by weight.
    Windows here hold one row for each source, not its documents.
    """
    shape = F.array(*[F.array(*[F.lit(float(weight)) for weight in schedule]) for schedule in schedules])
    cap, weight = F.col("source_size") * max_repeats, F.col("weight")
    by_room = Window.orderBy(cap / weight, "source_no")
    before = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum(weight).over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("schedule", F.get(shape, F.col("source_no") % len(schedules)))
            .withColumn("weight", F.aggregate("schedule", F.lit(0.0), lambda a, b: a + b) / F.size("schedule"))
            .withColumn("total", F.sum("source_size").over(everything) * total_share)
            .withColumn("level", (F.col("total") - before) / left)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(cap.cast("double"), F.col("level") * weight))
            .select("source", "source_no", "source_size", "schedule", "target"))


def _position(done: Column, schedule: Column) -> Column:
    """When the cumulative demand of a schedule reaches the share ``done`` of its integral."""
    whole = F.aggregate(schedule, F.lit(0.0), lambda a, b: a + b)
    state = F.struct(F.lit(0.0).alias("left"), F.lit(0.0).alias("position"))

    def step(state: Column, weight: Column) -> Column:
        used = F.least(state["left"], weight)
        return F.struct((state["left"] - used).alias("left"),
                        (state["position"] + F.when(weight > 0, used / weight)
                         .otherwise(F.when(state["left"] > 0, 1.0).otherwise(0.0))).alias("position"))

    start = F.struct((done * whole).alias("left"), state["position"].alias("position"))
    return F.aggregate(schedule, start, step, lambda state: state["position"]) / F.size(schedule)


def mix_sources(docs: DataFrame, schedules: list[list[float]] = SCHEDULES, total_share: float = TOTAL_SHARE,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """What the mix takes from each document, and when.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns ``doc_id, source, size, source_size, target, passes`` with a row for
    each input row; ``passes`` lists ``position`` and ``words`` of each use, none
    if the document isn't taken. The order within a source depends on ``doc_id``
    alone, so reruns agree. A null source is a source of its own; a null text has
    no words and is never taken. The last use of a source may end inside a document.
    """
    sized = kept(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                             .cast("long").alias("size")), "sizes")
    groups = math.isqrt(sized.count()) + 1
    targets = kept(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                  schedules, total_share, max_repeats), "targets")
    mark = F.xxhash64(F.lit("order"), "doc_id", "size")
    numbered = (sized.join(targets.select(F.col("source").alias("name"), "source_no"),
                           F.col("source").eqNullSafe(F.col("name")))
                .select("doc_id", "size", "source_no", mark.alias("mark"), F.pmod(mark, F.lit(groups)).alias("group")))
    earlier = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("source_no", "group").agg(F.sum("size").alias("words"))
               .select("source_no", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    within = (Window.partitionBy("source_no", "group").orderBy("mark", "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (numbered.withColumn("start", F.sum("size").over(within) - F.col("size"))
              .join(offsets, ["source_no", "group"]).join(targets, "source_no")
              .withColumn("start", F.col("start") + F.col("offset")))

    def use(turn: Column) -> Column:
        begin = F.col("start") + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - begin))
        return F.struct(_position(F.try_divide(begin, F.col("target")), F.col("schedule")).alias("position"), words.alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), use), lambda x: x["words"] > 0)
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         F.when(F.col("target") > 0, uses).otherwise(F.slice(uses, 1, 0)).alias("passes"))


def training_order(docs: DataFrame) -> DataFrame:
    """One row for each use of a document, sorted by its position in training.

    Returns ``doc_id, source, repeat, position, words``: how often the document
    came before, when it comes, and how many of its words are read.
    """
    return (mix_sources(docs).select("doc_id", "source", F.posexplode("passes").alias("repeat", "use"))
            .select("doc_id", "source", "repeat", "use.position", "use.words").orderBy("position", "doc_id", "repeat"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document, in order of first use."""
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, use: total + use["words"])
    return (mix_sources(corpus_table(spark, base_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                    F.try_element_at("passes", F.lit(1))["position"].alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
