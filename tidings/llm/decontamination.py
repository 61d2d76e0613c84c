"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders, the
rest into lower-case words. A capitalised word may be a name or just start a sentence,
so each text has several readings. Windows of all readings are hashed and joined with
those of the benchmark. A document leaks an item if it holds most of the item's windows
and every slot value of the item stands for one value of the document throughout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.storage import corpus_table, kept

WIDTH = 5
#: Words between the windows of a document that are looked up; the benchmark has them at every word.
STRIDE = 3
#: Least share of an item's windows that a document must hold.
SIMILARITY = 0.8
#: Capitalised words that ask. They are never names, or "Rome is old" would be a renamed "What is old".
ASKING = ("What|Which|Who|Whom|Whose|When|Where|Why|How|Was|Wer|Wen|Wem|Wie|Wo|Wann|Warum|Welche[rsmn]?|"
          "Que|Qui|Quoi|Quels?|Quelles?|Quand|Où|Comment|Combien|Pourquoi|Qué|Quién(?:es)?|Cuál(?:es)?|Cuánt[oa]s?|Cuándo|Dónde|Cómo")
#: A capitalised word, one inside a sentence, a number, and a unit after a number.
NAME = rf"(?<![\p{{L}}\p{{M}}])(?!(?:{ASKING})(?![\p{{L}}\p{{M}}]))\p{{Lu}}[\p{{L}}\p{{M}}]*\p{{Ll}}[\p{{L}}\p{{M}}]*"
INNER_NAME = rf"(?<=[\p{{L}},;] ){NAME}"
NUMBER = r"\p{Nd}+(?:[.,]\p{Nd}+)*"
UNIT = r"(?<=\p{Nd} ?)(?:%|€|\$|(?:mm|cm|km|kg|mg|ml|kWh|mph|km/h|m|g|l|s|h|min|°C|°F)\b)"
WORD = r"[\p{L}\p{M}]+"


def _marked(text: Column) -> Column:
    """The text with the placeholders 2 for units and 3 for numbers."""
    return F.regexp_replace(F.regexp_replace(text, UNIT, "\x02"), NUMBER, "\x03")


def _words(marked: Column, name: str | None) -> Column:
    named = F.regexp_replace(marked, name, "\x01") if name else marked
    return F.regexp_extract_all(F.lower(named), F.lit(rf"{WORD}|[\x01-\x03]"), 0)


def template(text: Column) -> Column:
    """A text's words, with the placeholders 1 for names, 2 for units and 3 for numbers."""
    return _words(_marked(text), NAME)


def values(text: Column) -> Column:
    """What stands at each place of the template, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"{UNIT}|{NUMBER}|{WORD}"), 0), F.lower)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def windows(readings: Column, stride: int = 1, width: int = WIDTH) -> Column:
    """``place, hashes`` of the windows of a text's readings; none if it is shorter than a window."""
    def hashed(words: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(words[0]) - width + 1, F.lit(1)), F.lit(stride))
        hashes = lambda k: F.array_distinct(F.transform(words, lambda reading: F.xxhash64(F.slice(reading, k, width))))
        return F.transform(F.when(F.size(words[0]) >= width, places), lambda k: F.struct(k.alias("place"), hashes(k).alias("hashes")))
    return _once(readings, hashed)


def readings(text: Column) -> Column:
    """Templates with every capitalised word as a name, with those inside sentences, and with none; equal ones once."""
    return _once(_marked(text), lambda marked: F.array_distinct(F.array(*(_words(marked, name) for name in (NAME, INNER_NAME, None)))))


def _consistent() -> Column:
    """Whether each slot value of the item has one counterpart at some place of the document.

    A slot's counterpart is found by its place. Where words were put in or left out, the nearest
    shift counts at which the slot and a word beside it fit.
    """
    def same(place: Column, shift: Column) -> Column:
        equal = lambda mine, other: F.get(mine, place + shift) == F.get(other, place)
        return F.coalesce(equal("words", "item_words") | equal("values", "item_values"), F.lit(False))

    def counterpart(place: Column, start: Column) -> Column:
        fitting = F.filter("shifts", lambda shift: (F.abs(shift - start) < F.size("item_words")) & same(place, shift)
                           & (same(place - 1, shift) | same(place + 1, shift)))
        nearest = F.array_min(F.transform(fitting, lambda shift: F.struct(F.abs(shift - start), shift.alias("shift"))))
        return F.struct(F.get("item_values", place).alias("mine"), F.get("values", place + nearest["shift"]).alias("other"))

    pairs = F.transform("shifts", lambda start: F.array_distinct(F.filter(
        F.transform("item_slots", lambda place: counterpart(place, start)), lambda pair: pair["other"].isNotNull())))
    return F.exists(pairs, lambda found: (F.size(found) == F.size(F.array_distinct(found["mine"])))
                    & (F.size(found) == F.size(F.array_distinct(found["other"]))))


def _short_leaks(texts: DataFrame, items: DataFrame, sizes: list[int]) -> DataFrame:
    """The texts that hold all words of items of these sizes, in order, with equal names and numbers."""
    if not sizes:
        return texts.select("doc_id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), "text_key",
                            F.lit(1.0).alias("similarity")).limit(0)
    wanted = items.where(F.size("item_words") < WIDTH).select("item_id", F.xxhash64("item_values").alias("window"))
    found = F.concat(*(F.coalesce(F.flatten(windows(F.array(values(F.col("text"))), width=size)["hashes"]), F.array().cast("array<bigint>")) for size in sizes))
    return (texts.select("doc_id", "text_key", F.explode(F.array_distinct(found)).alias("window")).join(wanted, "window")
            .select("doc_id", "item_id", "text_key", F.lit(1.0).alias("similarity")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, text_key, similarity`` for every document and item that it leaks.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. ``similarity`` is the share of the item's windows that the
    document holds. Null and empty texts leak nothing. Items shorter than a window are
    found with their own names and numbers only. Each copy is reported; repeated rows give one.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    every = kept(benchmark.select("item_id", template(F.col("text")).alias("item_words"), values(F.col("text")).alias("item_values"),
                                  windows(readings(F.col("text"))).alias("item_windows"))
                 .where(F.size("item_words") > 0).distinct(), "items")
    sizes = {row[0] for row in every.select(F.least(F.size("item_words"), F.lit(WIDTH + STRIDE - 1))).distinct().collect()}
    short = _short_leaks(texts, every, sorted(size for size in sizes if size < WIDTH))
    items = every.where(F.size("item_words") >= WIDTH)
    # An item of few windows can lie between the places of a longer stride.
    stride = min(STRIDE, max(1, min(sizes - set(range(WIDTH)), default=WIDTH) - WIDTH + 1))
    wanted = kept(items.select("item_id", F.explode("item_windows").alias("w"))
                  .select("item_id", F.explode("w.hashes").alias("window"), F.col("w.place").alias("item_place")), "windows")
    looked_up = (texts.select("text_key", F.explode(windows(readings(F.col("text")), stride)).alias("w"))
                 .select("text_key", F.explode("w.hashes").alias("window"), "w.place"))
    met = kept(looked_up.join(wanted, "window").groupBy("text_key", "item_id")
               .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts")), "met")
    # The list of matches grows with the documents, so it is sorted, never broadcast.
    candidates = kept(texts.join(met.join(items.select("item_id", "item_windows"), "item_id").hint("merge"), "text_key").select(
        "doc_id", "item_id", "text_key", "shifts", template(F.col("text")).alias("words"), values(F.col("text")).alias("values"),
        F.array_intersect(F.flatten(F.col("item_windows")["hashes"]), F.flatten(windows(readings(F.col("text")))["hashes"])).alias("held")), "candidates")
    return (candidates.join(items, "item_id")
            .withColumn("similarity", F.size(F.filter("item_windows", lambda w: F.arrays_overlap(w["hashes"], "held")))
                        / F.size("item_windows"))
            .where(F.col("similarity") >= SIMILARITY)
            .withColumn("item_slots", F.filter(F.sequence(F.lit(0), F.size("item_words") - 1),
                                               lambda place: F.get("item_words", place) < "\x04"))
            .where(_consistent()).select("doc_id", "item_id", "text_key", "similarity").unionByName(short)
            .groupBy("doc_id", "item_id", "text_key").agg(F.max("similarity").alias("similarity")))


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, with all their columns."""
    leaks = kept(benchmark_leaks(docs, benchmark).select(F.col("text_key").alias("leak")).distinct(), "leaks")
    return docs.join(leaks.hint("merge"), F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")


def leaked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the items."""
    return (benchmark_leaks(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))
            .select("doc_id", "item_id", "similarity"))
