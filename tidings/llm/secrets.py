"""Secrets in texts: rules with regular expressions, narrowed down by a trigram index.

From each rule's expression follows what any match must contain: for every clause, all
trigrams of at least one choice. The index lists, for each trigram that some rule asks
for, the texts that have it. Only texts in the right combination of lists are searched with a
rule's expression. A rule whose expression demands no trigram searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.storage import corpus_table, kept

#: Strings that a stretch of an expression may stand for before it counts as open.
CHOICES = 16


@dataclass(frozen=True)
class Rule:
    """An expression, in the syntax that Python and Java share, whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Generic rules: values assigned to telling names, access key ids and hexadecimal keys.
GENERIC = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Published formats of keys that services hand out.
SERVICES = (
    Rule("private_key", r"-----BEGIN\x20[A-Z\x20]{0,40}PRIVATE\x20KEY-----"),
    Rule("code_host", r"gh[a-z]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[a-z]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,2000}\.eyJ[A-Za-z0-9_-]{8,2000}\.[A-Za-z0-9_-]+"),
)


def _strings(items) -> set[str] | None:
    """All strings that parsed items match, or None if these are many or open-ended."""
    found = {""}
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            options = {chr(value)}
        elif name == "SUBPATTERN":
            options = _strings(value[-1])
        elif name == "BRANCH":
            branches = [_strings(branch) for branch in value[1]]
            options = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT" and value[1] == 1:
            options = _strings(value[2])
            options = options and options | {""}
        elif name == "MAX_REPEAT" and value[0] == value[1] <= CHOICES:
            options = _strings(list(value[2]) * value[0])
        else:
            options = None
        if options is None or len(found) * len(options) > CHOICES:
            return None
        found = {a + b for a, b in product(found, options)}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What a lower-cased text must hold to match: for each clause, all trigrams of one of its choices."""
    clauses, run = [], {""}

    def close() -> None:
        if min(map(len, run)) >= 3:
            clauses.append(sorted(sorted({text[i:i + 3].lower() for i in range(len(text) - 2)}) for text in run))

    for item in re._parser.parse(pattern):
        options = _strings([item])
        if options is None or len(run) * len(options) > CHOICES:
            close()
            run = {""}
        if options is not None:
            run = {a + b for a, b in product(run, options)}
    close()
    return clauses


def row_key() -> Column:
    """Stands for a document in the index; documents that share one are both searched."""
    return F.xxhash64("doc_id", "text")


def trigram_index(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(trigram, key)`` for every trigram that a rule asks for and every text that has it."""
    asked = sorted({gram for rule in rules for clause in trigram_query(rule.pattern) for choice in clause for gram in choice})
    lowered = F.lower("text")
    held = [F.when(F.contains(lowered, F.lit(gram)), F.lit(gram)) for gram in asked]
    grams = F.array(*held) if held else F.array().cast("array<string>")
    return kept(docs.select(row_key().alias("key"), grams.alias("grams"))
                .select("key", F.explode_outer("grams").alias("trigram")).where(F.col("trigram").isNotNull()), "trigrams")


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(key, rules)``: the texts that can match a rule that asks for trigrams, with the kinds of these rules."""
    def fits(clauses: list[list[list[str]]]) -> Column:
        has = lambda gram: F.array_contains("held", gram)
        every = lambda tests: reduce(Column.__and__, tests)
        return every([reduce(Column.__or__, [every([has(gram) for gram in choice]) for choice in clause])
                      for clause in clauses])

    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    named = [F.when(fits(clauses), F.lit(kind)) for kind, clauses in queries.items() if clauses]
    kinds = F.array_compact(F.array(*named)) if named else F.array().cast("array<string>")
    return (index.groupBy("key").agg(F.collect_set("trigram").alias("held"))
            .select("key", kinds.alias("rules")).where(F.size("rules") > 0))


def _parts(rule: Rule, order: int) -> Column:
    """The lengths of each match, its wanted group and the text before it; the last part has no match."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    wanted = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else whole
    lengths = F.transform(
        F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"), whole.alias("whole"), wanted.alias("wanted")),
        lambda part: F.struct(F.lit(order).alias("kind"), F.char_length(part["gap"]).alias("gap"),
                              F.coalesce(F.char_length(part["whole"]), F.lit(0)).alias("length"),
                              (F.char_length(part["wanted"]) >= rule.least).alias("valid")))
    searched = F.array_contains("rules", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
    return F.when(searched & F.col("text").rlike(rule.pattern), lengths).otherwise(F.array().cast(
        "array<struct<kind: int, gap: int, length: int, valid: boolean>>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = GENERIC + SERVICES) -> DataFrame:
    """Each document's secrets, as ``doc_id`` and ``secrets``, an array of ``(start, kind, end)``.

    ``kind`` is the rule's place in ``rules``; positions count code points, ``end`` is exclusive. A rule's
    matches are found from the left without overlaps, and those with too short a group are then left
    out. Secrets are sorted by start, then kind. A null or empty text has none, and repeated rows
    give repeated results; further columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = candidates(trigram_index(docs, rules), rules)
    texts = (docs.withColumn("key", row_key()).repartition("key")
             .groupBy("key", "doc_id", "text").agg(F.count("*").alias("copies")))
    parts = (texts.join(found, "key", "left")
             .select("key", "doc_id", "copies",
                     F.posexplode_outer(F.concat(*[_parts(rule, i) for i, rule in enumerate(rules)])).alias("at", "part"))
             .select("key", "doc_id", "copies", "at", "part.*"))
    so_far = Window.partitionBy("key", "doc_id", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    spans = parts.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    return (spans.groupBy("key", "doc_id", "copies")
            .agg(F.sort_array(F.collect_list(F.when(F.col("valid"), F.struct("start", "kind", "end")))).alias("secrets"))
            .select("doc_id", "secrets", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")).drop("copy"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the generic kinds, a checksum of their spans, and all spans as text."""
    rules = GENERIC + SERVICES
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])

    def listed(secrets: Column) -> Column:
        return F.concat_ws(",", F.transform(secrets, lambda one: F.concat_ws(
            ":", F.get(kinds, one["kind"]), one["start"].cast("string"), one["end"].cast("string"))))

    def count(order: int) -> Column:
        return F.size(F.filter("secrets", lambda one: one["kind"] == order)).cast("long").alias(f"n_{rules[order].kind}")

    generic = F.filter("secrets", lambda one: one["kind"] < len(GENERIC))
    return (find_secrets(corpus_table(spark, base_dir, "documents"), rules)
            .select("doc_id", *[count(order) for order in range(len(GENERIC))],
                    F.sha2(listed(generic).cast("binary"), 256).alias("base_sha256"),
                    listed(F.col("secrets")).alias("spans")))
