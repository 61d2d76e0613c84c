"""URLs allowed or blocked by rules and, where none fits, by a character model.

Two variable-order Markov models read the URLs that rules accept and those that
they reject. A character's probability after a context mixes with that after the
next shorter one, the more so the fewer times the context was seen (Witten-Bell
smoothing). A URL's score is the mean log ratio of both models over its
characters. The threshold is where held-out accepted and rejected URLs are told
apart equally well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.storage import corpus_table, kept

#: Rules by host and path, and whether they allow.
RULES = {"net/": False, "example.net/en/": True, "example.com/de/": False, "org/fr/": True}
#: Characters of the longest context.
CONTEXT = 4
LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), *LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, bool]) -> Column:
    """The longest rule that fits: its host or a subdomain, and a path that starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _characters(url: Column) -> Column:
    """Every character of a URL after its context, with digits as 0."""
    text = F.concat(F.lit("\x02" * CONTEXT), F.regexp_replace(F.coalesce(url, F.lit("")), "[0-9]", "0"), F.lit("\x03"))
    return F.explode(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{CONTEXT + 1}}}))"), 1))


def character_model(grams: DataFrame) -> DataFrame:
    """The log ratio of both models' probabilities for each gram, a context and its next character.

    ``grams`` has distinct ``gram`` values and how often accepted and rejected
    URLs hold them. Every order joins the counts of one more context character.
    """
    sides = ["accepted", "rejected"]
    model = None
    for order in range(CONTEXT + 1):
        tail = F.substring("gram", CONTEXT + 1 - order, order + 1)
        counts = grams.groupBy(tail.alias("tail")).agg(*[F.sum(side).alias(side) for side in sides])
        context = F.substring("tail", 1, order)
        totals = counts.groupBy(context.alias("context")).agg(
            *[F.sum(side).alias(f"{side}_all") for side in sides],
            *[F.count_if(F.col(side) > 0).alias(f"{side}_kinds") for side in sides])
        counts = counts.withColumn("context", context).join(totals, "context")
        if model is None:
            shorter = {side: F.lit(1 / 256) for side in sides}
        else:
            counts = counts.withColumn("shorter", F.substring("tail", 2, order)).join(model, "shorter")
            shorter = {side: F.col(f"{side}_p") for side in sides}
        model = counts.select(F.col("tail").alias("shorter"), *[
            F.when(F.col(f"{side}_all") > 0, (F.col(side) + F.col(f"{side}_kinds") * shorter[side])
                   / (F.col(f"{side}_all") + F.col(f"{side}_kinds"))).otherwise(shorter[side]).alias(f"{side}_p")
            for side in sides])
    return model.select(F.col("shorter").alias("gram"), F.log(F.col("accepted_p") / F.col("rejected_p")).alias("ratio"))


def _threshold(scores: DataFrame) -> float:
    """Where equal shares of accepted and rejected URLs fall on the wrong side, from 99 quantiles each."""
    shares = F.array(*[F.lit(k / 100) for k in range(1, 100)])
    found = {row["accepted"]: row["cuts"] for row in scores.groupBy("accepted")
             .agg(F.percentile_approx("score", shares, 10_000).alias("cuts")).collect()}
    good, bad = found.get(True), found.get(False)
    if not good or not bad:
        return float("-inf") if good or not bad else float("inf")
    cuts = sorted(good + bad)
    wrong = [abs(sum(x < cut for x in good) - sum(x >= cut for x in bad)) for cut in cuts]
    best = wrong.index(min(wrong))
    return (cuts[max(best - 1, 0)] + cuts[best]) / 2


def judge_urls(pages: DataFrame, rules: dict[str, bool] = RULES) -> DataFrame:
    """A verdict for every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns
    ``page_id, host, path, rule, verdict, score``. The models learn from the
    distinct URLs that a rule decides, four fifths of them; the rest set the
    threshold. If rules accept no URL of the table, the models reject all, and the other way
    round; without any decided URL they allow all. A null URL counts as empty.
    """
    judged = pages.select("page_id", "url", F.xxhash64("url").alias("url_key"), url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowing = F.col("rule").isin([rule for rule, allows in rules.items() if allows])
    urls = judged.select("url_key", "url", "rule").distinct()
    characters = urls.select("url_key", allowing.alias("accepted"), (F.pmod("url_key", F.lit(5)) == 0).alias("held"),
                             _characters(F.col("url")).alias("gram"))
    grams = kept(characters.groupBy("gram").agg(
        F.count_if(F.col("accepted") & ~F.col("held")).alias("accepted"),
        F.count_if(~F.col("accepted") & ~F.col("held")).alias("rejected")), "grams")
    scores = kept(characters.join(character_model(grams), "gram").groupBy("url_key", "accepted", "held")
                  .agg(F.avg("ratio").alias("score")), "scores")
    threshold = _threshold(scores.where("held and accepted is not null"))
    return judged.join(scores.select("url_key", "score"), "url_key").select(
        "page_id", "host", "path", "rule",
        F.when(F.coalesce(allowing, F.col("score") >= threshold), "allow").otherwise("block").alias("verdict"), "score")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to crawl, judged by their URLs."""
    return judge_urls(corpus_table(spark, base_dir, "pages"))
