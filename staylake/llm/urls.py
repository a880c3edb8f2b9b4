"""URL filtering by rules, and by a character language-model ratio where no rule fits.

The URLs that rules accept and reject each train a Markov model of characters, whose
probabilities lean on shorter contexts where longer ones are rare.  A URL's score is
the mean log ratio of the two models over its characters; the threshold is the one
that best separates known URLs kept from training.  Everything is a DataFrame expression.

The models keep every character and grow with the URLs, so they are tables that URLs
are joined to, and no process holds one whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The models see a character and the four before it.
ORDER = 5
# Before anything is counted, each character is as likely as one of so many.
ALPHABET = 256
# How many sightings a shorter context's estimate is worth.
PRIOR = 4.0
# Scores are compared with thresholds this far apart.
STEP = 0.02

Rule = tuple[str, str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule, host and path in one, and its verdict; null if none fits.

    A rule ``(verdict, host, path)`` fits its host and all subdomains, where the URL's
    path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for says, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        rule, verdict = F.when(fits, name + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _line(url: Column) -> Column:
    """A URL as the models see it: lower-cased, without scheme, with a marked start."""
    return F.concat(F.lit("^" * (ORDER - 1)), F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", "")))


def _grams(lines: DataFrame) -> DataFrame:
    """A row per character of each line: ``gram`` is the character and those before it."""
    places = F.expr(f"sequence(1, length(line) - {ORDER - 1})")
    return (lines.where(F.length("line") >= ORDER).withColumn("at", F.explode(places))
            .withColumn("gram", F.expr(f"substring(line, at, {ORDER})")).drop("at"))


def url_model(lines: DataFrame) -> DataFrame:
    """``(gram, ratio)``: log ratio of the two models for every gram in ``lines(line, yes, no)``.

    ``yes`` and ``no`` count how often a line was accepted and rejected in training;
    lines with neither only make sure that their grams are there.
    """
    sums = [F.sum(name).alias(name) for name in ("yes", "no")]
    grams = _grams(lines).groupBy("gram").agg(*sums).checkpoint()
    model = None
    for size in range(1, ORDER + 1):
        # Counts of the grams' last characters, of what precedes the last one, and the shorter context's estimate.
        counts = grams.groupBy(F.expr(f"right(gram, {size})").alias("gram")).agg(*sums)
        counts = counts.withColumns({"context": F.expr(f"left(gram, {size - 1})"), "shorter": F.expr(f"right(gram, {size - 1})")})
        contexts = counts.groupBy("context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        counts = counts.join(contexts, "context")
        if model is not None:
            counts = counts.join(model.withColumnRenamed("gram", "shorter"), "shorter")
        model = counts.select("gram", *(((F.col(name) + PRIOR * (F.lit(1 / ALPHABET) if model is None else F.col(f"p_{name}")))
                                         / (F.col(f"all_{name}") + PRIOR)).alias(f"p_{name}") for name in ("yes", "no"))).checkpoint()
    return model.select("gram", (F.log("p_yes") - F.log("p_no")).alias("ratio"))


def _best_threshold(scored: DataFrame) -> float:
    """The score that separates accepted from rejected lines with the highest mean recall.

    It lies midway between the scores of known lines on either side.
    """
    bins = scored.where("known_yes + known_no > 0").groupBy(F.floor(F.col("score") / STEP).alias("bin")).agg(
        F.sum("known_yes").alias("yes"), F.sum("known_no").alias("no"))
    below, everything = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    gain = (F.coalesce(F.sum("no").over(below), F.lit(0)) / F.sum("no").over(everything)
            - F.coalesce(F.sum("yes").over(below), F.lit(0)) / F.sum("yes").over(everything))
    middle = (F.col("bin") + F.coalesce(F.lag("bin").over(Window.orderBy("bin")) + 1, F.col("bin"))) / 2
    best = bins.withColumns({"gain": gain, "middle": middle}).orderBy(F.desc_nulls_last("gain"), F.abs("bin")).first()
    return best["middle"] * STEP if best and best["gain"] is not None else 0.0


def judge_urls(pages: DataFrame, rules: list[Rule], url_column: str = "url", allow: str = "allow",
               block: str = "block") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict`` for each URL.

    A fitting rule decides; else the models do.  Equal URLs are scored once.  Null and
    empty URLs have empty parts, score 0 and, like URLs without a rule where the rules
    accept or reject nothing, pass if 0 reaches the threshold.  Columns of ``pages``
    with the names of new ones are replaced; an empty table gives no rows.
    """
    new = ("host", "path", "rule", "score", "verdict")
    host, path = url_parts(F.col(url_column))
    packed = pages.select(F.struct(*(c for c in pages.columns if c not in new)).alias("page"), host.alias("host"),
                          path.alias("path"), _line(F.col(url_column)).alias("line"))
    rule, ruling = match_rules(F.col("host"), F.col("path"), rules)
    packed = packed.withColumns({"rule": rule, "ruling": ruling})
    lines = packed.groupBy("line").agg(*(F.count_if(F.col("ruling") == says).alias(f"known_{name}")
                                         for name, says in (("yes", allow), ("no", block))))
    lines = lines.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    kept = F.pmod(F.xxhash64("line"), F.lit(4)) == 0
    model = url_model(lines.select("line", *(F.when(kept, 0).otherwise(F.col(f"known_{n}")).alias(n) for n in ("yes", "no"))))
    scores = _grams(lines).select("number", "gram").join(model, "gram").groupBy("number").agg(F.avg("ratio").alias("score"))
    scored = lines.join(scores, "number").drop("number").checkpoint()
    threshold = _best_threshold(scored.where(kept))
    judged = packed.join(scored.select("line", "score"), "line", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    verdict = F.coalesce("ruling", F.when(F.col("score") >= threshold, allow).otherwise(block))
    return judged.select("page.*", "host", "path", "rule", "score", verdict.alias("verdict"))
