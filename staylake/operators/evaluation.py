"""Measures of how well predicted chances fit what happened, per group and without collecting scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores of a group are summed up in so many ranges, and ordered only within a range.
RANGES = 1 << 16


def ranking_quality(scored: DataFrame, keys: Sequence[str], score: str, happened: str) -> DataFrame:
    """``(keys, auc)``: the chance that a row where it happened scores above one where it did not.

    Ties count half; null if a group has only one kind.  ``score`` lies between 0 and 1 and
    ``happened`` is 0 or 1.  Equal scores become one row with two counts.  For each of these
    the rows below it are those of all lower score ranges and of lower scores in its own,
    so neither a large group nor a common score ends up in one task.
    """
    keys = list(keys)
    part = F.floor(F.col(score) * RANGES).alias("_range")
    yes = F.sum(F.col(happened).cast("double"))
    counts = scored.groupBy(*keys, part, F.col(score).alias("_score")).agg(yes.alias("_yes"), (F.count("*") - yes).alias("_no"))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_no").alias("_range_no"))
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*keys, "_range", F.coalesce(F.sum("_range_no").over(lower), F.lit(0.0)).alias("_lower"))
    within = Window.partitionBy(*keys, "_range").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_below", F.coalesce(F.sum("_no").over(within), F.lit(0.0)))
    won = F.sum(F.col("_yes") * (F.col("_lower") + F.col("_below") + F.col("_no") / 2))
    return counts.join(ranges, [*keys, "_range"]).groupBy(*keys).agg(F.try_divide(won, F.sum("_yes") * F.sum("_no")).alias("auc"))


def calibration(scored: DataFrame, keys: Sequence[str], score: str, happened: str, ranges: int = 10) -> DataFrame:
    """``(keys, n, happened, mean_score, calibration_error)`` of each group.

    The error is the gap between mean score and share of rows where it happened, in each
    of ``ranges`` equal score ranges, averaged by their numbers of rows.
    """
    keys, n = list(keys), F.sum("_n")
    part = F.least(F.floor(F.col(score) * ranges), F.lit(ranges - 1)).alias("_range")
    sums = scored.groupBy(*keys, part).agg(F.count("*").alias("_n"), F.sum(score).alias("_scores"),
                                           F.sum(F.col(happened).cast("long")).alias("_happened"))
    return sums.groupBy(*keys).agg(n.alias("n"), F.sum("_happened").alias(happened), (F.sum("_scores") / n).alias("mean_score"),
                                   (F.sum(F.abs(F.col("_scores") - F.col("_happened"))) / n).alias("calibration_error"))
