"""Cutting a table into key ranges of nearly equal row count.

Ranges of equal width would leave most rows in one slice where keys cluster or have gaps.
Here the cuts are quantiles of the key itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranks are found to a ten-thousandth of all rows, so 32 slices differ by less than 1 in 100.
ACCURACY = 10_000


def even_cuts(rows: DataFrame, key: str, slices: int) -> list[int]:
    """The greatest keys of all slices but the last, from one pass with bounded memory.

    A key more frequent than a slice is large has a slice to itself, and then there are fewer.
    """
    shares = [i / slices for i in range(1, slices)]
    cuts = rows.agg(F.percentile_approx(key, shares, max(ACCURACY, 300 * slices))).first()[0] if shares else None
    return sorted(set(cuts or []))


def slice_conditions(key: str, cuts: list[int]) -> list[str]:
    """SQL conditions that each select one slice; together they select every row once, null keys in the first."""
    if not cuts:
        return ["1 = 1"]
    middle = [f"{key} > {low} AND {key} <= {high}" for low, high in zip(cuts, cuts[1:], strict=False)]
    return [f"{key} <= {cuts[0]} OR {key} IS NULL", *middle, f"{key} > {cuts[-1]}"]


def with_slice(rows: DataFrame, key: str, cuts: list[int]) -> DataFrame:
    """``rows`` with the number of their slice, from 1."""
    after = F.size(F.filter(F.lit(cuts), lambda cut: F.col(key) > cut)) if cuts else F.lit(0)
    return rows.withColumn("slice", F.when(F.col(key).isNull(), 1).otherwise(after + 1).cast("int"))
