"""Exact quantiles of groups of any size, as one lazy plan.

Rows are first counted per group and value.  Each value then gets a bucket that never
decreases as the value grows; running sums over the buckets tell which ones hold the
wanted ranks, and only the values in those are put in order.  So no task sorts a whole
group, equal values cost one row however often they occur, and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(value: Column, resolution: int) -> Column:
    """Buckets of equal width in the logarithm of the value's distance from zero."""
    return F.signum(value) * F.rint(F.log1p(F.abs(value)) * resolution)


def _holding(rows: DataFrame, keys: list[str], order: str, before: Column, ranks: list[Column]) -> DataFrame:
    """The rows that hold a wanted rank, with the ranks ``low`` to ``high`` (exclusive) that each covers.

    ``before`` counts the values of the group that precede all rows of the same ``keys``.
    """
    running = F.sum("count").over(Window.partitionBy(*keys).orderBy(order))
    rows = rows.withColumn("high", before + running).withColumn("low", F.col("high") - F.col("count"))
    wanted = F.exists(F.array(*ranks), lambda r: (r >= F.col("low")) & (r < F.col("high")))
    return rows.where(wanted)


def exact_quantiles(values: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float],
                    resolution: int = 4096) -> DataFrame:
    """One row per group with the quantiles ``qs`` of ``value`` as the array ``q``.

    They are interpolated linearly between the values around position ``q * (count - 1)``,
    as ``percentile`` does.  Values must be neither null nor NaN, and group keys not null.
    ``resolution`` sets how fine the buckets are; the result is the same for all.
    """
    groups = list(groups)
    counts = (values.select(*groups, F.col(value).cast("double").alias("value")).groupBy(*groups, "value")
              .agg(F.count("*").alias("count")).withColumn("bucket", _bucket(F.col("value"), resolution)))
    positions = [F.lit(float(q)) * (F.col("total") - 1) for q in qs]
    ranks = [rank for p in positions for rank in (F.floor(p), F.ceil(p))]

    buckets = counts.groupBy(*groups, "bucket").agg(F.sum("count").alias("count"))
    buckets = buckets.withColumn("total", F.sum("count").over(Window.partitionBy(*groups)))
    buckets = _holding(buckets, groups, "bucket", F.lit(0), ranks).select(
        *groups, "bucket", "total", F.col("low").alias("before"))
    found = _holding(counts.join(buckets, [*groups, "bucket"]), [*groups, "bucket"], "value", F.col("before"), ranks)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("low")) & (rank < F.col("high")), F.col("value")))

    ends = found.groupBy(*groups, "total").agg(*(at(rank).alias(f"x{i}") for i, rank in enumerate(ranks)))
    quantiles = [F.when(F.floor(p) == p, F.col(f"x{2 * i}")).otherwise(
        (F.ceil(p) - p) * F.col(f"x{2 * i}") + (p - F.floor(p)) * F.col(f"x{2 * i + 1}")) for i, p in enumerate(positions)]
    return ends.select(*groups, F.array(*quantiles).alias("q"))
