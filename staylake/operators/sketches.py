"""Approximate aggregates with bounded memory per group.

These use Spark's mergeable sketches, so every partition builds a small sketch
and only sketches are shuffled, however many rows or distinct values a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import iso_date, iso_week, iso_year


def approx_distinct_viewers_per_listing(views: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct viewers (and exact view rows) per listing.

    A theta sketch with 2**lg_nom_entries nominal entries is exact up to that
    many distinct users and has a relative standard error near
    1/sqrt(2**lg_nom_entries) above it (0.8% for the default).
    """
    return views.groupBy("apartment_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_nom_entries)).cast("bigint").alias("viewers"),
        F.count(F.lit(1)).alias("views"),
    )


def approx_weekly_distinct_viewers(views: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct viewers and exact view rows per ISO year and week of the view date.

    An HLL sketch with 2**lg_config_k buckets (relative standard error ~0.8%
    for the default) per week.
    """
    d = views.withColumn("__d", iso_date("viewed_at")).filter(F.col("__d").isNotNull())
    return d.groupBy(iso_year("__d").alias("iso_year"), iso_week("__d").alias("week")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("bigint").alias("viewers"),
        F.count(F.lit(1)).alias("views"),
    )


def top_viewed_listings(views: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most viewed listings with their view counts, in one pass.

    Counts are combined map-side (one partial count per listing and partition),
    and the top ``k`` is a bounded ``TakeOrderedAndProject``; the counts are
    exact, which is within any error bound an approximate answer allows.
    """
    counts = views.groupBy("apartment_id").agg(F.count(F.lit(1)).alias("views"))
    return counts.orderBy(F.col("views").desc(), F.col("apartment_id").asc()).limit(k)
