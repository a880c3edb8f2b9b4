"""The approximate reports against exact answers computed with plain aggregates."""

import bisect

from pyspark.sql import functions as F

from staylake import jobs
from staylake.functions.dates import iso_date, iso_week, iso_year
from staylake.plans.metrics import current_active_prices


def test_distinct_viewers_per_listing(spark, sf001):
    v = spark.read.parquet(f"{sf001}/user_viewing.parquet")
    exact = {r.apartment_id: (r.n, r.views) for r in v.groupBy("apartment_id").agg(
        F.count_distinct("user_id").alias("n"), F.count(F.lit(1)).alias("views")).collect()}
    got = {r.apartment_id: (r.viewers, r.views) for r in jobs.approx_distinct_viewers_per_listing(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (n, views) in exact.items():
        est, got_views = got[k]
        assert got_views == views
        assert est == n if n < 10 else abs(est - n) <= 0.05 * n


def test_weekly_distinct_viewers(spark, sf001):
    v = spark.read.parquet(f"{sf001}/user_viewing.parquet").withColumn("d", iso_date("viewed_at"))
    exact = {(r.y, r.w): (r.n, r.views) for r in v.filter("d IS NOT NULL").groupBy(
        iso_year("d").alias("y"), iso_week("d").alias("w")).agg(
        F.count_distinct("user_id").alias("n"), F.count(F.lit(1)).alias("views")).collect()}
    got = {(r.iso_year, r.week): (r.viewers, r.views) for r in jobs.approx_weekly_distinct_viewers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (n, views) in exact.items():
        assert got[k][1] == views and abs(got[k][0] - n) <= 0.05 * n


def test_price_quartiles_rank_error(spark, sf001):
    a = spark.read.parquet(f"{sf001}/apartments.parquet")
    at = spark.read.parquet(f"{sf001}/apartment_attributes.parquet")
    prices = {}
    for r in current_active_prices(a, at).collect():
        prices.setdefault(r.cityname, []).append(r.price)
    for r in jobs.approx_listing_price_quantiles(spark, sf001).collect():
        p = sorted(prices[r.cityname])
        n = len(p)
        assert r.listings == n
        for q, val in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert val in p
            lo, hi = bisect.bisect_left(p, val), bisect.bisect_right(p, val)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_viewed_listings(spark, sf001):
    v = spark.read.parquet(f"{sf001}/user_viewing.parquet")
    n = v.count()
    counts = {r.apartment_id: r.c for r in v.groupBy("apartment_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.apartment_id: r.views for r in jobs.approx_top_viewed_listings(spark, sf001).collect()}
    assert len(got) <= 100
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n
        assert counts[k] >= hundredth - 0.002 * n
    assert all(k in got for k, c in counts.items() if c > 0.01 * n)
