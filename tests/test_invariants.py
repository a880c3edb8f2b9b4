"""Orderings and invariants on the sample tables."""

from pyspark.sql import functions as F

from staylake import jobs


def _col(df, name):
    return [r[name] for r in df.collect()]


def _non_increasing(xs):
    return all(a >= b for a, b in zip(xs, xs[1:]))


def _non_decreasing_nulls_first(xs):
    keyed = [(x is not None, x if x is not None else 0) for x in xs]
    return keyed == sorted(keyed)


def test_kpi_orderings(spark, sf001):
    assert _non_decreasing_nulls_first(_col(jobs.occupancy_rate(spark, sf001), "month"))
    assert _non_increasing(_col(jobs.popular_cities(spark, sf001), "booking_count"))
    revenue = _col(jobs.top_listings(spark, sf001), "total_revenue")
    present = [x for x in revenue if x is not None]
    assert _non_increasing(present) and revenue[len(present):] == [None] * (len(revenue) - len(present))
    assert _non_decreasing_nulls_first(_col(jobs.bookings_per_user(spark, sf001), "user_id"))
    assert _non_decreasing_nulls_first(_col(jobs.avg_booking_duration(spark, sf001), "week"))
    assert _non_decreasing_nulls_first(_col(jobs.repeat_customers(spark, sf001), "week"))


def test_complete_and_incomplete_rows_split_the_input(spark, sf001):
    total = spark.read.parquet(f"{sf001}/bookings.parquet").count()
    complete = jobs.drop_incomplete_bookings(spark, sf001).count()
    incomplete = jobs.incomplete_booking_rows(spark, sf001).count()
    assert complete + incomplete == total and incomplete > 0


def test_bookings_per_user_sums_to_curated_rows(spark, sf001):
    total = jobs.bookings_per_user(spark, sf001).agg(F.sum("total_bookings")).first()[0]
    assert total == jobs.curated_bookings(spark, sf001).count()


def test_raw_keeps_rows_and_quarantine_partitions_bookings(spark, sf001):
    n = spark.read.parquet(f"{sf001}/bookings.parquet").count()
    assert jobs.raw_bookings(spark, sf001).count() == n
    q = jobs.booking_quarantine(spark, sf001)
    assert q.count() == n
    reasons = {r.reason for r in q.select("reason").distinct().collect()}
    assert None in reasons and "orphan_listing" in reasons and "bad_date" in reasons


def test_repeat_customers_never_exceed_bookers(spark, sf001):
    for r in jobs.repeat_customer_share(spark, sf001).collect():
        assert 0 <= r.repeaters <= r.bookers and 0.0 <= r.share <= 1.0


def test_key_concentration_shares(spark, sf001):
    rows = jobs.key_concentration_report(spark, sf001).collect()
    views = spark.read.parquet(f"{sf001}/user_viewing.parquet").groupBy("apartment_id").count()
    top = [r for r in rows if (r.table_name, r.key_column) == ("user_viewing", "apartment_id")]
    assert [r.key_rank for r in top] == list(range(1, 101)) and top[0].row_count == views.agg({"count": "max"}).first()[0]
    assert all(a.cumulative_share <= b.cumulative_share <= 1 for a, b in zip(top, top[1:]))
