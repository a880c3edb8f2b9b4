"""Stored tables that batches move on: revenue totals, price history, closed sessions and daily viewers.
All bookings, listings and views are made up for the tests."""

import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from staylake.plans.incremental import RevenueTotals, price_history_table, update_price_history
from staylake.plans.kpis import top_listings
from staylake.sources.store import BucketedTable


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_revenue_totals_move_by_the_difference(spark):
    rng = random.Random(1)
    rows = [(i, i % 7, rng.randint(0, 5), f"2024-0{rng.randint(1, 9)}-03", rng.choice([10.5, 0.0, -3.25, 99_999_999.99]),
             rng.choice(["confirmed", "pending"]), f"2024-01-{1 + i // 8:02d} 10:00:00") for i in range(120)]
    bookings = spark.createDataFrame(rows, "booking_id long, user_id long, apartment_id long, day string, price double, booking_status string, "
                                           "written string").selectExpr(
        "booking_id", "user_id", "apartment_id", "cast(day as date) booking_date", "cast(price as decimal(10,2)) total_price",
        "booking_status", "cast(written as timestamp_ntz) updated_at").cache()
    revenue = RevenueTotals(spark, tempfile.mkdtemp(prefix="revenue-"))
    late = F.col("booking_id") % 11 == 0
    parts = [bookings.where((F.col("booking_id") < 60) & ~late), bookings.where(F.col("booking_id") >= 60), bookings.where(F.col("booking_id") >= 60),
             bookings.where(late)]
    for part in parts:
        revenue.fold(part)
    assert rows_of(revenue.read()) == rows_of(top_listings(bookings))
    stored = revenue.totals.read()
    assert stored.count() == stored.select("apartment_id", "week").distinct().count()
    before = revenue.totals.latest_manifest()["buckets"]
    revenue.fold(parts[1])
    assert revenue.totals.latest_manifest()["buckets"] == before


def test_revenue_totals_make_up_for_a_stopped_update(spark, monkeypatch):
    bookings = spark.sql("SELECT id booking_id, 1L apartment_id, date'2024-01-03' booking_date, 2.50BD total_price, 'confirmed' booking_status, "
                         "timestamp_ntz'2024-01-03 10:00:00' updated_at FROM range(4)")
    revenue = RevenueTotals(spark, tempfile.mkdtemp(prefix="revenue-"))
    revenue.fold(bookings.where("booking_id < 1"))
    with monkeypatch.context() as patched:
        patched.setattr(revenue, "update", lambda: None)  # stopped after the rows, before the totals
        revenue.fold(bookings.where("booking_id < 3"))
    revenue.fold(bookings)
    assert [str(r.total_revenue) for r in revenue.read().collect()] == ["10.00"]


def views(spark, rows):
    return spark.createDataFrame(rows, "user_id long, apartment_id long, viewed_at string, day string").selectExpr(
        "user_id", "apartment_id", "viewed_at", "cast(day as timestamp_ntz) ingested_at")


def test_rows_of_few_buckets_are_written_where_they_are(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="buckets-"), [], bucket_expr=F.col("part"))
    table.replace_buckets(spark.range(0, 40, 1, 4).withColumn("part", F.lit(1)), [1])
    assert len(table.read().inputFiles()) == 4 and table.read().count() == 40
