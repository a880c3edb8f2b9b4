"""Forecasts of bookings per city.  The bookings of the small tests are made up for them."""

import datetime

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans.forecast import forecast_city_bookings, monthly_city_bookings, monthly_listing_bookings
from staylake.sources.tables import read_table

ATTRIBUTES = "id long, cityname string"


def booked(spark, rows):
    return spark.createDataFrame(rows, "booking_id long, apartment_id long, booking_date string, booking_status string, written string").selectExpr(
        "* except (written)", "cast(written as timestamp_ntz) updated_at")


def seasonal_rows(last_year):
    """Four bookings each June and one in every other month."""
    days = [f"{d:02d}/{m:02d}/{y}" for y in range(2020, last_year + 1) for m in range(1, 13) for d in range(1, 5 if m == 6 else 2)]
    return [(i, 1, day, "confirmed", "2024-01-01") for i, day in enumerate(days)]


def test_forecasts_beat_the_monthly_mean(spark, sf001):
    found = jobs.city_booking_forecast(spark, sf001).cache()
    assert found.where("not forecast >= 0 or isnan(forecast) or forecast = double('infinity')").count() == 0
    assert {r["count"] for r in found.groupBy("cityname").count().collect()} == {24}
    past = found.where("bookings is not null")
    start = past.agg(F.min("month")).first()[0]
    before = monthly_city_bookings(monthly_listing_bookings(read_table(spark, sf001, "bookings")), read_table(spark, sf001, "apartment_attributes")).where(F.col("month") < start.year * 12 + start.month - 1)
    first, last = before.agg(F.min("month"), F.max("month")).first()
    means = before.groupBy("cityname").agg((F.sum("bookings") / (last - first + 1)).alias("mean"))
    ours, plain = past.join(means, "cityname", "left").agg(
        F.sum(F.abs(F.col("bookings") - F.col("forecast"))), F.sum(F.abs(F.col("bookings") - F.coalesce("mean", F.lit(0.0))))).first()
    assert ours < 0.8 * plain


def test_later_bookings_do_not_change_past_forecasts(spark):
    attributes = spark.createDataFrame([(1, " Reno"), (1, "reno "), (1, "Omaha"), (2, None), (3, " ")], ATTRIBUTES)
    rows = seasonal_rows(2023)
    more = rows + [(1000 + i, 1, "05/11/2023", "canceled", "2024-01-01") for i in range(50)]
    more += [(2000, 2, "01/12/2023", None, "2024-01-01"), (2001, 1, None, None, "2024-01-01"), (2002, None, "01/12/2023", None, None)]  # in no city
    plain, changed = ({(r.cityname, r.month): (r.bookings, r.forecast) for r in forecast_city_bookings(booked(spark, x), attributes).collect()}
                      for x in (rows, more))
    assert {c for c, _ in plain} == {"reno", "omaha"} and len(plain) == 48
    june, november, to_come = datetime.date(2023, 6, 1), datetime.date(2023, 11, 1), datetime.date(2024, 11, 1)
    assert plain["reno", june][0] == 4 and plain["reno", june][1] == pytest.approx(3.3, abs=0.5)
    assert changed["reno", november][0] == 51 and changed["reno", november][1] == plain["reno", november][1]
    assert changed["reno", to_come][0] is None and changed["reno", to_come][1] > plain["reno", to_come][1] + 1


def test_versions_count_once_and_short_histories_work(spark):
    attributes = spark.createDataFrame([(1, "Reno")], ATTRIBUTES)
    rows = [(1, 1, "01/05/2023", "pending", "2023-05-01"), (1, 1, "01/06/2023", "canceled", "2023-05-02")] * 2
    found = {r.month: r for r in forecast_city_bookings(booked(spark, rows), attributes).collect()}
    assert len(found) == 24 and sum(r.bookings or 0 for r in found.values()) == 1
    assert found[datetime.date(2023, 6, 1)].bookings == 1 and found[datetime.date(2023, 6, 1)].forecast == 0
    assert forecast_city_bookings(booked(spark, rows).limit(0), attributes).count() == 0
