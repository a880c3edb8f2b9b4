"""Forecasts of monthly bookings per city.

Bookings of all cities share the course of the year, and each city has a level of its
own.  Both come from sums over (city, month), so the bookings are read once and what
reaches the driver are twelve sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import parse_date_dayfirst
from staylake.operators.versions import latest_version
from staylake.session import checkpoint_root

YEAR = 12
# After this many months a booking counts half as much for the level of its city.
HALF_LIFE = 24


def monthly_listing_bookings(bookings: DataFrame) -> DataFrame:
    """``(apartment_id, month, bookings)`` with months counted from year 0, for months with a booking.

    The latest version of each booking counts once, whatever its status; bookings without
    a date are left out.
    """
    date = parse_date_dayfirst("booking_date")
    return (latest_version(bookings, "booking_id", ["updated_at", "booking_status"])
            .select("apartment_id", (F.year(date) * YEAR + F.month(date) - 1).alias("month"))
            .where("month is not null").groupBy("apartment_id", "month").agg(F.count("*").alias("bookings")))


def monthly_city_bookings(per_listing: DataFrame, attributes: DataFrame) -> DataFrame:
    """``(cityname, month, bookings)``: bookings count once in every city of their listing.

    City names are compared trimmed and in lower case; listings without one are left out.
    """
    cities = (attributes.select(F.col("id").alias("apartment_id"), F.lower(F.trim("cityname")).alias("cityname"))
              .where("cityname <> ''").distinct())
    return per_listing.join(cities, "apartment_id").groupBy("cityname", "month").agg(F.sum("bookings").alias("bookings"))


def city_levels(monthly: DataFrame, first: int, last: int) -> tuple[DataFrame, list[float]]:
    """``(cityname, level)`` and the bookings of each calendar month relative to an average one.

    Learned from the months ``first`` to ``last`` only.  A level is a city's bookings in
    an average month, recent months counting more.
    """
    known = monthly.where(F.col("month").between(first, last))
    sums = {r["calendar"]: r["n"] for r in known.groupBy((F.col("month") % YEAR).alias("calendar")).agg(F.sum("bookings").alias("n")).collect()}
    months = range(first, last + 1)
    average = sum(sums.values()) / max(1, len(months))
    times = [sum(m % YEAR == k for m in months) for k in range(YEAR)]
    # One average month more for each keeps a short history from ruling a month out.
    season = [(sums.get(k, 0) + average) / (times[k] + 1) / average if average else 1.0 for k in range(YEAR)]
    expected = sum(0.5 ** ((last - m) / HALF_LIFE) * season[m % YEAR] for m in months)
    weight = F.pow(F.lit(0.5), (last - F.col("month")) / HALF_LIFE)
    return known.groupBy("cityname").agg((F.sum(F.col("bookings") * weight) / (expected or 1.0)).alias("level")), season


def forecast_city_bookings(bookings: DataFrame, attributes: DataFrame, months: int = YEAR) -> DataFrame:
    """``(cityname, month, bookings, forecast)`` for the last ``months`` months and as many to come.

    Forecasts of past months are learned only from the time before all of them, so they
    show how well the forecasts of the coming ones may do.  ``bookings`` is the actual
    number, null for months to come.  A city without any booking before the past months
    has a forecast of 0 there.  Without any dated booking there are no rows.
    """
    checkpoint_root(bookings.sparkSession)
    per_listing = monthly_listing_bookings(bookings).checkpoint()
    monthly = monthly_city_bookings(per_listing, attributes).checkpoint()
    first, last = per_listing.agg(F.min("month"), F.max("month")).first()
    if last is None:
        first = last = 0
    cities = monthly.select("cityname").distinct()
    parts = []
    for start in (last - months + 1, last + 1):
        levels, season = city_levels(monthly, first, start - 1)
        seasonal = F.get(F.array(*map(F.lit, season)), F.col("month") % YEAR)
        parts.append(cities.withColumn("month", F.explode(F.sequence(F.lit(start), F.lit(start + months - 1))))
                     .join(levels, "cityname", "left")
                     .select("cityname", "month", (F.coalesce("level", F.lit(0.0)) * seasonal).alias("forecast")))
    actual = F.when(F.col("month") <= last, F.coalesce("bookings", F.lit(0)))
    return parts[0].union(parts[1]).join(monthly, ["cityname", "month"], "left").select(
        "cityname", _first_day("month").alias("month"), actual.alias("bookings"), "forecast")


def _first_day(month: str) -> Column:
    return F.make_date((F.floor(F.col(month) / YEAR)).cast("int"), (F.col(month) % YEAR + 1).cast("int"), F.lit(1))
