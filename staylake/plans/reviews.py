"""Reports for periodic business reviews: loyalty, occupancy, attribution and revenue.

Heavy keys shrink before rows meet: views to one a user and day, and stays and listing
periods to disjoint stretches counted by month, not by night.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import iso_date, parse_date_dayfirst, view_time
from staylake.operators.cleaning import CURATED_BOOKINGS_SQL, filter_confirmed
from staylake.operators.intervals import by_month, covering
from staylake.operators.normalize import dayfirst_iso_sql
from staylake.plans.metrics import VIEW_TIME_SQL, booked_stretches
from staylake.schemas import CONFIRMED


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Users of each first-booking month who book again, by months since then."""
    months = (bookings.where("booking_date is not null")
              .select("user_id", F.trunc("booking_date", "month").alias("month")).distinct())
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_users"))
    # All users of a cohort are active in its first month, the largest count it has.
    users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", users.alias("cohort_users"), "active_users",
                         (F.col("active_users") / users).alias("retention"))


def revenue_reconciliation(bookings: DataFrame) -> DataFrame:
    """Every confirmed booking row by what cleaning and the revenue KPI make of it, per month of update."""
    latest = (bookings.where("booking_id is not null").groupBy(F.col("booking_id").alias("latest_id"))
              .agg(F.max("updated_at").alias("latest_update")))
    rows = (bookings.where(F.lower(F.trim("booking_status")) == CONFIRMED)
            .groupBy(*bookings.columns).agg(F.count("*").alias("copies")))
    rows = rows.join(latest, rows.booking_id == latest.latest_id, "left")
    incomplete = F.greatest(*(F.col(c).isNull() for c in bookings.columns))
    outcome = (F.when(incomplete, "incomplete").when(F.col("booking_status") != CONFIRMED, "misspelled")
               .when(F.col("latest_update") > F.col("updated_at"), "superseded")
               .when(iso_date("booking_date").isNull(), "undated").otherwise("current"))
    counted = F.array(F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("n")),
                      F.struct(F.lit("repeated").alias("outcome"), (F.col("copies") - 1).alias("n")))
    return (rows.select("updated_at", "total_price", F.inline(counted)).where("n > 0")
            .groupBy(F.year("updated_at").alias("year"), F.month("updated_at").alias("month"), "outcome")
            .agg(F.sum("n").alias("row_count"),
                 F.sum(F.coalesce("total_price", F.lit(0)) * F.col("n")).cast("decimal(20,2)").alias("revenue"))
            .select("year", "month", "outcome", F.col("outcome").isin("superseded", "undated", "current").alias("in_kpi"),
                    "row_count", "revenue"))


def city_monthly_occupancy(bookings: DataFrame, attributes: DataFrame, periods: DataFrame) -> DataFrame:
    """Booked nights over nights on offer, per listing city and calendar month.

    A period on offer without a readable end lasts through the last booked night of all.
    """
    booked = booked_stretches(bookings).select("apartment_id", "start", "end", F.lit(1).alias("booked"), F.lit(0).alias("offered"))
    last = booked.agg(F.max("end")).scalar()
    offered = periods.select("apartment_id", parse_date_dayfirst("listed_from").alias("start"),
                             F.coalesce(parse_date_dayfirst("delisted_on"), last).alias("end"), F.lit(0), F.lit(1))
    stretches = covering(booked.union(offered), ["apartment_id"], ["booked", "offered"]).where("offered > 0")
    cities = attributes.where("cityname is not null").select(F.col("id").alias("apartment_id"), "cityname").distinct()
    # Months are summed per city at once: one row for each listing and month would be many times the stretches.
    return (by_month(stretches.join(cities, "apartment_id"))
            .groupBy("cityname", F.year("month").alias("year"), F.month("month").alias("month"))
            .agg(F.sum("days").alias("listed_nights"), F.sum(F.when(F.col("booked") > 0, F.col("days")).otherwise(0)).alias("booked_nights"))
            .withColumn("occupancy", F.col("booked_nights") / F.col("listed_nights")))


def call_to_action_attribution(bookings: DataFrame, views: DataFrame) -> DataFrame:
    """Confirmed bookings and revenue per month, by the call to action of the user's last view before booking."""
    seen = views.select("user_id", view_time("viewed_at").alias("at"), F.coalesce("call_to_action", F.lit("")).alias("action"))
    seen = (seen.where("user_id is not null and at is not null").groupBy("user_id", F.to_date("at").alias("day"))
            .agg(F.max(F.struct("at", "action")).alias("view")))
    booked = (filter_confirmed(bookings).where("booking_date is not null").groupBy("user_id", F.col("booking_date").alias("day"))
              .agg(F.count("*").alias("bookings"), F.sum("total_price").alias("revenue")))
    days = seen.unionByName(booked, allowMissingColumns=True).groupBy("user_id", "day").agg(
        F.max("view").alias("view"), F.sum("bookings").alias("bookings"), F.sum("revenue").alias("revenue"))
    credited = F.last("view", ignorenulls=True).over(Window.partitionBy("user_id").orderBy("day"))
    return (days.withColumn("view", credited).where("bookings > 0")
            .groupBy(F.year("day").alias("year"), F.month("day").alias("month"), F.col("view.action").alias("call_to_action"))
            .agg(F.sum("bookings").alias("bookings"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


# Equivalent SQL statements.
BOOKING_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', booking_date) AS DATE) AS month
           FROM ({CURATED_BOOKINGS_SQL}) WHERE booking_date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_users
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY ALL_COLUMNS) AS copy,
                         max(updated_at) OVER (PARTITION BY booking_id) AS latest FROM bookings),
named AS (SELECT n.*, CASE WHEN copy > 1 THEN 'repeated'
    WHEN n.booking_id IS NULL OR user_id IS NULL OR apartment_id IS NULL OR booking_date IS NULL OR checkin_date IS NULL
      OR checkout_date IS NULL OR total_price IS NULL OR updated_at IS NULL THEN 'incomplete'
    WHEN booking_status <> 'confirmed' THEN 'misspelled' WHEN latest > updated_at THEN 'superseded'
    WHEN NOT regexp_matches(trim(booking_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( |T|$)')
      OR try_cast(left(trim(booking_date), 10) AS DATE) IS NULL THEN 'undated' ELSE 'current' END AS outcome
  FROM numbered n WHERE lower(trim(booking_status)) = 'confirmed')
SELECT CAST(year(updated_at) AS INTEGER) AS year, CAST(month(updated_at) AS INTEGER) AS month, outcome,
       outcome IN ('superseded', 'undated', 'current') AS in_kpi, count(*) AS row_count,
       CAST(sum(coalesce(total_price, 0)) AS DECIMAL(20,2)) AS revenue
FROM named GROUP BY ALL
""".replace("ALL_COLUMNS", "booking_id, user_id, apartment_id, booking_date, checkin_date, checkout_date, "
                           "total_price, booking_status, updated_at")

CALL_TO_ACTION_ATTRIBUTION_SQL = f"""
WITH b AS (SELECT row_number() OVER () AS row, * FROM ({CURATED_BOOKINGS_SQL})
           WHERE booking_status = 'confirmed' AND booking_date IS NOT NULL),
v AS (SELECT user_id, {VIEW_TIME_SQL} AS seen, coalesce(call_to_action, '') AS action FROM user_viewing),
c AS (SELECT b.row, b.booking_date, b.total_price, v.action,
             row_number() OVER (PARTITION BY b.row ORDER BY v.seen DESC NULLS LAST, v.action DESC) AS place
      FROM b LEFT JOIN v ON v.user_id = b.user_id AND v.seen < b.booking_date + INTERVAL 1 DAY)
SELECT CAST(year(booking_date) AS INTEGER) AS year, CAST(month(booking_date) AS INTEGER) AS month,
       action AS call_to_action, count(*) AS bookings, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM c WHERE place = 1 GROUP BY ALL
"""

CITY_MONTHLY_OCCUPANCY_SQL = f"""
WITH booked AS (SELECT DISTINCT apartment_id, CAST(unnest(generate_series(
      checkin_date, checkout_date - 1, INTERVAL 1 DAY)) AS DATE) AS night
    FROM ({CURATED_BOOKINGS_SQL}) WHERE booking_status = 'confirmed' AND checkout_date > checkin_date),
p AS (SELECT apartment_id, CAST({dayfirst_iso_sql('listed_from')} AS DATE) AS first_day,
             coalesce(CAST({dayfirst_iso_sql('delisted_on')} AS DATE), (SELECT max(night) + 1 FROM booked)) AS gone
      FROM listing_periods),
listed AS (SELECT DISTINCT apartment_id, CAST(unnest(generate_series(
      first_day, gone - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM p WHERE first_day < gone),
a AS (SELECT DISTINCT id, cityname FROM apartment_attributes WHERE cityname IS NOT NULL)
SELECT a.cityname, CAST(year(l.night) AS INTEGER) AS year, CAST(month(l.night) AS INTEGER) AS month,
       count(*) AS listed_nights, count(b.night) AS booked_nights, count(b.night) / count(*) AS occupancy
FROM listed l JOIN a ON a.id = l.apartment_id
LEFT JOIN booked b ON b.apartment_id = l.apartment_id AND b.night = l.night GROUP BY 1, 2, 3
"""
