"""Booking, listing and viewing metrics beyond the seven presentation KPIs.

Conventions shared with ``plans.kpis``: ``week`` is the ISO week number and
``iso_year`` the ISO week-based year; heavy keys (the hot listing, the crawler
account, power bookers) are pre-aggregated before any join, and per-user
ordered logic goes through the bucketed scans of ``operators.ordered``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import iso_date, iso_week, iso_year, view_time
from staylake.functions.flags import is_true, is_wishlisted
from staylake.operators.cleaning import (
    CURATED_ATTRIBUTE_KEYS_SQL,
    CURATED_BOOKINGS_SQL,
    iso_date_sql,
    filter_confirmed,
)
from staylake.operators.intervals import by_month, covering
from staylake.operators.ordered import (
    hour_bucket,
    month_bucket,
    with_neighbor,
    with_session_start,
)
from staylake.operators.quantiles import exact_quantiles
from staylake.operators.versions import latest_version
from staylake.plans.kpis import qualifying_repeat_days
from staylake.schemas import CONFIRMED, REPEAT_WINDOW_DAYS

SESSION_GAP_MINUTES = 30


# --- bookings ---------------------------------------------------------------

def next_booking_gap(bookings: DataFrame) -> DataFrame:
    """Per curated booking row: the same user's next booking date and the gap in days.

    Rows of a user are ordered by booking_date (NULL first), then booking_id.
    """
    nxt = with_neighbor(bookings.select("booking_id", "user_id", "booking_date"),
                        ["user_id"], ["booking_date", "booking_id"], "booking_date",
                        month_bucket("booking_date"), "next_booking_date", "next")
    return nxt.select("booking_id", "user_id", "booking_date", "next_booking_date",
                      F.datediff("next_booking_date", "booking_date").cast("int").alias("days_between"))


def total_bookings_per_user(bookings: DataFrame) -> DataFrame:
    """All-time bookings per user with distinct booking ids and first/last booking dates."""
    return bookings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_distinct("booking_id").alias("distinct_bookings"),
        F.min("booking_date").alias("first_booking"),
        F.max("booking_date").alias("last_booking"),
    )


def weekly_bookings_by_year(bookings: DataFrame, status: str = CONFIRMED) -> DataFrame:
    """Bookings, confirmed bookings and confirmed revenue per ISO year and week."""
    confirmed = F.col("booking_status") == F.lit(status)
    return (bookings.filter(F.col("booking_date").isNotNull())
            .groupBy(iso_year("booking_date").alias("iso_year"), iso_week("booking_date").alias("week"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_if(confirmed).alias("confirmed"),
                 F.coalesce(F.sum(F.when(confirmed, F.col("total_price"))),
                            F.lit(0)).cast("decimal(20,2)").alias("confirmed_revenue")))


def repeat_customer_share(bookings: DataFrame, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per ISO week: distinct booking users, those who book again within 30 days, and the share."""
    weeks = (bookings.filter(F.col("booking_date").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", iso_week("booking_date").alias("week")))
    bookers = weeks.groupBy("week").agg(F.count_distinct("user_id").alias("bookers"))
    repeaters = (qualifying_repeat_days(bookings, window_days)
                 .groupBy(iso_week("booking_date").alias("week"))
                 .agg(F.count_distinct("user_id").alias("repeaters")))
    return (bookers.join(repeaters, "week", "left")
            .select("week", "bookers", F.coalesce("repeaters", F.lit(0)).alias("repeaters"))
            .withColumn("share", (F.col("repeaters") / F.col("bookers")).cast("double")))


def user_rebooking_streaks(bookings: DataFrame, window_days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per user: dated rows, the longest chain of bookings each within 30 days of
    the previous one, and the number of chains of two or more rows."""
    dated = bookings.filter(F.col("booking_date").isNotNull()).select("user_id", "booking_date")
    chained = with_session_start(
        dated, ["user_id"], "booking_date", month_bucket("booking_date"),
        lambda prev, cur: F.datediff(cur, prev) <= window_days, out="chain_start")
    chains = chained.groupBy("user_id", "chain_start").agg(F.count(F.lit(1)).alias("n"))
    return chains.groupBy("user_id").agg(
        F.sum("n").alias("bookings"),
        F.max("n").cast("int").alias("longest_chain"),
        F.count_if(F.col("n") >= 2).cast("int").alias("chains"),
    )


def booked_stretches(bookings: DataFrame, status: str = CONFIRMED) -> DataFrame:
    """``(apartment_id, start, end, stays)``: how many confirmed bookings cover each stretch of nights.

    A stay covers each night from check-in up to, not including, check-out;
    reversed, same-day or undated stays cover none.  Versions of a booking with
    different dates count as one where they overlap.
    """
    stays = filter_confirmed(bookings, status=status).select(
        "apartment_id", "booking_id", F.col("checkin_date").alias("start"), F.col("checkout_date").alias("end"), F.lit(1).alias("stays"))
    return covering(covering(stays, ["apartment_id", "booking_id"], ["stays"]).withColumn("stays", F.lit(1)), ["apartment_id"], ["stays"])


def double_booked_nights(bookings: DataFrame, status: str = CONFIRMED) -> DataFrame:
    """Nights of a listing covered by two or more confirmed stays with different booking ids."""
    return booked_stretches(bookings, status).where("stays >= 2").select(
        "apartment_id", F.explode(F.sequence("start", F.date_sub("end", 1))).alias("night"), F.col("stays").cast("int").alias("stays"))


def listing_monthly_occupancy(bookings: DataFrame, status: str = CONFIRMED) -> DataFrame:
    """Distinct booked nights per listing and calendar month, and their share of the month."""
    months = by_month(booked_stretches(bookings, status)).groupBy("apartment_id", "month").agg(F.sum("days").cast("int").alias("booked_nights"))
    return months.select("apartment_id", F.year("month").alias("year"), F.month("month").alias("month"), "booked_nights",
                         F.dayofmonth(F.last_day("month")).cast("int").alias("days_in_month")).withColumn(
        "occupancy", (F.col("booked_nights") / F.col("days_in_month")).cast("double"))


def city_weekly_revenue(bookings: DataFrame, attributes: DataFrame,
                        status: str = CONFIRMED) -> DataFrame:
    """Confirmed bookings and exact revenue per listing city, ISO year and week.

    Bookings are summed per listing and week first; each attribute row of the
    listing then takes the listing's totals, exactly as a row-level join would.
    """
    per_listing = (filter_confirmed(bookings, status=status)
                   .filter(F.col("booking_date").isNotNull())
                   .groupBy("apartment_id", iso_year("booking_date").alias("iso_year"),
                            iso_week("booking_date").alias("week"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("revenue")))
    cities = attributes.select(F.col("id").alias("apartment_id"), "cityname")
    return (per_listing.join(cities, "apartment_id", "inner")
            .groupBy("cityname", "iso_year", "week")
            .agg(F.sum("n").alias("bookings"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def table_preview(bookings: DataFrame, n: int = 5) -> DataFrame:
    """The first and last ``n`` bookings rows by (booking_id, updated_at).

    Each end is a bounded top-n (``TakeOrderedAndProject``), never a full sort.
    """
    cols = ["booking_id", "updated_at", "user_id", "apartment_id", "booking_status", "total_price"]
    b = bookings.select(*cols)
    head = b.orderBy(F.col("booking_id").asc(), F.col("updated_at").asc()).limit(n)
    tail = b.orderBy(F.col("booking_id").desc(), F.col("updated_at").desc()).limit(n)
    order = Window.partitionBy("end").orderBy("booking_id", "updated_at")
    both = head.withColumn("end", F.lit("head")).unionByName(tail.withColumn("end", F.lit("tail")))
    return both.select("end", F.row_number().over(order).cast("int").alias("pos"), *cols)


# --- listings ---------------------------------------------------------------

def current_active_prices(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """(cityname, price) pairs of current, active, priced listings and their cities."""
    current = latest_version(apartments, "id", ["last_modified_timestamp", "price"])
    active = current.filter(is_true("is_active") & F.col("price").isNotNull()).select("id", "price")
    cities = (attributes.filter(F.col("cityname").isNotNull()).select("id", "cityname").dropDuplicates())
    return active.join(cities, "id", "inner").select("cityname", "price")


def city_listing_price_stats(apartments: DataFrame, attributes: DataFrame) -> DataFrame:
    """Count, min, exact median (half up to cents) and max price per city.

    The median comes from ``operators.quantiles.exact_quantiles`` over prices in
    cents, so a large city's prices are never gathered in one buffer.
    """
    pairs = current_active_prices(apartments, attributes)
    cents = pairs.select("cityname", (F.col("price") * 100).cast("double").alias("cents"))
    med = exact_quantiles(cents, ["cityname"], "cents", [0.5]).select(
        "cityname", (F.floor(F.col("q")[0] + F.lit(0.5)).cast("decimal(20,0)") / 100)
        .cast("decimal(10,2)").alias("median_price"))
    stats = pairs.groupBy("cityname").agg(
        F.count(F.lit(1)).alias("listings"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return stats.join(med, "cityname").select("cityname", "listings", "min_price", "median_price", "max_price")


def approx_listing_price_quantiles(apartments: DataFrame, attributes: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of current active prices per city (bounded memory per city).

    ``percentile_approx`` returns prices present in the data with a rank error
    of at most ``n / accuracy``.
    """
    pairs = current_active_prices(apartments, attributes)
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (pairs.groupBy("cityname").agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
            .select("cityname", "listings",
                    *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75"))]))


# --- viewing ----------------------------------------------------------------

def _distinct_views(views: DataFrame) -> DataFrame:
    return views.dropDuplicates()


def listing_views_weekly(views: DataFrame) -> DataFrame:
    """Distinct views, distinct viewers and wishlisting views per listing and ISO week."""
    v = _distinct_views(views).withColumn("__d", iso_date("viewed_at")).filter(F.col("__d").isNotNull())
    return v.groupBy("apartment_id", iso_year("__d").alias("iso_year"), iso_week("__d").alias("week")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("viewers"),
        F.count_if(is_wishlisted()).alias("wishlisted"),
    )


def wishlist_rate_by_city(views: DataFrame, attributes: DataFrame) -> DataFrame:
    """Share of distinct views that wishlist the listing, per listing city."""
    per_listing = (_distinct_views(views).groupBy("apartment_id")
                   .agg(F.count(F.lit(1)).alias("views"), F.count_if(is_wishlisted()).alias("wishlisted")))
    cities = (attributes.filter(F.col("cityname").isNotNull())
              .select(F.col("id").alias("apartment_id"), "cityname").dropDuplicates())
    return (per_listing.join(cities, "apartment_id", "inner").groupBy("cityname")
            .agg(F.sum("views").alias("views"), F.sum("wishlisted").alias("wishlisted"))
            .withColumn("rate", (F.col("wishlisted") / F.col("views")).cast("double")))


def view_to_booking_conversion(views: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per viewed listing: distinct viewers, those who booked it on or after a view, and the share.

    Views and bookings are each reduced to one row per (user, listing) before
    they are joined, so neither the hot listing nor the crawler is replicated.
    Views without a user only make sure that their listing is there.
    """
    v = (views.groupBy("user_id", "apartment_id").agg(F.min(iso_date("viewed_at")).alias("first_view")))
    b = (bookings.filter(F.col("user_id").isNotNull())
         .groupBy("user_id", "apartment_id").agg(F.max(iso_date("booking_date")).alias("last_booking")))
    pairs = v.join(b, ["user_id", "apartment_id"], "left")
    converted = F.col("last_booking").isNotNull() & F.col("first_view").isNotNull() & (
        F.col("last_booking") >= F.col("first_view"))
    return (pairs.groupBy("apartment_id")
            .agg(F.count("user_id").alias("viewers"), F.count_if(converted).alias("converted"))
            .withColumn("conversion", F.when(F.col("viewers") > 0,
                                             (F.col("converted") / F.col("viewers")).cast("double"))))


def user_engagement_summary(views: DataFrame, bookings: DataFrame,
                            status: str = CONFIRMED) -> DataFrame:
    """Per user: distinct views, listings viewed, wishlisting views, bookings and confirmed ones."""
    v = (_distinct_views(views).filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("apartment_id").alias("listings_viewed"),
        F.count_if(is_wishlisted()).alias("wishlisted")))
    latest = latest_version(bookings, "booking_id", ["updated_at", "booking_status"])
    b = (latest.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("booking_status") == F.lit(status)).alias("confirmed")))
    j = v.join(b, "user_id", "full_outer")
    return j.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                 ("views", "listings_viewed", "wishlisted", "bookings", "confirmed")])


def listing_conversion_funnel(views: DataFrame, bookings: DataFrame,
                              status: str = CONFIRMED) -> DataFrame:
    """Per listing, ISO year and week: distinct views, distinct viewers, wishlisting
    views, curated bookings made that week and the confirmed ones among them.

    Views are weeks of the view date (ISO-only reading, distinct rows); bookings
    are curated rows by booking date.  Each side is aggregated per (listing,
    week) before the full outer join, so the join handles one row per listing
    and week on each side; weeks with only views or only bookings show zeros.
    """
    v = (_distinct_views(views).withColumn("__d", iso_date("viewed_at")).filter(F.col("__d").isNotNull())
         .groupBy("apartment_id", iso_year("__d").alias("iso_year"), iso_week("__d").alias("week"))
         .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"),
              F.count_if(is_wishlisted()).alias("wishlisted")))
    b = (bookings.filter(F.col("booking_date").isNotNull())
         .groupBy("apartment_id", iso_year("booking_date").alias("iso_year"), iso_week("booking_date").alias("week"))
         .agg(F.count(F.lit(1)).alias("bookings"),
              F.count_if(F.col("booking_status") == F.lit(status)).alias("confirmed")))
    keys = ["apartment_id", "iso_year", "week"]
    return v.join(b, keys, "full_outer").select(
        *keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                 for c in ("views", "viewers", "wishlisted", "bookings", "confirmed")])


def timed_views(views: DataFrame) -> DataFrame:
    """Distinct view rows with their parsed ``view_time`` (rows without one removed)."""
    return (_distinct_views(views).withColumn("view_time", view_time("viewed_at"))
            .filter(F.col("view_time").isNotNull()))


def late_view_events(views: DataFrame, min_delay_minutes: int = 60) -> DataFrame:
    """Distinct views that arrived more than an hour after they happened, with the delay."""
    late = timed_views(views).filter(
        F.col("ingested_at") > F.col("view_time") + F.make_dt_interval(mins=F.lit(min_delay_minutes)))
    return late.select("user_id", "apartment_id", "view_time", "ingested_at",
                       F.timestamp_diff("MINUTE", F.col("view_time"), F.col("ingested_at"))
                       .cast("bigint").alias("delay_minutes"))


def sessionize_views(timed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Browsing sessions from timed views: a session continues while each view is
    at most ``gap_minutes`` after the previous one."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    with_start = with_session_start(
        timed.select("user_id", "apartment_id", "view_time"), ["user_id"], "view_time",
        hour_bucket("view_time"), lambda prev, cur: cur <= prev + gap)
    return with_start.groupBy("user_id", "session_start").agg(
        F.max("view_time").alias("session_end"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("apartment_id").alias("listings"),
    )


def user_viewing_sessions(views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions per user from the distinct, timed view rows."""
    return sessionize_views(timed_views(views), gap_minutes)


def key_concentration(tables: dict[str, DataFrame], keys: tuple[str, ...], most: int = 100) -> DataFrame:
    """The ``most`` key values with the most rows per table and key column, and their share of all rows.

    A null key counts like any other; among equals it comes first, then the smaller value.
    """
    parts = []
    for name, table in tables.items():
        total = table.count()
        for key in keys:
            top = (table.groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("row_count"))
                   .orderBy(F.desc("row_count"), F.asc_nulls_first("key_value")).limit(most))
            # Only the few rows of the top list share a window.
            order = Window.orderBy(F.desc("row_count"), F.asc_nulls_first("key_value"))
            so_far = F.sum("row_count").over(order.rowsBetween(Window.unboundedPreceding, 0))
            parts.append(top.select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), F.row_number().over(order).alias("key_rank"),
                "key_value", "row_count", (F.col("row_count") / total).alias("share"),
                (so_far / total).alias("cumulative_share")))
    return reduce(DataFrame.unionByName, parts)


# Equivalent SQL (DuckDB dialect) over views named after the source tables.
_CB_CTE = f"WITH cb AS ({CURATED_BOOKINGS_SQL})"

TOTAL_BOOKINGS_PER_USER_SQL = f"""
{_CB_CTE}
SELECT user_id, count(*) AS total_bookings, count(DISTINCT booking_id) AS distinct_bookings,
       min(booking_date) AS first_booking, max(booking_date) AS last_booking
FROM cb GROUP BY 1
"""

WEEKLY_BOOKINGS_BY_YEAR_SQL = f"""
{_CB_CTE}
SELECT CAST(isoyear(booking_date) AS INTEGER) AS iso_year,
       CAST(weekofyear(booking_date) AS INTEGER) AS week,
       count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = 'confirmed') AS confirmed,
       CAST(coalesce(sum(total_price) FILTER (WHERE booking_status = 'confirmed'), 0)
            AS DECIMAL(20,2)) AS confirmed_revenue
FROM cb WHERE booking_date IS NOT NULL GROUP BY 1, 2
"""

DOUBLE_BOOKED_NIGHTS_SQL = f"""
{_CB_CTE},
stays AS (SELECT DISTINCT booking_id, apartment_id, checkin_date, checkout_date FROM cb
          WHERE booking_status = 'confirmed' AND checkout_date > checkin_date),
nights AS (SELECT booking_id, apartment_id,
                  CAST(unnest(generate_series(checkin_date, checkout_date - 1, INTERVAL 1 DAY)) AS DATE) AS night
           FROM stays)
SELECT apartment_id, night, CAST(count(DISTINCT booking_id) AS INTEGER) AS stays
FROM nights GROUP BY 1, 2 HAVING count(DISTINCT booking_id) >= 2
"""

LISTING_MONTHLY_OCCUPANCY_SQL = f"""
{_CB_CTE},
stays AS (SELECT DISTINCT booking_id, apartment_id, checkin_date, checkout_date FROM cb
          WHERE booking_status = 'confirmed' AND checkout_date > checkin_date),
nights AS (SELECT DISTINCT apartment_id,
                  CAST(unnest(generate_series(checkin_date, checkout_date - 1, INTERVAL 1 DAY)) AS DATE) AS night
           FROM stays)
SELECT apartment_id, CAST(year(night) AS INTEGER) AS year, CAST(month(night) AS INTEGER) AS month,
       CAST(count(*) AS INTEGER) AS booked_nights,
       CAST(max(day(last_day(night))) AS INTEGER) AS days_in_month,
       count(*) / max(day(last_day(night))) AS occupancy
FROM nights GROUP BY 1, 2, 3
"""

CITY_WEEKLY_REVENUE_SQL = f"""
{_CB_CTE}, cat AS ({CURATED_ATTRIBUTE_KEYS_SQL})
SELECT cat.cityname, CAST(isoyear(cb.booking_date) AS INTEGER) AS iso_year,
       CAST(weekofyear(cb.booking_date) AS INTEGER) AS week,
       count(*) AS bookings, CAST(sum(cb.total_price) AS DECIMAL(20,2)) AS revenue
FROM cb JOIN cat ON cb.apartment_id = cat.id
WHERE cb.booking_status = 'confirmed' AND cb.booking_date IS NOT NULL
GROUP BY 1, 2, 3
"""

_ISO_VIEW = iso_date_sql("viewed_at")

LISTING_VIEWS_WEEKLY_SQL = f"""
WITH v AS (SELECT *, {_ISO_VIEW} AS d FROM (SELECT DISTINCT * FROM user_viewing) x)
SELECT apartment_id, CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(weekofyear(d) AS INTEGER) AS week,
       count(*) AS views, count(DISTINCT user_id) AS viewers,
       count(*) FILTER (WHERE lower(trim(is_wishlisted)) = 'true') AS wishlisted
FROM v WHERE d IS NOT NULL GROUP BY 1, 2, 3
"""

WISHLIST_RATE_BY_CITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_viewing),
a AS (SELECT DISTINCT id, cityname FROM apartment_attributes WHERE cityname IS NOT NULL)
SELECT a.cityname, count(*) AS views,
       count(*) FILTER (WHERE lower(trim(v.is_wishlisted)) = 'true') AS wishlisted,
       (count(*) FILTER (WHERE lower(trim(v.is_wishlisted)) = 'true')) / count(*) AS rate
FROM v JOIN a ON v.apartment_id = a.id GROUP BY 1
"""

LATE_VIEW_EVENTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM user_viewing),
t AS (SELECT *, CASE
        WHEN regexp_matches(trim(viewed_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
          THEN try_strptime(trim(viewed_at), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_matches(trim(viewed_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
          THEN CAST(try_strptime(trim(viewed_at), '%Y-%m-%d') AS TIMESTAMP) END AS view_time
      FROM v)
SELECT user_id, apartment_id, view_time, ingested_at,
       CAST(floor(epoch(ingested_at - view_time) / 60) AS BIGINT) AS delay_minutes
FROM t WHERE view_time IS NOT NULL AND ingested_at > view_time + INTERVAL 1 HOUR
"""

TABLE_PREVIEW_SQL = """
WITH h AS (SELECT * FROM bookings ORDER BY booking_id, updated_at LIMIT 5),
t AS (SELECT * FROM bookings ORDER BY booking_id DESC, updated_at DESC LIMIT 5),
u AS (SELECT 'head' AS "end", * FROM h UNION ALL SELECT 'tail', * FROM t)
SELECT "end", CAST(row_number() OVER (PARTITION BY "end" ORDER BY booking_id, updated_at) AS INTEGER) AS pos,
       booking_id, updated_at, user_id, apartment_id, booking_status, total_price
FROM u
"""

NEXT_BOOKING_GAP_SQL = f"""
{_CB_CTE}
SELECT booking_id, user_id, booking_date, nd AS next_booking_date,
       CAST(nd - booking_date AS INTEGER) AS days_between
FROM (SELECT *, lead(booking_date) OVER (PARTITION BY user_id
                 ORDER BY booking_date ASC NULLS FIRST, booking_id) AS nd FROM cb) x
"""

_QUALIFYING_SQL = """
days AS (SELECT user_id, booking_date, count(*) AS n FROM cb
         WHERE booking_date IS NOT NULL GROUP BY 1, 2),
nx AS (SELECT *, lead(booking_date) OVER (PARTITION BY user_id ORDER BY booking_date) AS nd FROM days),
q AS (SELECT user_id, booking_date FROM nx WHERE n >= 2 OR nd - booking_date <= 30)
"""

REPEAT_CUSTOMER_SHARE_SQL = f"""
{_CB_CTE}, {_QUALIFYING_SQL},
b AS (SELECT CAST(weekofyear(booking_date) AS INTEGER) AS week, count(DISTINCT user_id) AS bookers
      FROM cb WHERE booking_date IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(weekofyear(booking_date) AS INTEGER) AS week, count(DISTINCT user_id) AS repeaters
      FROM q GROUP BY 1)
SELECT b.week, b.bookers, coalesce(r.repeaters, 0) AS repeaters,
       coalesce(r.repeaters, 0) / b.bookers AS share
FROM b LEFT JOIN r ON b.week = r.week
"""

USER_REBOOKING_STREAKS_SQL = f"""
{_CB_CTE},
d AS (SELECT user_id, booking_date,
             lag(booking_date) OVER (PARTITION BY user_id ORDER BY booking_date) AS prev
      FROM cb WHERE booking_date IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR booking_date - prev > 30 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY booking_date ROWS UNBOUNDED PRECEDING) AS chain FROM d),
c AS (SELECT user_id, chain, count(*) AS n FROM s GROUP BY 1, 2)
SELECT user_id, sum(n) AS bookings, CAST(max(n) AS INTEGER) AS longest_chain,
       CAST(count(*) FILTER (WHERE n >= 2) AS INTEGER) AS chains
FROM c GROUP BY 1
"""

VIEW_TO_BOOKING_CONVERSION_SQL = f"""
WITH v AS (SELECT user_id, apartment_id, min({iso_date_sql('viewed_at')}) AS first_view
           FROM user_viewing WHERE user_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT user_id, apartment_id, max({iso_date_sql('booking_date')}) AS last_booking
      FROM bookings WHERE user_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT v.apartment_id, count(*) AS viewers,
             count(*) FILTER (WHERE b.last_booking >= v.first_view) AS converted
      FROM v LEFT JOIN b ON v.user_id = b.user_id AND v.apartment_id = b.apartment_id GROUP BY 1),
l AS (SELECT DISTINCT apartment_id FROM user_viewing)
SELECT l.apartment_id, coalesce(p.viewers, 0) AS viewers, coalesce(p.converted, 0) AS converted,
       CASE WHEN coalesce(p.viewers, 0) > 0 THEN p.converted / p.viewers END AS conversion
FROM l LEFT JOIN p ON l.apartment_id = p.apartment_id
"""

VIEW_TIME_SQL = """CASE
  WHEN regexp_matches(trim(viewed_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    THEN try_strptime(trim(viewed_at), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_matches(trim(viewed_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    THEN CAST(try_strptime(trim(viewed_at), '%Y-%m-%d') AS TIMESTAMP) END"""

USER_VIEWING_SESSIONS_SQL = f"""
WITH t AS (SELECT user_id, apartment_id, {VIEW_TIME_SQL} AS view_time
           FROM (SELECT DISTINCT * FROM user_viewing) v),
p AS (SELECT *, lag(view_time) OVER (PARTITION BY user_id ORDER BY view_time) AS prev
      FROM t WHERE view_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR view_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY view_time ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT user_id, min(view_time) AS session_start, max(view_time) AS session_end,
       count(*) AS views, count(DISTINCT apartment_id) AS listings
FROM s GROUP BY user_id, sid
"""

BOOKING_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bookings),
o AS (SELECT booking_status AS to_status,
             lag(booking_status) OVER w AS from_status, row_number() OVER w AS pos
      FROM d WINDOW w AS (PARTITION BY booking_id ORDER BY updated_at ASC NULLS FIRST,
                                                         booking_status ASC NULLS FIRST))
SELECT from_status, to_status, count(*) AS transitions FROM o WHERE pos > 1 GROUP BY 1, 2
"""

CITY_LISTING_PRICE_STATS_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
                 last_modified_timestamp DESC NULLS LAST, price DESC NULLS LAST) AS rn FROM apartments) x
             WHERE rn = 1),
act AS (SELECT id, price FROM cur
        WHERE lower(trim(is_active)) IN ('true', 't', 'yes', 'y', '1') AND price IS NOT NULL),
cities AS (SELECT DISTINCT id, cityname FROM apartment_attributes WHERE cityname IS NOT NULL),
p AS (SELECT cityname, price FROM act JOIN cities USING (id))
SELECT cityname, count(*) AS listings, min(price) AS min_price,
       CAST(floor(quantile_cont(CAST(price * 100 AS BIGINT), 0.5) + 0.5) / 100 AS DECIMAL(10,2)) AS median_price,
       max(price) AS max_price
FROM p GROUP BY 1
"""

USER_ENGAGEMENT_SUMMARY_SQL = """
WITH v AS (SELECT user_id, count(*) AS views, count(DISTINCT apartment_id) AS listings_viewed,
                  count(*) FILTER (WHERE lower(trim(is_wishlisted)) = 'true') AS wishlisted
           FROM (SELECT DISTINCT * FROM user_viewing) x WHERE user_id IS NOT NULL GROUP BY 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST,
                                                  booking_status DESC NULLS LAST) AS rn
                     FROM (SELECT DISTINCT * FROM bookings) d) x WHERE rn = 1),
b AS (SELECT user_id, count(*) AS bookings, count(*) FILTER (WHERE booking_status = 'confirmed') AS confirmed
      FROM l WHERE user_id IS NOT NULL GROUP BY 1)
SELECT coalesce(v.user_id, b.user_id) AS user_id, coalesce(views, 0) AS views,
       coalesce(listings_viewed, 0) AS listings_viewed, coalesce(wishlisted, 0) AS wishlisted,
       coalesce(bookings, 0) AS bookings, coalesce(confirmed, 0) AS confirmed
FROM v FULL OUTER JOIN b ON v.user_id = b.user_id
"""

LISTING_CONVERSION_FUNNEL_SQL = f"""
{_CB_CTE},
v AS (SELECT apartment_id, CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(weekofyear(d) AS INTEGER) AS week,
             count(*) AS views, count(DISTINCT user_id) AS viewers,
             count(*) FILTER (WHERE lower(trim(is_wishlisted)) = 'true') AS wishlisted
      FROM (SELECT *, {_ISO_VIEW} AS d FROM (SELECT DISTINCT * FROM user_viewing) x) y
      WHERE d IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT apartment_id, CAST(isoyear(booking_date) AS INTEGER) AS iso_year,
             CAST(weekofyear(booking_date) AS INTEGER) AS week, count(*) AS bookings,
             count(*) FILTER (WHERE booking_status = 'confirmed') AS confirmed
      FROM cb WHERE booking_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(v.apartment_id, b.apartment_id) AS apartment_id, coalesce(v.iso_year, b.iso_year) AS iso_year,
       coalesce(v.week, b.week) AS week, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers,
       coalesce(wishlisted, 0) AS wishlisted, coalesce(bookings, 0) AS bookings, coalesce(confirmed, 0) AS confirmed
FROM v FULL OUTER JOIN b ON v.apartment_id = b.apartment_id AND v.iso_year = b.iso_year AND v.week = b.week
"""
