"""Data-quality checks: orphans, reversed stays, conflicting attribute rows and
row-level validation with a quarantine reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import iso_date
from staylake.operators.cleaning import iso_date_sql

VALID_STATUSES = ("confirmed", "pending", "canceled")

# Validation reasons, in the order they are checked; a row gets the first that fails.
REASONS = ("missing_user", "bad_date", "missing_price", "negative_price", "reversed_stay",
           "bad_status", "orphan_listing")


def orphan_bookings(bookings: DataFrame, apartments: DataFrame) -> DataFrame:
    """Bookings rows whose apartment_id matches no listing id (NULL included).

    A left anti join: no listing row is copied, and AQE can split a hot listing.
    """
    ids = apartments.select(F.col("id").alias("__id"))
    return bookings.join(ids, bookings["apartment_id"] == ids["__id"], "left_anti")


def reversed_stays(bookings: DataFrame) -> DataFrame:
    """Rows whose ISO check-out date lies before the ISO check-in date."""
    d = bookings.select("booking_id", "user_id", "apartment_id",
                        iso_date("checkin_date").alias("checkin_date"),
                        iso_date("checkout_date").alias("checkout_date"))
    return (d.filter(F.col("checkout_date") < F.col("checkin_date"))
            .withColumn("nights_reversed", F.datediff("checkin_date", "checkout_date").cast("int")))


def classify_bookings(bookings: DataFrame, apartments: DataFrame) -> DataFrame:
    """All bookings columns plus ``reason``: the first failed check, NULL when valid."""
    ids = apartments.select(F.col("id").alias("__id")).distinct().withColumn("__known", F.lit(True))
    joined = bookings.join(ids, bookings["apartment_id"] == ids["__id"], "left")
    b, ci, co = (iso_date("booking_date"), iso_date("checkin_date"), iso_date("checkout_date"))
    status = F.lower(F.trim(F.col("booking_status")))
    reason = (F.when(F.col("user_id").isNull(), "missing_user")
              .when(b.isNull() | ci.isNull() | co.isNull(), "bad_date")
              .when(F.col("total_price").isNull(), "missing_price")
              .when(F.col("total_price") < 0, "negative_price")
              .when(co < ci, "reversed_stay")
              .when(status.isNull() | ~status.isin(*VALID_STATUSES), "bad_status")
              .when(F.col("__known").isNull(), "orphan_listing"))
    return joined.select(*[F.col(c) for c in bookings.columns], reason.alias("reason"))


def attribute_conflicts(attributes: DataFrame) -> DataFrame:
    """Listing ids with two or more distinct attribute rows, and which columns differ.

    A column differs when its values are not all equal among the distinct rows,
    NULL differing from any value.  Computed with min/max/count per column in
    one aggregation (no per-column distinct counts).
    """
    distinct = attributes.dropDuplicates()
    others = [c for c in attributes.columns if c != "id"]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in others:
        differs = (~F.min(c).eqNullSafe(F.max(c))) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        aggs.append(differs.alias(f"__d_{c}"))
    g = distinct.groupBy("id").agg(*aggs).filter(F.col("versions") >= 2)
    names = F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in attributes.columns if c != "id"])
    return g.select("id", F.col("versions").cast("bigint"), F.array_compact(names).alias("differing_columns"))


def bookings_with_city(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Each bookings row paired with every attribute row of its listing."""
    b = bookings.select("booking_id", "user_id", "apartment_id", "booking_date",
                        "booking_status", "total_price")
    a = attributes.select(F.col("id").alias("__id"), "cityname", "state")
    return b.join(a, b["apartment_id"] == a["__id"], "inner").drop("__id")


# Equivalent SQL (DuckDB dialect) over views named after the source tables.
ORPHAN_BOOKINGS_SQL = """
SELECT b.* FROM bookings b
WHERE NOT EXISTS (SELECT 1 FROM apartments a WHERE a.id = b.apartment_id)
"""

REVERSED_STAYS_SQL = f"""
SELECT booking_id, user_id, apartment_id, ci AS checkin_date, co AS checkout_date,
       CAST(ci - co AS INTEGER) AS nights_reversed
FROM (SELECT *, {iso_date_sql('checkin_date')} AS ci, {iso_date_sql('checkout_date')} AS co FROM bookings) d
WHERE co < ci
"""

BOOKINGS_WITH_CITY_SQL = """
SELECT b.booking_id, b.user_id, b.apartment_id, b.booking_date, b.booking_status, b.total_price,
       a.cityname, a.state
FROM bookings b JOIN apartment_attributes a ON b.apartment_id = a.id
"""

BOOKING_QUARANTINE_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM apartments),
d AS (SELECT b.*, ids.id IS NOT NULL AS known,
             {iso_date_sql('b.booking_date')} AS bd, {iso_date_sql('b.checkin_date')} AS ci,
             {iso_date_sql('b.checkout_date')} AS co
      FROM bookings b LEFT JOIN ids ON b.apartment_id = ids.id)
SELECT booking_id, user_id, apartment_id, booking_date, checkin_date, checkout_date, total_price,
       booking_status, updated_at,
       CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN bd IS NULL OR ci IS NULL OR co IS NULL THEN 'bad_date'
            WHEN total_price IS NULL THEN 'missing_price'
            WHEN total_price < 0 THEN 'negative_price'
            WHEN co < ci THEN 'reversed_stay'
            WHEN booking_status IS NULL
                 OR lower(trim(booking_status)) NOT IN ('confirmed', 'pending', 'canceled') THEN 'bad_status'
            WHEN NOT known THEN 'orphan_listing' END AS reason
FROM d
"""

_CONFLICT_COLUMNS = ("category", "body", "amenities", "bathrooms", "bedrooms", "fee", "has_photo",
                     "pets_allowed", "square_feet", "address", "cityname", "state", "latitude", "longitude")

ATTRIBUTE_CONFLICTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM apartment_attributes),
g AS (SELECT id, count(*) AS versions,
             {", ".join(f"(count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END) > 1 AS d_{c}"
                        for c in _CONFLICT_COLUMNS)}
      FROM d GROUP BY id HAVING count(*) >= 2)
SELECT id, versions,
       list_filter([{", ".join(f"CASE WHEN d_{c} THEN '{c}' END" for c in _CONFLICT_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS differing_columns
FROM g
"""
