"""Cleaning and typing of whole tables.

Every function is a plain ``DataFrame -> DataFrame`` step that Catalyst can
combine with its neighbours.  Only ``drop_duplicates`` shuffles (on all columns,
with a map-side partial de-duplication first).
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.flags import is_true
from staylake.functions.numeric import to_warehouse_type
from staylake.schemas import CONFIRMED, FILL_DEFAULTS, TYPE_MAP


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once; NULL equals NULL, NaN equals NaN."""
    return df.dropDuplicates()


def fill_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULL in the named text columns by a default text.

    Like ``DataFrame.fillna`` it raises when a named column is absent.
    """
    missing = [c for c in defaults if c not in df.columns]
    if missing:
        raise ValueError(f"cannot fill absent columns {missing}")
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def _any_null(df: DataFrame) -> Column:
    return reduce(or_, [F.col(f"`{c}`").isNull() for c in df.columns])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows without a NULL in any column.

    NaN is a value and empty text is a value; unlike ``DataFrame.dropna`` this
    does not drop NaN.
    """
    return df.filter(reduce(and_, [F.col(f"`{c}`").isNotNull() for c in df.columns]))


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with a NULL in at least one column: the complement of ``drop_incomplete``."""
    return df.filter(_any_null(df))


def apply_schema(df: DataFrame, type_map: dict[str, str]) -> DataFrame:
    """Cast the mapped columns that are present, in one projection.

    Absent mapped columns are skipped; other columns and the column order are
    kept.  Casts never raise: a value that does not fit becomes NULL.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    casts = {c: to_warehouse_type(F.col(c), t, types[c]) for c, t in type_map.items() if c in types}
    return df.withColumns(casts) if casts else df


def filter_active(df: DataFrame, flag: str = "is_active") -> DataFrame:
    """Listings whose flag reads as true (trimmed, any case: true/t/yes/y/1)."""
    return df.filter(is_true(flag))


def filter_confirmed(df: DataFrame, status_col: str = "booking_status",
                     status: str = CONFIRMED) -> DataFrame:
    """Rows whose status equals ``status`` exactly; case and spaces matter."""
    return df.filter(F.col(status_col) == F.lit(status))


def clean_table(df: DataFrame, table_name: str) -> DataFrame:
    """De-duplicate, fill defaults, then drop incomplete rows, in that order.

    Because de-duplication comes first, rows that differ only by NULL against
    the default both survive the fill as equal rows.
    """
    cleaned = drop_duplicates(df)
    defaults = FILL_DEFAULTS.get(table_name)
    if defaults:
        cleaned = fill_defaults(cleaned, defaults)
    return drop_incomplete(cleaned)


def curate_table(df: DataFrame, table_name: str) -> DataFrame:
    """The curated form of a source table: ``clean_table`` then the type map.

    Typing after cleaning means a value that fails to type leaves a NULL in a
    kept row, and text that differs (``'1'`` and ``'01'``) was not merged.
    """
    return apply_schema(clean_table(df, table_name), TYPE_MAP.get(table_name, {}))


def raw_table(df: DataFrame, table_name: str) -> DataFrame:
    """The raw form of a source table: every row kept, mapped columns typed."""
    return apply_schema(df, TYPE_MAP.get(table_name, {}))


# Equivalent SQL (DuckDB dialect) for the curated and raw forms, over views named
# after the source tables.  Used by the tests as an independent statement of
# what the Spark plans compute.

def iso_date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( |T|$)') "
            f"THEN CAST(try_strptime(substr(trim({col}), 1, 10), '%Y-%m-%d') AS DATE) END")


def _not_null_sql(cols: tuple[str, ...]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


_BOOKING_COLS = ("booking_id", "user_id", "apartment_id", "booking_date", "checkin_date",
                 "checkout_date", "total_price", "booking_status", "updated_at")
_APARTMENT_COLS = ("id", "title", "source", "price", "currency", "listing_created_on",
                   "is_active", "last_modified_timestamp")
_ATTRIBUTE_COLS = ("id", "category", "body", "amenities", "bathrooms", "bedrooms", "fee",
                   "has_photo", "pets_allowed", "square_feet", "address", "cityname", "state",
                   "latitude", "longitude")
_VIEWING_COLS = ("user_id", "apartment_id", "viewed_at", "is_wishlisted", "call_to_action",
                 "ingested_at")

CURATED_BOOKINGS_SQL = f"""
SELECT booking_id, user_id, apartment_id,
       {iso_date_sql('booking_date')} AS booking_date,
       {iso_date_sql('checkin_date')} AS checkin_date,
       {iso_date_sql('checkout_date')} AS checkout_date,
       total_price, booking_status, updated_at
FROM (SELECT DISTINCT * FROM bookings) d
WHERE {_not_null_sql(_BOOKING_COLS)}
"""

CURATED_APARTMENTS_SQL = f"""
SELECT id, title, source, price, currency,
       {iso_date_sql('listing_created_on')} AS listing_created_on,
       is_active, CAST(last_modified_timestamp AS DATE) AS last_modified_timestamp
FROM (SELECT DISTINCT * FROM apartments) d
WHERE {_not_null_sql(_APARTMENT_COLS)}
"""

# Only the text columns and id are stated here; the numeric typing is tested in Spark.
CURATED_ATTRIBUTE_KEYS_SQL = f"""
SELECT id, cityname, state
FROM (SELECT * REPLACE (coalesce(pets_allowed, 'False') AS pets_allowed)
      FROM (SELECT DISTINCT * FROM apartment_attributes) d) f
WHERE {_not_null_sql(_ATTRIBUTE_COLS)}
"""

CURATED_USER_VIEWING_SQL = f"""
SELECT user_id, apartment_id, {iso_date_sql('viewed_at')} AS viewed_at,
       is_wishlisted, call_to_action, ingested_at
FROM (SELECT DISTINCT * FROM user_viewing) d
WHERE {_not_null_sql(_VIEWING_COLS)}
"""

RAW_BOOKINGS_SQL = f"""
SELECT booking_id, user_id, apartment_id,
       {iso_date_sql('booking_date')} AS booking_date,
       {iso_date_sql('checkin_date')} AS checkin_date,
       {iso_date_sql('checkout_date')} AS checkout_date,
       total_price, booking_status, updated_at
FROM bookings
"""

DROP_DUPLICATE_BOOKINGS_SQL = "SELECT DISTINCT * FROM bookings"
DROP_INCOMPLETE_BOOKINGS_SQL = f"SELECT * FROM bookings WHERE {_not_null_sql(_BOOKING_COLS)}"
INCOMPLETE_BOOKING_ROWS_SQL = (
    "SELECT * FROM bookings WHERE " + " OR ".join(f"{c} IS NULL" for c in _BOOKING_COLS))
FILL_PETS_DEFAULT_SQL = (
    "SELECT * REPLACE (coalesce(pets_allowed, 'False') AS pets_allowed) FROM apartment_attributes")
ACTIVE_LISTINGS_SQL = (
    "SELECT * FROM apartments WHERE lower(trim(is_active)) IN ('true', 't', 'yes', 'y', '1')")
CONFIRMED_BOOKINGS_SQL = "SELECT * FROM bookings WHERE booking_status = 'confirmed'"

_ATTRIBUTE_TYPED_SQL = """id, category, body, amenities,
       CASE WHEN isfinite(bathrooms) THEN TRY_CAST(trunc(bathrooms) AS INTEGER) END AS bathrooms,
       bedrooms, fee, has_photo, pets_allowed, square_feet, address, cityname, state,
       TRY_CAST(CAST(latitude AS VARCHAR) AS DECIMAL(10,8)) AS latitude,
       TRY_CAST(CAST(longitude AS VARCHAR) AS DECIMAL(11,8)) AS longitude"""

RAW_APARTMENT_ATTRIBUTES_SQL = f"SELECT {_ATTRIBUTE_TYPED_SQL} FROM apartment_attributes"

CURATED_APARTMENT_ATTRIBUTES_SQL = f"""
SELECT {_ATTRIBUTE_TYPED_SQL}
FROM (SELECT * REPLACE (coalesce(pets_allowed, 'False') AS pets_allowed)
      FROM (SELECT DISTINCT * FROM apartment_attributes) d) f
WHERE {_not_null_sql(_ATTRIBUTE_COLS)}
"""
