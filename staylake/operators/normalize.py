"""Rewriting day-first date text as ISO text, and counting what failed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import format_date_iso, iso_date, parse_date_dayfirst, parse_date_strict


def normalize_dates(df: DataFrame, cols: tuple[str, ...], strict: bool = False) -> DataFrame:
    """Replace each date column by its date as ``yyyy-MM-dd`` text, or NULL.

    ``strict`` accepts only ``d/M/yyyy``; otherwise the lenient day-first forms
    of ``functions.dates.parse_date_dayfirst`` are accepted.  Rows, columns and
    their order are kept.
    """
    parse = parse_date_strict if strict else parse_date_dayfirst
    return df.withColumns({c: format_date_iso(parse(F.col(c))) for c in cols})


def repair_dates(df: DataFrame, cols: tuple[str, ...], strict: bool = False) -> DataFrame:
    """As ``normalize_dates``, but text that already starts with an ISO date keeps its date."""
    parse = parse_date_strict if strict else parse_date_dayfirst
    return df.withColumns({c: format_date_iso(F.coalesce(iso_date(c), parse(F.col(c)))) for c in cols})


def unparsed_counts(tables: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Per table and normalized column: rows whose value is NULL, and the row count.

    One aggregation per table (no shuffle beyond the final single-row merge),
    then the per-column counts are unpivoted into rows.
    """
    parts = []
    for name, (df, cols) in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(agg.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("unparsed"))
                                for c in cols])).alias("u"),
            F.col("__rows").alias("rows"))
            .select("table_name", "u.column_name", "u.unparsed", "rows"))
    return reduce(DataFrame.unionByName, parts)


# Equivalent SQL (DuckDB dialect) over views named after the source tables.
_TIME_SQL = r"( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
_DAY_FIRST_SQL = [r"^([0-9]{1,2})" + sep + r"([0-9]{1,2})" + sep + r"([0-9]{4})" + _TIME_SQL + "$"
                  for sep in ("/", "-", r"\.")]
_YEAR_FIRST_SQL = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME_SQL + "$"
_STRICT_SQL = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _ymd_sql(y: str, m: str, d: str) -> str:
    return f"CAST(try_strptime({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'), '%Y-%m-%d') AS DATE)"


def dayfirst_iso_sql(col: str) -> str:
    t = f"trim({col})"
    whens = []
    for pattern in _DAY_FIRST_SQL:
        parsed = _ymd_sql(*(f"regexp_extract({t}, '{pattern}', {i})" for i in (3, 2, 1)))
        whens.append(f"WHEN regexp_matches({t}, '{pattern}') THEN {parsed}")
    year_first = _ymd_sql(*(f"regexp_extract({t}, '{_YEAR_FIRST_SQL}', {i})" for i in (1, 2, 3)))
    whens.append(f"WHEN regexp_matches({t}, '{_YEAR_FIRST_SQL}') THEN {year_first}")
    return f"strftime(CASE {' '.join(whens)} END, '%Y-%m-%d')"


def strict_iso_sql(col: str) -> str:
    t = f"trim({col})"
    parsed = _ymd_sql(*(f"regexp_extract({t}, '{_STRICT_SQL}', {i})" for i in (3, 2, 1)))
    return f"strftime(CASE WHEN regexp_matches({t}, '{_STRICT_SQL}') THEN {parsed} END, '%Y-%m-%d')"


NORMALIZE_APARTMENT_DATES_SQL = f"""
SELECT * REPLACE ({strict_iso_sql('listing_created_on')} AS listing_created_on) FROM apartments
"""

NORMALIZE_BOOKING_DATES_SQL = f"""
SELECT * REPLACE ({dayfirst_iso_sql('booking_date')} AS booking_date,
                  {dayfirst_iso_sql('checkin_date')} AS checkin_date,
                  {dayfirst_iso_sql('checkout_date')} AS checkout_date) FROM bookings
"""

NORMALIZE_VIEWING_DATES_SQL = f"""
SELECT * REPLACE ({dayfirst_iso_sql('viewed_at')} AS viewed_at) FROM user_viewing
"""

UNPARSED_DATE_COUNTS_SQL = f"""
WITH a AS ({NORMALIZE_APARTMENT_DATES_SQL}), b AS ({NORMALIZE_BOOKING_DATES_SQL}),
v AS ({NORMALIZE_VIEWING_DATES_SQL})
SELECT 'apartments' AS table_name, 'listing_created_on' AS column_name,
       count(*) FILTER (WHERE listing_created_on IS NULL) AS unparsed, count(*) AS rows FROM a
UNION ALL SELECT 'bookings', 'booking_date', count(*) FILTER (WHERE booking_date IS NULL), count(*) FROM b
UNION ALL SELECT 'bookings', 'checkin_date', count(*) FILTER (WHERE checkin_date IS NULL), count(*) FROM b
UNION ALL SELECT 'bookings', 'checkout_date', count(*) FILTER (WHERE checkout_date IS NULL), count(*) FROM b
UNION ALL SELECT 'user_viewing', 'viewed_at', count(*) FILTER (WHERE viewed_at IS NULL), count(*) FROM v
"""
