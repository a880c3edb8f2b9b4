"""Date and time parsing expressions.

All parsers are built from Spark's own functions, so they stay inside whole-stage
codegen, and none of them raises on bad input: a value that does not parse gives
NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( |T|$)"
_TIME = r"( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
_DAY_FIRST = r"^([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{4})" + _TIME + "$"
_YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME + "$"
_STRICT_DMY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_VIEW_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-5][0-9]:[0-5][0-9])?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _reordered(text: Column, pattern: str, date: str) -> Column:
    """The date in text of this pattern, ``date`` naming its groups from year to day; an impossible one gives NULL."""
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, date).try_cast("date"))


def iso_date(c: Column | str) -> Column:
    """ISO-only reading: trimmed text starting with a valid ``yyyy-mm-dd`` date,
    followed by nothing, a space or ``T``, gives that date; anything else NULL.

    Date and timestamp inputs are reduced to their calendar date.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(_ISO_PREFIX), F.substring(t, 1, 10).try_cast("date"))


def parse_date_strict(c: Column | str) -> Column:
    """Strict day-first reading: exactly ``d/M/yyyy`` (one or two digit day and
    month, four-digit year, nothing else) and a real calendar date, else NULL."""
    return _reordered(F.trim(_col(c)), _STRICT_DMY, "$3-$2-$1")


def parse_date_dayfirst(c: Column | str) -> Column:
    """Lenient day-first reading.

    Accepts, in this order, ``d/M/yyyy``, ``d-M-yyyy``, ``d.M.yyyy`` and
    ``yyyy-M-d``, each optionally followed by a space and ``H:mm`` or
    ``H:mm:ss``.  ISO text is always year-month-day.  The forms cannot both match
    one text, so the first matching form decides; an impossible date is NULL.
    """
    t = F.trim(_col(c))
    return F.coalesce(_reordered(t, _DAY_FIRST, "$4-$3-$1"), _reordered(t, _YEAR_FIRST, "$1-$2-$3"))


def format_date_iso(c: Column | str) -> Column:
    """Render a date as ``yyyy-MM-dd`` text (NULL stays NULL)."""
    return _col(c).cast("date").cast("string")


def view_time(c: Column | str) -> Column:
    """Timestamp of a view: ``yyyy-MM-dd HH:mm:ss`` is that time, ``yyyy-MM-dd``
    alone its midnight; any other text or NULL has no view time.

    Read as a time without a zone, so the result never depends on the session time zone.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_VIEW_TS), t.try_cast("timestamp_ntz"))


def arrival_period(c: Column | str, days: int = 1) -> Column:
    """Number of the period of ``days`` days that a time lies in, counted from 1970; -1 for NULL."""
    return F.coalesce(F.floor(F.unix_date(F.to_date(_col(c))) / days), F.lit(-1)).cast("int")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number (1-53) as int; NULL for NULL."""
    return F.weekofyear(_col(c)).cast("int")


def iso_year(c: Column | str) -> Column:
    """ISO-8601 week-based year as int (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")
