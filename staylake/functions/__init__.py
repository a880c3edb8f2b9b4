"""Column expressions: date parsing, flags and numeric casts."""

from staylake.functions.dates import (
    format_date_iso,
    iso_date,
    iso_week,
    iso_year,
    parse_date_dayfirst,
    parse_date_strict,
    view_time,
)
from staylake.functions.flags import is_true, is_wishlisted
from staylake.functions.numeric import exact_mean_rounded, to_warehouse_type

__all__ = [
    "exact_mean_rounded",
    "format_date_iso",
    "is_true",
    "is_wishlisted",
    "iso_date",
    "iso_week",
    "iso_year",
    "parse_date_dayfirst",
    "parse_date_strict",
    "to_warehouse_type",
    "view_time",
]
