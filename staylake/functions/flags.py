"""Text flags read as booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "true" accepted in flag columns, compared after trim and lower-case.
TRUE_SPELLINGS = ("true", "t", "yes", "y", "1")


def is_true(c: Column | str) -> Column:
    """True when the trimmed, lower-cased text is a true spelling; never NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.trim(col.cast("string"))).isin(*TRUE_SPELLINGS), F.lit(False))


def is_wishlisted(c: Column | str = "is_wishlisted") -> Column:
    """A view wishlists its listing when the flag, trimmed and lower-cased, is 'true'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.trim(col)) == F.lit("true"), F.lit(False))
