"""Numeric casts and exact rounding that never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_warehouse_type(c: Column | str, target: str, source_type: DataType) -> Column:
    """Cast a column to a warehouse type without failing on bad values.

    * int/bigint: the fraction is dropped toward zero; NaN, infinite, text that is
      not a number and out-of-range values give NULL.  Text goes through a wide
      decimal so that ``'1.5'`` gives 1, as a non-ANSI cast would.
    * decimal(p,s): the value's shortest decimal text rounded half up; NULL when
      it does not fit.
    * date: ISO-only reading of text, calendar date of a timestamp.
    * timestamp_ntz: text ``yyyy-MM-dd HH:mm:ss[.ffffff]`` or a timestamp.
    """
    from staylake.functions.dates import iso_date

    col = _col(c)
    if target in ("int", "bigint", "smallint"):
        if isinstance(source_type, StringType):
            return F.trim(col).try_cast("decimal(38,18)").try_cast(target)
        return col.try_cast(target)
    if target.startswith("decimal"):
        if isinstance(source_type, StringType):
            return F.trim(col).try_cast(target)
        return col.try_cast(target)
    if target == "date":
        return iso_date(col)
    if target == "timestamp_ntz":
        if isinstance(source_type, StringType):
            return _text_to_ntz(col)
        return col.try_cast(target)
    return col.try_cast(target)


def _text_to_ntz(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (or ``T`` separator) to
    timestamp_ntz; anything else NULL."""
    t = F.trim(col)
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
    # A 60th second is the start of the next minute.
    leap = F.regexp_replace(t, r":60(\.0+)?$", ":59").try_cast("timestamp_ntz") + F.make_dt_interval(secs=F.lit(1))
    return F.when(t.rlike(pattern), F.coalesce(t.try_cast("timestamp_ntz"), leap))


def exact_mean_rounded(total: Column, count: Column, scale: int = 2,
                       result_type: str = "decimal(10,2)") -> Column:
    """``round(total / count, scale)`` half up, computed in wide decimals.

    ``total`` is an exact sum (decimal or integer) and ``count`` a row count.
    Dividing decimal(20,s) by decimal(20,0) keeps 20 fractional digits, so the
    half-up rounding is exact for any realistic count; a result that does not
    fit ``result_type`` becomes NULL.
    """
    num = total.cast("decimal(20,2)") if scale <= 2 else total.cast("decimal(20,4)")
    den = count.cast("decimal(20,0)")
    mean = F.when(count > 0, num / den)
    return F.round(mean, scale).try_cast(result_type)
