"""Skew-resistant ordered scans: previous/next row and session starts per key.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key into one
task.  Rental data has heavy keys (a crawler account, power bookers), so these
helpers split each key's ordered sequence into buckets of the order column
(for example the hour or the month), do the per-row work inside
``(key, bucket)`` partitions, and stitch bucket edges together with a small
per-bucket summary table.  Only the summary table (one row per key and
non-empty bucket) is windowed by key alone.

Bucket expressions must be non-decreasing in the order columns and non-NULL.
Key columns must be non-NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])


def with_neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  bucket: Column, out: str, direction: str = "next",
                  keep_bucket: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the next (or previous) row of the same key in
    ``order`` (ascending, NULLs first); NULL at the end of the sequence.

    Equivalent to ``lead``/``lag`` over ``Window.partitionBy(keys).orderBy(order)``.
    """
    return with_neighbors(df, keys, order, bucket, {out: (value, direction)}, keep_bucket)


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   values: dict[str, tuple[str, str]], keep_bucket: bool = False) -> DataFrame:
    """``with_neighbor`` for several columns in one pass: ``{out: (value, direction)}``."""
    if any(direction not in ("next", "prev") for _, direction in values.values()):
        raise ValueError("direction must be 'next' or 'prev'")
    keys, ordering = list(keys), _order_struct(order)
    shift, edge = {"next": F.lead, "prev": F.lag}, {"next": F.min_by, "prev": F.max_by}
    wrapped = {out: F.struct(F.col(value).alias("v")) for out, (value, _) in values.items()}
    inside = Window.partitionBy(*keys, _B).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    d = df.withColumn(_B, bucket)
    d = d.withColumns({f"__local_{out}": shift[way](wrapped[out], 1).over(inside) for out, (_, way) in values.items()})

    summary = d.groupBy(*keys, _B).agg(*(
        edge[way](wrapped[out], ordering).alias(f"__edge_{out}") for out, (_, way) in values.items()))
    across = Window.partitionBy(*keys).orderBy(_B)
    summary = summary.select(*keys, _B, *(
        shift[way](f"__edge_{out}", 1).over(across).alias(f"__across_{out}") for out, (_, way) in values.items()))

    joined = d.join(summary, on=[*keys, _B], how="inner")
    found = {out: F.coalesce(f"__local_{out}", f"__across_{out}").getField("v") for out in values}
    out_df = joined.withColumns(found).drop(*(f"__{part}_{out}" for part in ("local", "across") for out in values))
    return out_df if keep_bucket else out_df.drop(_B)


def with_session_start(df: DataFrame, keys: Sequence[str], time_col: str, bucket: Column,
                       continues: Callable[[Column, Column], Column],
                       out: str = "session_start") -> DataFrame:
    """Add ``out``: the first ``time_col`` of the run (session) each row belongs to.

    Rows of a key are ordered by ``time_col`` (non-NULL).  A row starts a new run
    unless ``continues(previous_time, time)`` holds.  Equal times always stay in
    one run when ``continues`` accepts a zero gap.

    One pass over the rows inside ``(key, bucket)`` partitions finds the starts
    that follow another row of the same bucket; a per-bucket summary (first and
    last time, latest such start) is then scanned per key to decide whether each
    bucket's first row starts a run and which run carries into it.  The rows are
    shuffled once.
    """
    keys = list(keys)
    t = F.col(time_col)
    d = df.withColumn(_B, bucket)
    ordered = Window.partitionBy(*keys, _B).orderBy(t)
    prev = F.lag(t, 1).over(ordered)
    d = d.withColumn("__inner_start", F.when(prev.isNotNull() & ~continues(prev, t), t))
    # A range frame gives rows with equal times the same running value.
    running = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__local_start", F.max("__inner_start").over(running))

    summary = d.groupBy(*keys, _B).agg(F.min(t).alias("__first"), F.max(t).alias("__last"),
                                       F.max("__inner_start").alias("__inner_max"))
    by_bucket = Window.partitionBy(*keys).orderBy(_B)
    prev_last = F.lag("__last", 1).over(by_bucket)
    summary = summary.withColumn(
        "__first_starts", prev_last.isNull() | ~continues(prev_last, F.col("__first")))
    summary = summary.withColumn(
        "__latest", F.greatest("__inner_max", F.when(F.col("__first_starts"), F.col("__first"))))
    carried = F.max("__latest").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, _B, F.when(F.col("__first_starts"), F.col("__first"))
                             .otherwise(carried).alias("__opening"))

    joined = d.join(summary, on=[*keys, _B], how="inner")
    return joined.withColumn(out, F.coalesce("__local_start", "__opening")).drop(
        "__inner_start", "__local_start", "__opening", _B)


def month_bucket(date_col: str) -> Column:
    """Months since year 0 of a date; NULL dates sort first as -1."""
    c = F.col(date_col)
    return F.coalesce(F.year(c) * 12 + F.month(c), F.lit(-1))


def hour_bucket(ts_col: str) -> Column:
    """Whole hours since the epoch of a timestamp_ntz (NULL first as a minimum)."""
    c = F.col(ts_col)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    return F.coalesce(days * 24 + F.hour(c), F.lit(-(2**62)))


def day_bucket(ts_col: str) -> Column:
    """Days since the epoch of a date or timestamp_ntz; NULL sorts first."""
    c = F.col(ts_col)
    return F.coalesce(F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint"),
                      F.lit(-(2**62)))
