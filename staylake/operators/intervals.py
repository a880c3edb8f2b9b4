"""How many spans of days cover each day, found from their first and last days alone.

A span costs two rows however long it is.  Rows of the same key and day are summed before
they are ordered, so a busy key has at most a row for each day of the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def covering(spans: DataFrame, keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Disjoint stretches ``(keys, start, end, counts)``, from all spans that cover them.

    A span has ``start`` and ``end`` (exclusive) and adds its ``counts`` to every day
    between.  Stretches where all sums are 0 are left out, as are spans that end before
    they start or lack a date.
    """
    def changes(sign: int, day: str) -> Column:
        return F.struct(F.col(day).alias("start"), *((sign * F.col(c)).cast("long").alias(c) for c in counts))

    turns = (spans.where("start < end").select(*keys, F.inline(F.array(changes(1, "start"), changes(-1, "end"))))
             .groupBy(*keys, "start").agg(*(F.sum(c).alias(c) for c in counts))
             .where(reduce(or_, (F.col(c) != 0 for c in counts))))
    order = Window.partitionBy(*keys).orderBy("start")
    swept = turns.select(*keys, "start", F.lead("start").over(order).alias("end"), *(F.sum(c).over(order).alias(c) for c in counts))
    return swept.where(reduce(or_, (F.col(c) != 0 for c in counts)))


def by_month(stretches: DataFrame) -> DataFrame:
    """The stretches cut at the ends of months, with ``month`` (its first day) and ``days`` instead of start and end."""
    months = stretches.withColumn("month", F.explode(F.expr(
        "sequence(trunc(start, 'month'), trunc(date_sub(end, 1), 'month'), interval 1 month)")))
    days = F.datediff(F.least("end", F.add_months("month", 1)), F.greatest("start", "month"))
    return months.withColumn("days", days.cast("long")).drop("start", "end")
