"""Layers that take in one extract after another instead of being rebuilt.

Raw and curated tables lie in parts, one for each extract, so a new extract adds a part
and leaves the others alone.  KPI tables come from stored sums, such as the revenue of
each listing and week, to which only the sums of the new rows are added.  Repeat
customers are no sum: they are worked out again for the users in the extract.

Every table is replaced at once, and all KPI tables and sums together.  An extract is
archived last; one that is archived is not taken in again, and one that was stopped
halfway is completed by loading it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import iso_week
from staylake.operators.cleaning import curate_table, raw_table
from staylake.plans import kpis
from staylake.plans.layers import StageError, each_table
from staylake.schemas import SOURCE_COLUMNS, SOURCE_TABLES
from staylake.sources.store import BucketedTable, TableStore, new_snapshot_id

# When a row was written; rows equal in all columns were written at the same time.
ARRIVALS = {"apartments": "last_modified_timestamp", "bookings": "updated_at", "user_viewing": "ingested_at"}

# Stored sums: the curated table they come from, and how.  Columns other than GROUPS are added up.
SUMS = {
    "listing_prices": ("apartments", kpis.listing_prices),
    "checkin_months": ("bookings", kpis.checkin_months),
    "listing_weeks": ("bookings", kpis.listing_weeks),
    "listing_revenue": ("bookings", kpis.revenue_by_listing_week),
    "stay_lengths": ("bookings", kpis.stay_lengths),
    "user_weeks": ("bookings", kpis.bookings_per_user),
    "user_days": ("bookings", kpis.user_days),
}
GROUPS = ("week", "month", "apartment_id", "user_id", "booking_date")


def added_up(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Two tables of sums as one, in the types of ``new``; null adds nothing."""
    keys = [c for c in new.columns if c in GROUPS]
    sums = [F.sum(f.name).try_cast(f.dataType).alias(f.name) for f in new.schema if f.name not in keys]
    return stored.unionByName(new).groupBy(keys).agg(*sums)


def row_changes(now: DataFrame, before: DataFrame) -> tuple[int, int]:
    """Rows of ``now`` that ``before`` lacks, and the reverse; each repeat counts and null equals null."""
    both = now.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    n = F.col("_n")
    added, removed = (both.groupBy(now.columns).agg(F.sum(n).alias("_n"))
                      .agg(F.sum(F.greatest(n, F.lit(0))), F.sum(F.greatest(-n, F.lit(0)))).first())
    return added or 0, removed or 0


class UpdatedLayers:
    """Archive, raw, curated and presentation tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.archive, self.raw, self.curated = (
            {t: BucketedTable(spark, f"{root.rstrip('/')}/{layer}/{t}", [], bucket_expr=F.col("extract")) for t in SOURCE_TABLES}
            for layer in ("archive", "raw", "curated"))
        self.presentation = TableStore(spark, f"{root.rstrip('/')}/presentation")

    def _archived(self, table: str) -> list[int]:
        return ((self.archive[table].latest_manifest() or {}).get("note") or {}).get("extracts", [])

    def load(self, extract: int, sources: dict[str, DataFrame]) -> None:
        """Take in the extract of this number, a table of which may be absent or empty.

        A load that was stopped must be repeated with the same rows before the next one.
        """
        if all(extract in self._archived(t) for t in SOURCE_TABLES):
            return
        empty = {t: ", ".join(f"{c} {kind}" for c, kind in SOURCE_COLUMNS[t]) for t in SOURCE_TABLES if t not in sources}
        rows = sources | {t: self.spark.createDataFrame([], schema) for t, schema in empty.items()}
        number = F.lit(extract).alias("extract")

        def build(table: str) -> None:
            self.raw[table].replace_buckets(raw_table(rows[table], table).select("*", number), [extract])
            new = curate_table(self._unknown(table, rows[table], extract), table)
            self.curated[table].replace_buckets(new.select("*", number), [extract])

        def archive(table: str) -> None:
            known = sorted({*self._archived(table), extract})
            self.archive[table].replace_buckets(rows[table].select("*", number), [extract], {"extracts": known})

        self._each("layers", build)
        self._update_kpis(extract)
        self._each("archive", archive)

    @staticmethod
    def _each(stage: str, work: Callable[[str], None]) -> None:
        _, failures = each_table(SOURCE_TABLES, work)
        if failures:
            raise StageError(stage, failures, [])

    def _unknown(self, table: str, rows: DataFrame, extract: int) -> DataFrame:
        """The rows that no other extract has; only archived rows of the same arrival times are compared."""
        others = [e for e in self._archived(table) if e != extract]
        if not others:
            return rows
        archived = self.archive[table].read(others).drop("extract")
        if table in ARRIVALS:
            arrival = F.col(ARRIVALS[table])
            first, last, undated = rows.agg(F.min(arrival).cast("string"), F.max(arrival).cast("string"), F.count_if(arrival.isNull())).first()
            kind = rows.schema[ARRIVALS[table]].dataType
            same = arrival.between(F.lit(first).cast(kind), F.lit(last).cast(kind))
            archived = archived.where(same | arrival.isNull() if undated else same)
        elif rows.isEmpty():
            return rows
        return rows.subtract(archived)

    def _update_kpis(self, extract: int) -> None:
        """Add the curated rows of one extract to the stored sums, and publish them with the KPI tables."""
        store = self.presentation
        taken = [r[0] for r in store.read("extracts").collect()] if store.exists("extracts") else []
        if extract in taken:
            return
        snapshot = new_snapshot_id()

        def staged(name: str, rows: DataFrame) -> DataFrame:
            store.stage(name, rows, snapshot=snapshot)
            return self.spark.read.parquet(store.snapshot_path(name, snapshot))

        def add(name: str) -> tuple[str, DataFrame]:
            table, summed = SUMS[name]
            new = summed(self.curated[table].read([extract]))
            return name, staged(name, added_up(store.read(name), new) if taken else new)

        found, failures = each_table(SUMS, add)
        if failures:
            raise StageError("sums", failures, [])
        sums = dict(found)
        days = sums["user_days"].where("user_id is not null and booking_date is not null")
        users = self.curated["bookings"].read([extract]).select("user_id").distinct()
        if taken:
            days = days.join(users, "user_id", "left_semi")
        repeats = kpis.repeat_days(days).select("user_id", iso_week("booking_date").alias("week")).distinct()
        if taken:
            repeats = repeats.unionByName(store.read("repeat_weeks").join(users, "user_id", "left_anti"))
        repeats = staged("repeat_weeks", repeats)
        figures = {
            "average_listing_price": kpis.mean_per_week(sums["listing_prices"], "average_listing_price"),
            "occupancy_rate": kpis.occupancy_of_months(sums["checkin_months"]),
            "popular_cities": kpis.cities_of_listings(sums["listing_weeks"], self.curated["apartment_attributes"].read()),
            "top_listings": kpis.ranked_revenue(sums["listing_revenue"]),
            "bookings_per_user": sums["user_weeks"].orderBy(F.col("user_id").asc_nulls_first()),
            "avg_booking_duration": kpis.mean_per_week(sums["stay_lengths"], "avg_booking_duration").orderBy(F.col("week").asc_nulls_first()),
            "repeat_customers": kpis.repeat_users_per_week(repeats),
            "extracts": self.spark.createDataFrame([(e,) for e in [*taken, extract]], "extract int"),
        }
        _, failures = each_table(figures, lambda name: store.stage(name, figures[name], snapshot=snapshot))
        if failures:
            raise StageError("presentation", failures, [])
        store.commit(snapshot)

    def state(self) -> dict[tuple[str, str], object]:
        """What each table consists of at present, for ``changes_since``."""
        parts = {(layer, t): (table.latest_manifest() or {"buckets": {}})["buckets"]
                 for layer, tables in (("raw", self.raw), ("curated", self.curated)) for t, table in tables.items()}
        return parts | {("presentation", t): self.presentation.current_path(t) for t in kpis.KPI_NAMES}

    def changes_since(self, state: dict[tuple[str, str], object]) -> list[tuple[str, str, int, int, int]]:
        """``(layer, table, rows, rows added, rows removed)`` of every table since an earlier state."""
        def compare(key: tuple[str, str]) -> tuple[str, str, int, int, int]:
            layer, name = key
            if layer == "presentation":
                now = self.presentation.read(name)
                before = self.spark.read.parquet(state[key]) if state[key] else now.limit(0)
                return *key, now.count(), *row_changes(now, before)
            table = getattr(self, layer)[name]
            changed = table.changed_since(state[key])
            if not any(str(part) in state[key] for part in changed):
                return *key, table.read().count(), table.read(changed).count(), 0  # new parts only add rows
            return *key, table.read().count(), *row_changes(table.read(changed), table.read(changed, state[key]))

        report, failures = each_table(state, compare)
        if failures:
            raise StageError("comparison", {"/".join(k): e for k, e in failures.items()}, [])
        return report
