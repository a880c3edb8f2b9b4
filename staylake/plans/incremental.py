"""Incremental maintenance of stored tables: bookings, revenue and price history.

Both operations rewrite only the parts of a table that a batch touches and publish
the result atomically, so a stopped merge leaves the previous table in force.
Tables made by ``arrival_table`` are parted by update time: new rows touch the last
part or two, however large the table and whatever their keys.  Merging the same rows
again, in any batch, changes nothing: what is stored decides, not a batch's name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import arrival_period, iso_week
from staylake.operators.versions import latest_version, price_history
from staylake.schemas import CONFIRMED
from staylake.sources.store import BucketedTable, TableStore


def arrival_table(spark: SparkSession, root: str, key: Sequence[str], days: int = 1,
                  time_column: str = "updated_at") -> BucketedTable:
    """A keyed table with one part for every ``days`` days of update time."""
    return BucketedTable(spark, root, list(key), bucket_expr=arrival_period(time_column, days))


def _touched(table: BucketedTable, batch: DataFrame) -> list[int]:
    # One small integer per touched part reaches the driver.
    return sorted(r[0] for r in batch.select(table.bucket_of().alias("b")).distinct().collect())


def upsert_latest(table: BucketedTable, batch: DataFrame, rank_cols: Sequence[str]) -> None:
    """Merge ``batch`` into ``table`` by its single key column.

    For every key in the batch the stored row and the batch rows of the same part
    compete; the one ranking highest by ``rank_cols`` (NULL lowest) wins, so an older
    version never overwrites a newer one and keys are never deleted.  In a table parted
    by update time a key may have a row in several parts; ``current_rows`` picks its last.
    """
    (key,) = table.key
    touched = _touched(table, batch)
    stored = table.read(only_buckets=touched)
    combined = batch if stored is None else stored.unionByName(batch)
    table.replace_buckets(latest_version(combined, key, rank_cols), touched)


def current_rows(table: BucketedTable, rank_cols: Sequence[str]) -> DataFrame:
    """The winning row of every key over all parts of ``table``."""
    return latest_version(table.read(), table.key[0], rank_cols)


def publish_current(table: BucketedTable, store: TableStore, name: str, rank_cols: Sequence[str]) -> DataFrame:
    """Write the winning row of every key in place of the last published table, and return that table."""
    store.write(name, current_rows(table, rank_cols))
    return store.read(name)


def fold_revenue(table: BucketedTable, curated_bookings: DataFrame, status: str = CONFIRMED) -> None:
    """Add the confirmed revenue of newly arrived curated bookings to ``table``.

    The table keeps one narrow row per distinct booking row, so a row that comes again is known and not counted twice.
    ``copies`` is for rows that only differed before they were curated; these
    share their update time and so arrive together.
    """
    rows = curated_bookings.filter(F.col("booking_status") == status)
    delta = rows.groupBy(
        "apartment_id", iso_week("booking_date").alias("week"), "booking_id", "updated_at",
        F.xxhash64(*curated_bookings.columns).alias("row"), F.col("total_price").alias("price"),
    ).agg(F.count("*").alias("copies"))
    touched = _touched(table, delta)
    stored = table.read(only_buckets=touched)
    combined = delta if stored is None else stored.unionByName(delta)
    merged = combined.groupBy([c for c in delta.columns if c != "copies"]).agg(F.max("copies").alias("copies"))
    table.replace_buckets(merged, touched)


def revenue_table_view(table: BucketedTable) -> DataFrame:
    """The stored revenue in the shape of ``kpis.top_listings``."""
    revenue = F.sum((F.col("price") * F.col("copies").cast("decimal(10,0)")).cast("decimal(28,2)"))
    return (table.read().groupBy("apartment_id", "week")
            .agg(revenue.try_cast("decimal(10,2)").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last()))


class RevenueTotals:
    """The stored revenue of every listing and week, moved on by what each batch changes.

    ``rows`` knows the booking rows already counted.  ``totals`` has one row per listing
    and week, and notes which state of ``rows`` it stands for.  An update adds the
    difference between that state and the present one, read only from the parts that
    changed.  So history is not summed again, a repeated batch changes nothing, and an
    update that stopped halfway is made up for by the next.
    """

    def __init__(self, spark: SparkSession, root: str, days: int = 1):
        self.rows = arrival_table(spark, f"{root}/rows", [], days)
        self.totals = BucketedTable(spark, f"{root}/totals", ["apartment_id"])

    def fold(self, curated_bookings: DataFrame) -> None:
        """Take in newly arrived curated bookings."""
        fold_revenue(self.rows, curated_bookings)
        self.update()

    def update(self) -> None:
        """Bring the totals up to the known booking rows."""
        counted = ((self.totals.latest_manifest() or {}).get("note") or {}).get("rows", {})
        known = self.rows.latest_manifest()["buckets"]
        parts = self.rows.changed_since(counted)
        if not parts:
            return
        change = _revenue(self.rows.read(parts), 1).union(_revenue(self.rows.read(parts, counted), -1))
        change = _summed(change).where("bookings <> 0 or priced <> 0 or revenue <> 0").persist()
        try:
            touched = _touched(self.totals, change)
            stored = self.totals.read(touched)
            merged = change if stored is None else _summed(stored.unionByName(change))
            self.totals.replace_buckets(merged.where("bookings > 0"), touched, {"rows": known})
        finally:
            change.unpersist()

    def read(self) -> DataFrame:
        """The stored totals in the shape of ``kpis.top_listings``."""
        total = F.when(F.col("priced") > 0, F.col("revenue")).try_cast("decimal(10,2)")
        return (self.totals.read().select("apartment_id", "week", total.alias("total_revenue"))
                .orderBy(F.col("total_revenue").desc_nulls_last()))


def _revenue(rows: DataFrame, sign: int) -> DataFrame:
    copies = F.col("copies") * sign
    return rows.select("apartment_id", "week", (F.coalesce("price", F.lit(0)) * copies.cast("decimal(10,0)")).cast("decimal(28,2)").alias("revenue"),
                       copies.alias("bookings"), F.when(F.col("price").isNotNull(), copies).otherwise(0).alias("priced"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("apartment_id", "week").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                                                    F.sum("bookings").alias("bookings"), F.sum("priced").alias("priced"))


def price_history_table(spark: SparkSession, root: str) -> BucketedTable:
    """A stored history of listing prices, for ``update_price_history``."""
    return BucketedTable(spark, root, ["id"])


def update_price_history(table: BucketedTable, versions: DataFrame) -> None:
    """Put new listing versions into a stored history of validity intervals.

    A newer version closes the open interval of its listing, one that arrives late splits
    the interval it falls into, and a known one changes nothing.  Only the intervals of
    listings in the batch are worked out again, and only their buckets are rewritten.
    """
    new = versions.select("id", "last_modified_timestamp", "price", "is_active").where("last_modified_timestamp is not null")
    touched = _touched(table, new)
    stored = table.read(touched)
    if stored is None:
        table.replace_buckets(price_history(new), touched)
        return
    ids = new.select("id").distinct()
    known = stored.join(ids, "id", "left_semi").select(
        "id", F.col("valid_from").alias("last_modified_timestamp"), "price", "is_active")
    table.replace_buckets(stored.join(ids, "id", "left_anti").unionByName(price_history(known.union(new))), touched)
