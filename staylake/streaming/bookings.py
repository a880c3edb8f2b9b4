"""Streaming upsert of booking changes into a current-bookings table.

Each micro-batch is merged by booking_id into a table parted by day of update: only
the days that the batch touches are rewritten, the newest version per booking wins
(update time, then status text), and the merge is published atomically.  Merging
a batch again gives the same table, so re-delivery after a restart does no harm.
``publish`` merges the days into the one table that readers use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.plans.incremental import arrival_table, publish_current, upsert_latest
from staylake.sources.store import TableStore
from staylake.streaming.runner import run_foreach_batch

RANK = ["updated_at", "booking_status"]


class BookingUpsertJob:
    def __init__(self, spark: SparkSession, root: str, days: int = 1):
        self.root = root.rstrip("/")
        self.table = arrival_table(spark, f"{self.root}/changes", ["booking_id"], days)
        self.store = TableStore(spark, f"{self.root}/published")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        upsert_latest(self.table, batch, RANK)

    def run(self, stream: DataFrame, checkpoint: str | None = None):
        return run_foreach_batch(stream, self.handle, checkpoint or f"{self.root}/_checkpoint")

    def publish(self) -> DataFrame:
        """Write the current row of every booking, in place of the last published table."""
        return publish_current(self.table, self.store, "bookings", RANK)
