"""A folder of named tables with atomic replacement.

Each write of a table goes to a new snapshot folder, ``<root>/<table>/<snapshot>``,
and becomes visible only when a commit marker ``<root>/_commits/<snapshot>`` is
created afterwards.  Readers take the newest committed snapshot, so:

* a rerun replaces a table instead of appending to it;
* a job stopped mid-write leaves the previous snapshot in force;
* tables staged under one snapshot id share its marker and appear together.

Nothing is ever deleted: superseded snapshots stay until the operator's own
retention policy removes them.  Paths go through the Hadoop FileSystem API, so
the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Stored tables are written once and kept, so they are packed more tightly than Spark's default.
STORED = {"compression": "zstd"}


def new_snapshot_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables under one root folder, each a series of committed snapshots."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths ---------------------------------------------------------------
    def _names(self, folder: str) -> set[str]:
        path = self._Path(f"{self.root}/{folder}")
        return {s.getPath().getName() for s in self._fs.listStatus(path)} if self._fs.exists(path) else set()

    def snapshot_path(self, table: str, snapshot: str) -> str:
        return f"{self.root}/{table}/{snapshot}"

    def snapshots(self, table: str) -> list[str]:
        """Committed snapshot ids of ``table``, oldest first."""
        return sorted(self._names(table) & self._names("_commits"))

    def current_path(self, table: str) -> str | None:
        snaps = self.snapshots(table)
        return self.snapshot_path(table, snaps[-1]) if snaps else None

    def exists(self, table: str) -> bool:
        return bool(self.snapshots(table))

    def tables(self) -> list[str]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(root)
                      if s.isDirectory() and s.getPath().getName() != "_commits" and self.exists(s.getPath().getName()))

    # -- writing ---------------------------------------------------------------
    def stage(self, table: str, df: DataFrame,
              writer: Callable[[DataFrame, str], None] | None = None, snapshot: str | None = None) -> str:
        """Write ``df`` into a not yet visible snapshot, a new one unless given; returns its id."""
        snap = snapshot or new_snapshot_id()
        path = self.snapshot_path(table, snap)
        if writer is None:
            df.write.mode("errorifexists").format(self.fmt).options(**STORED if self.fmt == "parquet" else {}).save(path)
        else:
            writer(df, path)
        return snap

    def commit(self, snapshot: str) -> None:
        """Make a staged snapshot the current one of every table that has it."""
        marker = self._Path(f"{self.root}/_commits/{snapshot}")
        self._fs.mkdirs(marker.getParent())
        self._fs.create(marker, False).close()

    def write(self, table: str, df: DataFrame,
              writer: Callable[[DataFrame, str], None] | None = None) -> str:
        snap = self.stage(table, df, writer)
        self.commit(snap)
        return snap

    def write_group(self, frames: dict[str, DataFrame]) -> str:
        """Write several tables so that either all new snapshots appear or none."""
        snap = new_snapshot_id()
        for table, df in frames.items():
            self.stage(table, df, snapshot=snap)
        self.commit(snap)
        return snap

    # -- reading ---------------------------------------------------------------
    def read(self, table: str,
             reader: Callable[[SparkSession, str], DataFrame] | None = None) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"no committed snapshot of {table} under {self.root}")
        if reader is None:
            return self.spark.read.format(self.fmt).load(path)
        return reader(self.spark, path)


class BucketedTable:
    """A keyed table stored in hash buckets, updated bucket by bucket.

    Rows live in ``<root>/data/<snapshot>/__bucket=<k>/``.  A snapshot's manifest,
    ``<root>/_manifests/<snapshot>.json``, maps every bucket to the data folder
    that currently holds it.  An
    update rewrites only the buckets its rows touch and then publishes one new
    manifest, so readers see the old table or the new one, never a mix, and
    the untouched buckets are not copied.
    """

    BUCKET = "__bucket"
    # Up to so many touched buckets are written without moving their rows once more.
    FEW = 32

    def __init__(self, spark: SparkSession, root: str, key: list[str], buckets: int = 64,
                 bucket_expr: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.buckets = buckets
        self._bucket_expr = bucket_expr
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._Path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(sc._jsc.hadoopConfiguration())

    def bucket_of(self) -> Column:
        """The bucket of a row: a hash of the key columns modulo the bucket count,
        or the given bucket expression (for example a day number)."""
        if self._bucket_expr is not None:
            return self._bucket_expr.cast("int")
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    # -- manifests ---------------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def latest_manifest(self) -> dict | None:
        d = self._Path(self._manifest_dir())
        if not self._fs.exists(d):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(d))
        if not names:
            return None
        stream = self._fs.open(self._Path(f"{self._manifest_dir()}/{names[-1]}"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _publish(self, manifest: dict, snapshot: str) -> None:
        out = self._fs.create(self._Path(f"{self._manifest_dir()}/{snapshot}.json"), False)
        try:
            out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
        finally:
            out.close()

    def changed_since(self, buckets: dict[str, str]) -> list[int]:
        """The buckets that are now held by another folder than in an earlier manifest's ``buckets``."""
        now = (self.latest_manifest() or {"buckets": {}})["buckets"]
        return sorted(int(k) for k in now.keys() | buckets.keys() if now.get(k) != buckets.get(k))

    # -- reading -----------------------------------------------------------------
    def read(self, only_buckets: list[int] | None = None, buckets: dict[str, str] | None = None) -> DataFrame | None:
        """The current rows (optionally only some buckets), without the bucket column.

        ``buckets`` of an earlier manifest gives the rows of that time instead.
        """
        m = self.latest_manifest()
        if m is not None and buckets is not None:
            m = m | {"buckets": buckets}
        if m is None:
            return None
        wanted = m["buckets"] if only_buckets is None else {
            k: v for k, v in m["buckets"].items() if int(k) in set(only_buckets)}
        paths = [f"{v}/{self.BUCKET}={k}" for k, v in sorted(wanted.items())]
        schema = StructType.fromJson(json.loads(m["schema"]))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- writing -----------------------------------------------------------------
    def replace_buckets(self, rows: DataFrame, touched: list[int], note: dict | None = None) -> None:
        """Publish ``rows`` as the full content of the ``touched`` buckets.

        Every row must belong to a touched bucket.  A touched bucket without rows
        becomes empty.  ``note`` is kept in the manifest; a table derived from
        another notes there what it has taken in, so both never drift apart.
        """
        snapshot = new_snapshot_id()
        data = f"{self.root}/data/{snapshot}"
        old = self.latest_manifest() or {"buckets": {}, "schema": None}
        with_bucket = rows.withColumn(self.BUCKET, self.bucket_of())
        # With few buckets every writer has few files, and the rows stay where they are.  With
        # many, rows of a bucket are brought together, a large one for several writers.
        if len(touched) > self.FEW:
            with_bucket = with_bucket.hint("rebalance", F.col(self.BUCKET))
        with_bucket.write.mode("errorifexists").options(**STORED).partitionBy(self.BUCKET).parquet(data)
        written = {int(s.getPath().getName().split("=")[1])
                   for s in self._fs.listStatus(self._Path(data))
                   if s.getPath().getName().startswith(f"{self.BUCKET}=")}
        buckets = dict(old["buckets"])
        for k in touched:
            if k in written:
                buckets[str(k)] = data
            else:
                buckets.pop(str(k), None)
        stray = written - set(touched)
        if stray:
            raise ValueError(f"rows outside the touched buckets: {sorted(stray)[:5]}")
        self._publish({"buckets": buckets,
                       "schema": old["schema"] or rows.schema.json(),
                       "note": old.get("note") if note is None else note}, snapshot)
