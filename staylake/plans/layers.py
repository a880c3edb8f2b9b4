"""The layered batch jobs: landing -> raw -> curated -> presentation.

* ``extract_source_tables`` snapshots each source table to headered CSV in the
  landing store, skipping empty tables (their previous copy stays current).
* ``build_raw_layer`` types the landing copies without removing a row.
* ``build_curated_layer`` cleans the landing text first, then types it.
* ``build_presentation_layer`` computes the seven KPIs from the curated layer and
  publishes them as one group.
* ``run_all_layers`` runs the four stages in order and stops at the first failure.

Every table is written through ``sources.store.TableStore``, so a rerun replaces
tables and a stopped run leaves the previous tables in force.  Row counts are
taken with ``DataFrame.observe`` during the writes, so no table is scanned twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylake.operators.cleaning import (
    CURATED_APARTMENT_ATTRIBUTES_SQL,
    CURATED_APARTMENTS_SQL,
    CURATED_BOOKINGS_SQL,
    CURATED_USER_VIEWING_SQL,
    curate_table,
    raw_table,
)
from staylake.operators.normalize import repair_dates
from staylake.operators.slices import even_cuts, with_slice
from staylake.plans.kpis import (
    AVERAGE_LISTING_PRICE_SQL,
    AVG_BOOKING_DURATION_SQL,
    BOOKINGS_PER_USER_SQL,
    OCCUPANCY_RATE_SQL,
    POPULAR_CITIES_SQL,
    REPEAT_CUSTOMERS_SQL,
    TOP_LISTINGS_SQL,
    compute_kpis,
)
from staylake.schemas import DATE_COLUMNS, SOURCE_COLUMNS, SOURCE_TABLES
from staylake.sources.csv import read_csv_text, write_csv
from staylake.sources.store import BucketedTable, TableStore, new_snapshot_id


@dataclass
class StageResult:
    table_name: str
    rows_read: int | None
    rows_written: int | None
    status: str


class StageError(RuntimeError):
    """One or more tables of a stage failed; the others were still processed."""

    def __init__(self, stage: str, failures: dict[str, BaseException], results: list[StageResult]):
        names = ", ".join(f"{t}: {type(e).__name__}: {e}" for t, e in failures.items())
        super().__init__(f"{stage} failed for {names}")
        self.failures = failures
        self.results = results


# Tables of a stage are independent, so their Spark jobs are submitted from a few
# threads at once; small tables then do not leave the cluster idle.
STAGE_THREADS = 4


def each_table(names, work) -> tuple[list, dict[str, BaseException]]:
    """Run ``work(name)`` for every table concurrently; results in input order,
    failures collected per table instead of stopping the others."""
    def guarded(name):
        try:
            return name, work(name), None
        except Exception as exc:  # each table is tried; the stage fails afterwards
            return name, None, exc
    with ThreadPoolExecutor(max_workers=STAGE_THREADS) as pool:
        outcomes = list(pool.map(guarded, list(names)))
    results = [r for _, r, e in outcomes if e is None]
    failures = {n: e for n, _, e in outcomes if e is not None}
    return results, failures


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get["rows"])


def extract_source_tables(sources: dict[str, DataFrame], landing: TableStore) -> list[StageResult]:
    """Snapshot each non-empty source table as headered CSV into ``landing``.

    Sources are read in parallel splits (Parquet files, or a partitioned JDBC
    read from ``sources.jdbc``).  An empty table is reported as 'skipped' and its
    previous landing copy stays current.  Every table is tried; the stage raises
    ``StageError`` afterwards if any failed.
    """
    def extract(name: str) -> StageResult:
        df = sources[name]
        if df.isEmpty():
            return StageResult(name, 0, 0, "skipped")
        counted, obs = _counted(df, f"extract_{name}")
        landing.write(name, counted, writer=write_csv)
        n = _rows(obs)
        return StageResult(name, n, n, "written")

    results, failures = each_table(sources, extract)
    if failures:
        raise StageError("extract", failures, results)
    return results


# The columns that the source tables are cut by.
SLICE_KEYS = {"apartments": "id", "apartment_attributes": "id", "bookings": "booking_id", "user_viewing": "user_id"}


def extract_in_slices(sources: dict[str, DataFrame], landing: TableStore, slices: int = 32) -> DataFrame:
    """Land each source table in key ranges of nearly equal row count, and report the rows landed per slice.

    Rows are dealt to writers by slice, and a slice that is large all the same goes to
    several.  Rows without a key belong to the first slice; an empty table has none.
    """
    def extract(name: str) -> DataFrame:
        rows = with_slice(sources[name], SLICE_KEYS[name], even_cuts(sources[name], SLICE_KEYS[name], slices))
        landing.write(name, rows, writer=lambda df, path: df.hint("rebalance", F.col("slice")).write.partitionBy("slice").parquet(path))
        key = F.col(SLICE_KEYS[name]).cast("long")
        landed = landing.spark.read.schema(rows.schema).parquet(landing.current_path(name))
        return landed.groupBy(F.lit(name).alias("table_name"), "slice").agg(
            F.min(key).alias("key_from"), F.max(key).alias("key_to"), F.count("*").alias("row_count"))

    reports, failures = each_table(sources, extract)
    if failures:
        raise StageError("extract", failures, reports)
    return reduce(DataFrame.unionByName, reports)


def _type_landing(landing: TableStore, target: TableStore, stage: str, transform,
                  tables: tuple[str, ...]) -> list[StageResult]:
    def load(name: str) -> StageResult:
        if not landing.exists(name):
            return StageResult(name, None, None, "skipped")
        text, read_obs = _counted(landing.read(name, reader=read_csv_text), f"{stage}_read_{name}")
        out, write_obs = _counted(transform(text, name), f"{stage}_write_{name}")
        target.write(name, out)
        return StageResult(name, _rows(read_obs), _rows(write_obs), "written")

    results, failures = each_table(tables, load)
    if failures:
        raise StageError(stage, failures, results)
    return results


def build_raw_layer(landing: TableStore, raw: TableStore,
                    tables: tuple[str, ...] = SOURCE_TABLES) -> list[StageResult]:
    """Type every landing table into ``raw``; no row is removed or added."""
    return _type_landing(landing, raw, "raw", raw_table, tables)


def raw_history(spark: SparkSession, root: str, table: str) -> BucketedTable:
    """The stored extracts of one table, a part per year of loading."""
    return BucketedTable(spark, f"{root.rstrip('/')}/{table}", [], bucket_expr=F.col("load_year"))


def append_extract(history: BucketedTable, rows: DataFrame, table: str, load_year: int) -> None:
    """Add one extract to a table's raw history, typed like the raw layer.

    Other extracts stay as they are.  Loading one again replaces its own rows, and a
    stopped load leaves the history as it was.
    """
    history.replace_buckets(raw_table(rows, table).withColumn("load_year", F.lit(load_year)), [load_year])


def history_report(histories: dict[str, BucketedTable]) -> DataFrame:
    """Stored rows per table and extract."""
    return reduce(DataFrame.unionByName, (
        history.read().groupBy(F.lit(name).alias("table_name"), "load_year").agg(F.count("*").alias("row_count"))
        for name, history in histories.items()))


def build_curated_layer(landing: TableStore, curated: TableStore,
                        tables: tuple[str, ...] = SOURCE_TABLES) -> list[StageResult]:
    """Clean the landing text (de-duplicate, fill, drop incomplete), then type it."""
    return _type_landing(landing, curated, "curated", curate_table, tables)


def empty_curated(spark: SparkSession, table: str) -> DataFrame:
    """The curated table of a source that has never had a row."""
    return curate_table(spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in SOURCE_COLUMNS[table])), table)


def build_presentation_layer(curated: TableStore, presentation: TableStore) -> list[StageResult]:
    """Compute the seven KPIs from the curated layer and publish them together.

    All seven tables are written first and then appear with one commit, so a failure
    or a stop at any point leaves all previous presentation tables in force.
    """
    frames = {t: curated.read(t) if curated.exists(t) else empty_curated(curated.spark, t) for t in SOURCE_TABLES}
    kpi_frames = compute_kpis(frames)
    counted = {t: _counted(df, f"kpi_{t}") for t, df in kpi_frames.items()}
    snapshot = new_snapshot_id()
    _, failures = each_table(counted, lambda t: presentation.stage(t, counted[t][0], snapshot=snapshot))
    if failures:
        raise StageError("presentation", failures, [])
    presentation.commit(snapshot)
    return [StageResult(t, None, _rows(obs), "written") for t, (_, obs) in counted.items()]


@dataclass
class Warehouse:
    """The four stores of one warehouse root folder."""

    landing: TableStore
    raw: TableStore
    curated: TableStore
    presentation: TableStore

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        r = root.rstrip("/")
        return cls(TableStore(spark, f"{r}/landing"), TableStore(spark, f"{r}/raw"),
                   TableStore(spark, f"{r}/curated"), TableStore(spark, f"{r}/presentation"))


def run_all_layers(sources: dict[str, DataFrame], warehouse: Warehouse) -> list[tuple[str, str, int]]:
    """Extract, raw, curated and presentation stages in order.

    A stage starts only after the previous one succeeded.  A restart simply runs
    again: every stage replaces its tables, so the result is that of one run.
    Returns (layer, table_name, row_count) for every table written.
    """
    report: list[tuple[str, str, int]] = []
    for r in extract_source_tables(sources, warehouse.landing):
        report.append(("landing", r.table_name, r.rows_written))
    for layer, results in (("raw", build_raw_layer(warehouse.landing, warehouse.raw)),
                           ("curated", build_curated_layer(warehouse.landing, warehouse.curated))):
        report.extend((layer, r.table_name, r.rows_written) for r in results if r.status == "written")
    for r in build_presentation_layer(warehouse.curated, warehouse.presentation):
        report.append(("presentation", r.table_name, r.rows_written))
    return report


def repair_source_dates(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The source tables with day-first date text rewritten, so that the layers can read it."""
    return {name: repair_dates(df, DATE_COLUMNS[name], strict=name == "apartments") if name in DATE_COLUMNS else df
            for name, df in sources.items()}


def null_date_report(warehouse: Warehouse) -> DataFrame:
    """Rows, and nulls in all date columns together, of each typed table of the warehouse."""
    parts = []
    for layer in ("raw", "curated", "presentation"):
        store = getattr(warehouse, layer)
        for name in store.tables():
            table = store.read(name)
            nulls = [F.count_if(F.col(c).isNull()) for c, kind in table.dtypes if kind == "date"]
            parts.append(table.agg(F.count("*").alias("row_count"), sum(nulls, F.lit(0)).cast("long").alias("null_dates"))
                         .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", "null_dates"))
    return reduce(DataFrame.unionByName, parts)


def stage_report(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """The per-table results of a stage as a DataFrame (table_name, rows_read, rows_written)."""
    return spark.createDataFrame(
        [(r.table_name, r.rows_read, r.rows_written) for r in results if r.status == "written"],
        "table_name string, rows_read bigint, rows_written bigint")


# Equivalent SQL (DuckDB dialect) over views named after the source tables.
def _landing_text_sql(source: str) -> str:
    return f"""
SELECT CAST(booking_id AS VARCHAR) AS booking_id, CAST(user_id AS VARCHAR) AS user_id,
       CAST(apartment_id AS VARCHAR) AS apartment_id, booking_date, checkin_date, checkout_date,
       CAST(total_price AS VARCHAR) AS total_price, booking_status,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM ({source}) s
"""


LANDING_BOOKINGS_TEXT_SQL = _landing_text_sql("SELECT * FROM bookings")

EXTRACT_SOURCE_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CASE WHEN count(*) > 0 THEN 'written' ELSE 'skipped' END AS status FROM {t}" for t in SOURCE_TABLES)

BUILD_RAW_LAYER_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM {t}" for t in SOURCE_TABLES)

_CURATED_SQL = {"apartments": CURATED_APARTMENTS_SQL, "apartment_attributes": CURATED_APARTMENT_ATTRIBUTES_SQL,
                "bookings": CURATED_BOOKINGS_SQL, "user_viewing": CURATED_USER_VIEWING_SQL}

BUILD_CURATED_LAYER_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM ({_CURATED_SQL[t]}) c) AS rows_written" for t in SOURCE_TABLES)

_KPI_SQL = {"average_listing_price": AVERAGE_LISTING_PRICE_SQL, "occupancy_rate": OCCUPANCY_RATE_SQL,
            "popular_cities": POPULAR_CITIES_SQL, "top_listings": TOP_LISTINGS_SQL,
            "bookings_per_user": BOOKINGS_PER_USER_SQL, "avg_booking_duration": AVG_BOOKING_DURATION_SQL,
            "repeat_customers": REPEAT_CUSTOMERS_SQL}

BUILD_PRESENTATION_LAYER_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM ({sql}) k) AS row_count" for t, sql in _KPI_SQL.items())

RUN_ALL_LAYERS_SQL = f"""
SELECT 'landing' AS layer, table_name, row_count FROM ({EXTRACT_SOURCE_TABLES_SQL}) e WHERE row_count > 0
UNION ALL SELECT 'raw', table_name, rows_written FROM ({BUILD_RAW_LAYER_SQL}) r WHERE rows_read > 0
UNION ALL SELECT 'curated', table_name, rows_written FROM ({BUILD_CURATED_LAYER_SQL}) c WHERE rows_read > 0
UNION ALL SELECT 'presentation', table_name, row_count FROM ({BUILD_PRESENTATION_LAYER_SQL}) p
"""
