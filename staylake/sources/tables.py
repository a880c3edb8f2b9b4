"""Reading the operational source tables.

Each source table is one Parquet dataset named after the table inside a source
folder.  Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.schemas import SOURCE_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table as a DataFrame."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str,
                names: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """The named source tables, keyed by name."""
    return {n: read_table(spark, source_dir, n) for n in names}
