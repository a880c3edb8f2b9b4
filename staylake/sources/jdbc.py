"""Reading operational tables from, and writing layers to, a JDBC database.

A plain JDBC read is one task on one connection.  ``jdbc_scan`` reads in
parallel slices when a numeric or date partition column and its bounds are
given: Spark then issues ``num_partitions`` range queries, one per task.
``jdbc_scan_evenly`` cuts the slices so that each has as many rows.
Credentials come from the caller, never from this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.operators.slices import slice_conditions


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, partition_column: str | None = None,
                 lower_bound: str | int | None = None, upper_bound: str | int | None = None,
                 num_partitions: int | None = None, fetch_size: int = 10000) -> dict[str, str]:
    """Options for ``spark.read.format('jdbc')``; partition options all or none."""
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    parts = (partition_column, lower_bound, upper_bound, num_partitions)
    if any(p is not None for p in parts):
        if any(p is None for p in parts):
            raise ValueError("partition_column, lower_bound, upper_bound and num_partitions go together")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    return opts


def jdbc_scan(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """A whole table read through JDBC, in parallel slices when partition options are given."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **kwargs)).load()


def jdbc_scan_evenly(spark: SparkSession, url: str, table: str, key: str, slices: int = 64, **login) -> DataFrame:
    """A whole table read in slices of nearly equal row count, whatever gaps and clusters its key has.

    The database deals its rows into ``slices`` by their key and returns the greatest key of
    each.  Every slice is then one query and one task; rows without a key come with the first.
    """
    dealt = f"SELECT {key} AS k, ntile({slices}) OVER (ORDER BY {key}) AS part FROM {table} WHERE {key} IS NOT NULL"
    ends = jdbc_scan(spark, url, f"(SELECT max(k) AS cut FROM (SELECT * FROM ({dealt}) dealt) named GROUP BY part) cuts", **login)
    cuts = sorted({r["cut"] for r in ends.collect()})[:-1]
    options = jdbc_options(url, table, **login)
    return spark.read.jdbc(url, table, predicates=slice_conditions(key, cuts),
                           properties={k: v for k, v in options.items() if k not in ("url", "dbtable")})


def jdbc_tables(spark: SparkSession, url: str, keys: dict[str, str], slices: int = 64, **login) -> dict[str, DataFrame]:
    """Whole tables, each read in ``slices`` ranges of its numeric key column.

    ``keys`` maps table names to key columns.  The database is asked for the bounds of
    each key; rows outside them or without a key are read too.  A table without any
    key value is read in one piece.  Where keys have gaps or clusters, ``jdbc_scan_evenly``
    gives slices of the same size instead, at the price of a sort in the database.
    """
    tables = {}
    for table, key in keys.items():
        low, high = jdbc_scan(spark, url, f"(SELECT min({key}) AS low, max({key}) AS high FROM {table}) bounds", **login).first()
        ranges = {} if low is None else {"partition_column": key, "lower_bound": low, "upper_bound": high + 1,
                                         "num_partitions": slices}
        tables[table] = jdbc_scan(spark, url, table, **ranges, **login)
    return tables


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str = "overwrite",
              user: str | None = None, password: str | None = None, driver: str | None = None,
              batch_size: int = 10000) -> None:
    """Write ``df`` to a database table (each task writes its partition in batches)."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    for k, v in (("user", user), ("password", password), ("driver", driver)):
        if v is not None:
            opts[k] = v
    df.write.format("jdbc").mode(mode).options(**opts).save()
