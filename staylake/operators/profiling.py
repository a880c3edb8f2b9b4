"""Column profiles of whole tables, as DataFrames.

Counts of present and missing values are one aggregation per table (partial
aggregates, a single-row final merge).  Numeric and text statistics unpivot the
columns into ``(table, column, value)`` rows and aggregate by column, so every
column's statistics are computed in parallel in one job.

A value is *missing* when it is NULL, or NaN in a floating column; empty text
is a value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType, StringType

from staylake.operators.quantiles import exact_quantiles
from staylake.schemas import SOURCE_COLUMNS

_NUMERIC = (IntegralType, DecimalType, DoubleType, FloatType)


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(t, f.name, i + 1, f.dataType.simpleString())
            for t, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per table and column (every column listed, zeros included)."""
    parts = []
    for t, df in tables.items():
        agg = df.agg(*[F.count_if(_is_missing(df, c)).alias(c) for c in df.columns])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               F.col(f"`{c}`").alias("missing")) for c in df.columns]))
        parts.append(agg.select(F.lit(t).alias("table_name"), stacked.alias("s"))
                     .select("table_name", "s.column_name", "s.missing"))
    return reduce(DataFrame.unionByName, parts)


def columns_with_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``null_counts`` with at least one missing value."""
    return null_counts(tables).filter(F.col("missing") > 0)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: 1-based position, type name and count of present values."""
    return _counted_columns(tables).drop("missing")


def _counted_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """``column_profile`` with the missing values too, from one scan of each table."""
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for t, df in tables.items():
        n = F.count(F.lit(1))
        agg = df.agg(n.alias("__n"), *[F.count_if(_is_missing(df, c)).alias(c) for c in df.columns])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               (F.col("__n") - F.col(f"`{c}`")).alias("present"),
                                               F.col(f"`{c}`").alias("missing"))
                                      for c in df.columns]))
        counts.append(agg.select(F.lit(t).alias("table_name"), stacked.alias("s")).select("table_name", "s.*"))
    present = reduce(DataFrame.unionByName, counts)
    return _inventory(spark, tables).join(present, ["table_name", "column_name"], "inner")


def _numeric_values(tables: dict[str, DataFrame]) -> DataFrame | None:
    parts = []
    for t, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
        if not cols:
            continue
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               F.col(f"`{c}`").cast("double").alias("value"))
                                      for c in cols]))
        parts.append(df.select(F.lit(t).alias("table_name"), stacked.alias("s"))
                     .select("table_name", "s.column_name", "s.value"))
    return reduce(DataFrame.unionByName, parts) if parts else None


def numeric_profile(tables: dict[str, DataFrame], exact: bool = True,
                    accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column.

    Present values only (NULL and NaN skipped).  ``exact`` quartiles interpolate
    linearly at ``q * (count - 1)`` (see ``operators.quantiles``), and no column's
    values are held in one place;
    ``exact=False`` uses one pass of ``percentile_approx`` instead.
    """
    spark = next(iter(tables.values())).sparkSession
    values = _numeric_values(tables)
    cols = [(t, f.name) for t, df in tables.items() for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC)]
    base = spark.createDataFrame(cols, "table_name string, column_name string")
    if values is None:
        return base
    present = values.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    qs = [0.25, 0.5, 0.75]
    keys = ["table_name", "column_name"]
    moments = [F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
               F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max")]
    if exact:
        stats = present.groupBy(*keys).agg(*moments).join(exact_quantiles(present, keys, "value", qs), keys)
    else:
        stats = present.groupBy(*keys).agg(
            *moments, F.percentile_approx("value", qs, accuracy).cast("array<double>").alias("q"))
    return (base.join(stats, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
                    "max"))


def categorical_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """count, distinct values, most frequent value (ties: smallest in code point
    order) and its frequency for every text column.

    Values are counted per (column, value) with a map-side partial aggregate,
    then reduced per column; no column's values are collected in one place.
    """
    spark = next(iter(tables.values())).sparkSession
    parts, cols = [], []
    for t, df in tables.items():
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        cols.extend((t, c) for c in text)
        if not text:
            continue
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value"))
                                      for c in text]))
        parts.append(df.select(F.lit(t).alias("table_name"), stacked.alias("s"))
                     .select("table_name", "s.column_name", "s.value"))
    base = spark.createDataFrame(cols, "table_name string, column_name string")
    if not parts:
        return base
    values = reduce(DataFrame.unionByName, parts).filter(F.col("value").isNotNull())
    freq = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = freq.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))).alias("top"),
        F.max("n").alias("freq"))
    return (base.join(per_col, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    "top", F.col("freq").cast("bigint").alias("freq")))


def profile_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Exploration report: one row per table and column combining the inventory,
    missing counts, numeric summary, text summary (NULL where not applicable) and
    ``preview``: the column's values, as text, in the table's first five rows."""
    inv = _counted_columns(tables)
    num = numeric_profile(tables).drop("count").withColumnsRenamed({
        "min": "num_min", "max": "num_max"})
    cat = categorical_profile(tables).withColumnRenamed("count", "text_count")
    keys = ["table_name", "column_name"]
    return (inv.join(num, keys, "left").join(cat, keys, "left").join(_previews(tables), keys, "left")
            .orderBy("table_name", "position"))


def _previews(tables: dict[str, DataFrame]) -> DataFrame:
    """The first rows of each table, ordered by all columns, as one list of values per column."""
    parts = []
    for name, df in tables.items():
        rows = preview_rows(df, df.columns).agg(F.array_sort(F.collect_list(F.struct(*df.columns))).alias("rows"))
        columns = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col("rows").getField(c).cast("array<string>")
                                     .alias("preview")) for c in df.columns))
        parts.append(rows.select(F.lit(name).alias("table_name"), F.explode(columns).alias("s")).select("table_name", "s.*"))
    return reduce(DataFrame.unionByName, parts)


def preview_rows(df: DataFrame, order: list[str], n: int = 5, tail: bool = False) -> DataFrame:
    """First (or last) ``n`` rows by ``order``, as a bounded top-n."""
    cols = [F.col(c).desc() if tail else F.col(c).asc() for c in order]
    return df.orderBy(*cols).limit(n)


# Equivalent SQL (DuckDB dialect) over views named after the source tables, for
# the source columns listed in ``schemas.SOURCE_COLUMNS``.
def _missing_sql(col: str, kind: str) -> str:
    return f"({col} IS NULL OR isnan({col}))" if kind == "double" else f"{col} IS NULL"


_NUMERIC_KINDS = ("bigint", "int", "double", "decimal(10,2)")


def _null_counts_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
             f"count(*) FILTER (WHERE {_missing_sql(c, k)}) AS missing FROM {t}"
             for t, cols in SOURCE_COLUMNS.items() for c, k in cols]
    return "\nUNION ALL ".join(parts)


def _column_profile_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
             f"'{k}' AS data_type, count(*) FILTER (WHERE NOT ({_missing_sql(c, k)})) AS present FROM {t}"
             for t, cols in SOURCE_COLUMNS.items() for i, (c, k) in enumerate(cols)]
    return "\nUNION ALL ".join(parts)


def _categorical_sql() -> str:
    parts = []
    for t, cols in SOURCE_COLUMNS.items():
        for c, k in cols:
            if k != "string":
                continue
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                f"(SELECT count({c}) FROM {t}) AS count, (SELECT count(DISTINCT {c}) FROM {t}) AS distinct_values, "
                f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top, "
                f"(SELECT count(*) FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq")
    return "\nUNION ALL ".join(parts)


def _numeric_sql() -> str:
    parts = []
    for t, cols in SOURCE_COLUMNS.items():
        for c, k in cols:
            if k not in _NUMERIC_KINDS:
                continue
            v = f"CAST({c} AS DOUBLE)"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(v) AS count, avg(v) AS mean, "
                f"stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, "
                f"quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max "
                f"FROM (SELECT {v} AS v FROM {t}) x WHERE v IS NOT NULL AND NOT isnan(v)")
    return "\nUNION ALL ".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()
COLUMNS_WITH_NULLS_SQL = f"SELECT * FROM ({NULL_COUNTS_SQL}) n WHERE missing > 0"
COLUMN_PROFILE_SQL = _column_profile_sql()
CATEGORICAL_PROFILE_SQL = _categorical_sql()
NUMERIC_PROFILE_SQL = _numeric_sql()
