import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylake.functions.dates import (
    iso_date,
    iso_week,
    iso_year,
    parse_date_dayfirst,
    parse_date_strict,
    view_time,
)
from staylake.functions.flags import is_true
from staylake.functions.numeric import to_warehouse_type


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strict_day_first(spark):
    got = _one(spark, parse_date_strict, ["1/2/2024", "31/02/2024", "2024-01-13", " 05/11/2020 ", None, "1/2/2024 10:00"])
    assert got == [dt.date(2024, 2, 1), None, None, dt.date(2020, 11, 5), None, None]


def test_lenient_day_first(spark):
    got = _one(spark, parse_date_dayfirst,
               ["13/01/2024", "2024-01-02", "bad", "1-2-2024", "3.4.2021", "13/01/2024 10:30",
                "13/01/2024 9:05:01", "2024-1-2", "31/02/2021", "00/00/0000", "13/01/2024 25:00", ""])
    assert got == [dt.date(2024, 1, 13), dt.date(2024, 1, 2), None, dt.date(2024, 2, 1),
                   dt.date(2021, 4, 3), dt.date(2024, 1, 13), dt.date(2024, 1, 13),
                   dt.date(2024, 1, 2), None, None, None, None]


def test_iso_only(spark):
    got = _one(spark, iso_date, ["2024-01-02", " 2024-01-02 10:00:00", "2024-01-02T10:00", "2021-13-01",
                                  "02/01/2024", "2024-01-02x", "unknown", None])
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, None, None, None, None]


def test_view_time(spark):
    got = _one(spark, view_time, ["2021-02-03 04:05:06", "2021-02-03", "2021-02-30 10:00:00",
                                   "0000-00-00 00:00:00", "N/A", "10/01/2021 12:00", None])
    assert got == [dt.datetime(2021, 2, 3, 4, 5, 6), dt.datetime(2021, 2, 3), None, None, None, None, None]


def test_iso_week_and_year_merge_years(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 1, 1),), (dt.date(2021, 1, 1),)], "d date")
    rows = df.select(iso_week("d"), iso_year("d")).collect()
    assert [tuple(r) for r in rows] == [(1, 2025), (1, 2024), (53, 2020)]


def test_flag_spellings(spark):
    got = _one(spark, is_true, ["True", "1", "False", "x", None, " yes ", "T", "FALSE", "0", "y"])
    assert got == [True, True, False, False, False, True, True, False, False, True]


def test_landing_times_are_read_in_one_step(spark):
    texts = {"2024-02-29 10:00:00": "2024-02-29 10:00:00", "2024-02-29T10:00:00.25": "2024-02-29 10:00:00.25",
             "2024-12-31 23:59:60": "2025-01-01 00:00:00", "2024-02-30 10:00:00": None, "2024-02-29 24:00:00": None,
             "2024-02-29 10:00": None, "2024-02-29": None}
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", to_warehouse_type(F.col("t"), "timestamp_ntz", StringType()).cast("string").alias("time"))
    assert {r.t: r.time for r in times.collect()} == texts
    assert "regexp_extract" not in times._jdf.queryExecution().optimizedPlan().toString().lower()
