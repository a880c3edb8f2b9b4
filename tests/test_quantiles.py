"""Exact quantiles against Spark's percentile, on small
rows with a heavily repeated value, a single-row group and extreme magnitudes."""

import random

import pytest
from pyspark.sql import functions as F

from staylake.operators.quantiles import exact_quantiles

QS = [0.25, 0.5, 0.75]


def _data(spark):
    rnd = random.Random(5)
    rows = [("hot", 42.0)] * 300 + [("hot", rnd.uniform(0, 100)) for _ in range(200)]
    rows += [("one", 7.0), ("wide", 1e-300), ("wide", 1e300), ("wide", -5.0), ("wide", 0.0)]
    rows += [("ints", float(i * i % 97)) for i in range(1000)]
    return spark.createDataFrame(rows, "g string, v double")


def _expected(df):
    return {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", QS).alias("q")).collect()}


@pytest.mark.parametrize("resolution", [1, 30, 4096])
def test_any_resolution_matches_percentile(spark, resolution):
    df = _data(spark)
    got = {r.g: r.q for r in exact_quantiles(df, ["g"], "v", QS, resolution).collect()}
    assert got == _expected(df)


def test_extreme_and_infinite_values(spark):
    vals = [float("-inf"), -1e308, -1.0, 0.0, 2.0, 3.5, 1e308, 1e308, float("inf")] + [1.0] * 20
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    qs = [0.0, 0.1, 0.5, 0.9, 1.0]
    want = df.groupBy("g").agg(F.percentile("v", qs).alias("q")).collect()[0].q
    got = exact_quantiles(df, ["g"], "v", qs, resolution=1).collect()[0].q
    assert got == want
