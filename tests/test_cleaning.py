from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylake.operators.cleaning import (
    apply_schema,
    clean_table,
    curate_table,
    drop_incomplete,
    fill_defaults,
    filter_active,
    incomplete_rows,
)


def test_dedupe_comes_before_fill(spark):
    # Two rows differing only by NULL against 'False' both survive as equal rows.
    df = spark.createDataFrame([(1, None, "Austin"), (1, "False", "Austin"), (1, "False", "Austin")],
                               "id bigint, pets_allowed string, cityname string")
    out = clean_table(df, "apartment_attributes").collect()
    assert sorted(tuple(r) for r in out) == [(1, "False", "Austin"), (1, "False", "Austin")]


def test_drop_incomplete_keeps_nan_and_empty_text(spark):
    df = spark.createDataFrame([(1, float("nan"), ""), (2, None, "a"), (3, 1.0, None)],
                               "id bigint, x double, s string")
    kept = drop_incomplete(df).collect()
    assert [r.id for r in kept] == [1]
    assert sorted(r.id for r in incomplete_rows(df).collect()) == [2, 3]


def test_text_casts(spark):
    df = spark.createDataFrame([("1.5", "1.005", "-122.5", "01"), ("x", "bad", "35.123456785", "1")],
                               "bathrooms string, price string, latitude string, id string")
    out = apply_schema(df, {"bathrooms": "int", "price": "decimal(10,2)", "latitude": "decimal(10,8)",
                            "id": "bigint", "absent": "int"}).collect()
    assert tuple(out[0]) == (1, Decimal("1.01"), None, 1)
    assert tuple(out[1]) == (None, None, Decimal("35.12345679"), 1)


def test_double_casts(spark):
    df = spark.createDataFrame([(float("nan"), -1.7, 1e-5), (float("inf"), 4.0, 99.5)],
                               "bathrooms double, bedrooms double, latitude double")
    out = apply_schema(df, {"bathrooms": "int", "bedrooms": "int", "latitude": "decimal(10,8)"}).collect()
    assert tuple(out[0]) == (None, -1, Decimal("0.00001000"))
    assert tuple(out[1]) == (None, 4, Decimal("99.50000000"))


def test_cleaning_before_typing_keeps_failed_casts(spark):
    # '1' and '01' differ as text, so both rows stay and both type to 1.
    df = spark.createDataFrame([("1", "13/01/2024"), ("01", "13/01/2024")], "booking_id string, booking_date string")
    out = curate_table(df, "bookings").collect()
    assert sorted((r.booking_id, r.booking_date) for r in out) == [(1, None), (1, None)]


def test_timestamp_text_round_trip(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02 03:04:05.123456",), ("bad",)],
                               "updated_at string")
    out = apply_schema(df, {"updated_at": "timestamp_ntz"})
    assert out.schema["updated_at"].dataType.simpleString() == "timestamp_ntz"
    vals = [r[0] for r in out.collect()]
    assert vals[0].microsecond == 0 and vals[1].microsecond == 123456 and vals[2] is None


def test_fill_defaults_requires_column(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError):
        fill_defaults(df, {"pets_allowed": "False"})


def test_flags_do_not_raise_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([("x",), ("1",), (None,), ("yes ",)], "is_active string")
    assert sorted(r.is_active for r in filter_active(df).collect()) == ["1", "yes "]
    assert df.select(F.col("is_active").try_cast("boolean")).count() == 4
