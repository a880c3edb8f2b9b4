from decimal import Decimal

import pytest

from staylake.operators.cleaning import curate_table
from staylake.plans import kpis

APARTMENTS = [
    (1, Decimal("100.00"), "2024-01-01", "True"),
    (2, Decimal("100.01"), "2024-12-30", "True"),
    (3, Decimal("900.00"), "2024-01-02", "False"),
    (4, Decimal("80.00"), "2021-01-01", "True"),
]
ATTRIBUTES = [(1, "Austin", None), (2, "Boston", None)]
BOOKINGS = [
    (1, 10, 1, "2024-01-01", "2024-01-10", "2024-01-13", Decimal("300.00"), "confirmed"),
    (2, 10, 1, "2024-01-31", "2024-02-05", "2024-02-01", Decimal("400.00"), "confirmed"),
    (3, 10, 2, "2024-03-02", "2024-03-10", "2024-03-12", Decimal("200.00"), "canceled"),
    (4, 20, 2, "2024-01-02", "2024-01-20", "2024-01-22", Decimal("150.50"), "confirmed"),
    (5, 20, 2, "2024-01-02", "2024-01-25", "2024-01-26", Decimal("99.50"), "pending"),
    (6, 30, 1, "2024-12-30", "2025-01-05", "2025-01-07", Decimal("100.00"), "confirmed"),
    (7, 40, 99, "2021-01-01", "2021-02-01", "2021-02-02", Decimal("50.00"), "Confirmed"),
]


@pytest.fixture(scope="module")
def curated(spark):
    a = spark.createDataFrame(APARTMENTS, "id bigint, price decimal(10,2), listing_created_on string, is_active string")
    at = spark.createDataFrame(ATTRIBUTES, "id bigint, cityname string, pets_allowed string")
    b = spark.createDataFrame(BOOKINGS, "booking_id bigint, user_id bigint, apartment_id bigint, booking_date string,"
                                        " checkin_date string, checkout_date string, total_price decimal(10,2),"
                                        " booking_status string")
    return {"apartments": curate_table(a, "apartments"),
            "apartment_attributes": curate_table(at, "apartment_attributes"),
            "bookings": curate_table(b, "bookings")}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_average_listing_price(curated):
    assert _rows(kpis.average_listing_price(curated["apartments"])) == [(1, Decimal("100.01")), (53, Decimal("80.00"))]


def test_occupancy_rate_order_and_values(curated):
    rows = [tuple(r) for r in kpis.occupancy_rate(curated["bookings"]).collect()]
    assert [m for m, _ in rows] == [1, 2, 3]
    assert [round(v, 6) for _, v in rows] == [round(4 / 30 * 100, 6), round(2 / 30 * 100, 6), round(1 / 30 * 100, 6)]


def test_popular_cities(curated):
    rows = [tuple(r) for r in kpis.popular_cities(curated["bookings"], curated["apartment_attributes"]).collect()]
    assert sorted(rows) == [("Austin", 1, 2), ("Austin", 5, 1), ("Boston", 1, 2), ("Boston", 9, 1)]
    assert [r[2] for r in rows] == sorted([r[2] for r in rows], reverse=True)


def test_top_listings(curated):
    rows = [tuple(r) for r in kpis.top_listings(curated["bookings"]).collect()]
    assert sorted(rows) == [(1, 1, Decimal("400.00")), (1, 5, Decimal("400.00")), (2, 1, Decimal("150.50"))]
    assert rows[-1] == (2, 1, Decimal("150.50"))


def test_bookings_per_user(curated):
    rows = [tuple(r) for r in kpis.bookings_per_user(curated["bookings"]).collect()]
    assert sorted(rows) == [(10, 1, 1), (10, 5, 1), (10, 9, 1), (20, 1, 2), (30, 1, 1), (40, 53, 1)]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)


def test_avg_booking_duration(curated):
    assert [tuple(r) for r in kpis.avg_booking_duration(curated["bookings"]).collect()] == [
        (1, Decimal("2.33")), (5, Decimal("4.00"))]


def test_repeat_customers(curated):
    assert [tuple(r) for r in kpis.repeat_customers(curated["bookings"]).collect()] == [(1, 2)]


def test_revenue_overflow_is_null(spark):
    b = spark.createDataFrame(
        [(1, 1, 7, "2024-01-01", Decimal("99999999.99"), "confirmed"),
         (2, 1, 7, "2024-01-02", Decimal("0.01"), "confirmed"),
         (3, 1, 8, "2024-01-02", Decimal("-5.00"), "confirmed")],
        "booking_id bigint, user_id bigint, apartment_id bigint, booking_date string, total_price decimal(10,2),"
        " booking_status string")
    rows = [tuple(r) for r in kpis.top_listings(curate_table(b, "bookings")).collect()]
    assert rows == [(8, 1, Decimal("-5.00")), (7, 1, None)]
