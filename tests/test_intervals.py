"""Covered nights against counting night by night.  All stays are made up for the tests."""

import random
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from staylake.plans import metrics, reviews


def stays(spark, rows):
    return spark.createDataFrame(rows, "booking_id long, apartment_id long, checkin_date date, checkout_date date, booking_status string")


def test_nights_equal_counting_each(spark):
    rng, first = random.Random(6), date(2023, 12, 1)
    rows = [(rng.randint(1, 30), rng.randint(1, 3), first + timedelta(rng.randint(0, 90)), first + timedelta(rng.randint(0, 110)),
             rng.choice(["confirmed", "confirmed", "pending"])) for _ in range(80)] + [(99, 1, None, first, "confirmed"), (99, 1, first, None, "confirmed")]
    rows += rows[:5]
    covered = defaultdict(set)
    for booking, listing, start, end, status in rows:
        if status == "confirmed" and start and end:
            for i in range((end - start).days):
                covered[listing, start + timedelta(i)].add(booking)
    table = stays(spark, rows)
    found = {(r.apartment_id, r.night): r.stays for r in metrics.double_booked_nights(table).collect()}
    assert found == {k: len(v) for k, v in covered.items() if len(v) > 1}
    months = defaultdict(int)
    for listing, night in covered:
        months[listing, night.year, night.month] += 1
    assert {(r.apartment_id, r.year, r.month): r.booked_nights for r in metrics.listing_monthly_occupancy(table).collect()} == months


def test_a_very_long_stay_stays_cheap(spark):
    table = stays(spark, [(i, i % 2, date(1, 1, 1), date(9999, 1, 1), "confirmed") for i in range(1000)] + [(5000, 7, date(2024, 1, 1), date(9999, 1, 1), "confirmed")])
    stretches = metrics.booked_stretches(table).collect()
    assert sorted((r.apartment_id, r.stays) for r in stretches) == [(0, 500), (1, 500), (7, 1)]
    assert metrics.listing_monthly_occupancy(table).agg(F.sum("booked_nights")).first()[0] == sum(
        (r.end - r.start).days for r in stretches)


def test_city_occupancy_is_summed_per_city_at_once(spark):
    # Listing 1 has two spellings of its city; listing 2 is on offer for 30 years.
    table = stays(spark, [(1, 1, date(2024, 1, 30), date(2024, 2, 3), "confirmed"), (2, 2, date(2024, 2, 1), date(2024, 2, 3), "confirmed")])
    attributes = spark.createDataFrame([(1, "Austin"), (1, "austin"), (1, "Austin"), (2, "Austin"), (3, None)], "id long, cityname string")
    periods = spark.createDataFrame([(1, "2024-01-30", "2024-03-01"), (2, "2000-01-01", "2030-01-01")],
                                    "apartment_id long, listed_from string, delisted_on string")
    report = reviews.city_monthly_occupancy(table, attributes, periods)
    found = {(r.cityname, r.year, r.month): (r.listed_nights, r.booked_nights) for r in report.collect()}
    assert found["Austin", 2024, 1] == (33, 2) and found["Austin", 2024, 2] == (58, 4) and found["austin", 2024, 2] == (29, 2)
    assert sum(city == "Austin" for city, _, _ in found) == 360 and len(found) == 362
    # No step keeps a row for each listing and month.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [apartment_id" in line and "month" in line]
