"""The cancellation model: one scored row per booking, features from earlier days only, a time split, and
held-out predictions calibrated to the held-out cancellation rate."""

from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans.model import FEATURES, booking_features
from staylake.sources.tables import read_table


def test_scores_are_calibrated_on_held_out_bookings(spark, sf001):
    scored = jobs.booking_cancellation_model(spark, sf001).cache()
    assert read_table(spark, sf001, "bookings").select("booking_id").distinct().count() == scored.count()
    stats = {r.split: r for r in scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg("canceled").alias("rate"), F.avg("p_canceled").alias("p"),
        F.min("p_canceled").alias("lo"), F.max("p_canceled").alias("hi")).collect()}
    assert set(stats) == {"train", "test"}
    test = stats["test"]
    assert 0.0 <= test.lo <= test.hi <= 1.0
    assert abs(test.p - test.rate) < 0.05
    assert scored.filter((F.col("split") == "train") & (F.col("booking_date") >= F.lit("2023-07-01").cast("date"))).count() == 0


def test_only_earlier_days_count(spark):
    # Bookings and views made up for the test; the second booking and the last two views come too late.
    bookings = [(1, 7, 3, "05/03/2024", "2024-03-10", "2024-03-12"), (2, 7, 3, "2024-03-06", None, None), (3, None, 3, "bad", None, None)]
    bookings = spark.createDataFrame(bookings, "booking_id long, user_id long, apartment_id long, booking_date string, "
                                               "checkin_date string, checkout_date string").selectExpr(
        "*", "10.0BD total_price", "'canceled' booking_status", "timestamp_ntz'2024-04-01 00:00:00' updated_at")
    views = [(7, 3, "2024-03-04 10:00:00", "True"), (7, 4, "01/03/2024 09:00", "False"), (7, 3, "2024-03-05", "True"),
             (7, 3, "2024-03-07", "True")]
    views = spark.createDataFrame(views, "user_id long, apartment_id long, viewed_at string, is_wishlisted string")
    attributes = spark.createDataFrame([(3, 2, float("nan"))], "id long, bedrooms int, bathrooms double")
    rows = {r.booking_id: tuple(r[f] for f in FEATURES) for r in booking_features(bookings, views, attributes).collect()}
    assert rows == {1: (5, 2, 10, 1, 1, 2, 0, 2, 0), 2: (0, 0, 10, 2, 2, 3, 1, 2, 0), 3: (0, 0, 10, 0, 0, 0, 0, 2, 0)}
