"""The monthly replay of the cancellation model.  Bookings and views are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler

from staylake import jobs
from staylake.operators.evaluation import calibration, ranking_quality
from staylake.plans import model_review
from staylake.plans.model import FEATURES, _history, booking_features, recorded_views

BOOKINGS = ("booking_id long, user_id long, apartment_id long, booking_date string, checkin_date string, checkout_date string, "
            "price double, booking_status string, written string")


def bookings(spark, rows):
    return spark.createDataFrame(rows, BOOKINGS).selectExpr(
        "* except (price, written)", "cast(price as decimal(10,2)) total_price", "cast(written as timestamp_ntz) updated_at")


def test_auc_equals_counting_pairs(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.choice([0.0, 1.0, 0.5, 0.25 + rng.random() / 1e6, round(rng.random(), 2)]), rng.randint(0, 1)) for _ in range(400)]
    rows += [("c", 0.5, 1)]
    scored = spark.createDataFrame(rows, "name string, score double, happened int")
    found = {r.name: r.auc for r in ranking_quality(scored, ["name"], "score", "happened").collect()}
    for name in "ab":
        yes, no = ([s for n, s, h in rows if n == name and h == kind] for kind in (1, 0))
        assert found[name] == pytest.approx(sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no), abs=1e-12)
    assert found["c"] is None


def test_calibration_by_hand(spark):
    rows = [("a", 0.11, 0), ("a", 0.19, 1), ("a", 1.0, 1), ("a", 0.95, 1)]
    (row,) = calibration(spark.createDataFrame(rows, "name string, score double, happened int"), ["name"], "score", "happened").collect()
    assert (row.n, row.happened) == (4, 3)
    assert row.mean_score == pytest.approx(2.25 / 4)
    assert row.calibration_error == pytest.approx((abs(0.30 - 1) + abs(1.95 - 2)) / 4)


def test_models_learn_labels_as_they_were_known(spark):
    rows = [(1, 1, 1, "2020-01-05", None, None, 1.0, "confirmed", "2020-01-05 10:00:00"),
            (1, 1, 1, "2020-01-05", None, None, 1.0, " Cancelled", "2020-03-20 10:00:00"),
            (1, 1, 1, "2020-01-05", None, None, 1.0, " Cancelled", "2020-03-20 10:00:00"),
            (2, 1, 1, "2020-02-05", None, None, 1.0, "pending", "2020-02-05 10:00:00"),
            (2, 1, 1, "2020-02-05", None, None, 1.0, None, "2020-02-25 10:00:00")]
    found = sorted(tuple(r) for r in model_review.known_labels(bookings(spark, rows)).collect())
    start = 2020 * 12
    assert found == [(1, 0, start + 2, start + 4), (1, 1, start + 4, model_review.ALWAYS)]


def test_features_know_nothing_written_later(spark):
    rows = [(1, 7, 3, "2024-03-05", "2024-03-10", "2024-03-12", 10.0, "pending", "2024-03-05 10:00:00"),
            (1, 7, 3, "2024-03-05", "2024-03-20", "2024-03-29", 99.0, "canceled", "2024-03-07 10:00:00"),
            (2, 7, 3, "2024-03-06", "2024-03-10", "2024-03-12", 20.0, "canceled", "2024-03-09 10:00:00"),
            (3, 7, 3, "2024-03-08", None, None, 30.0, "canceled", "2024-03-08 10:00:00")]
    views = spark.sql("""SELECT * FROM VALUES (7L, 3L, '2024-03-01 10:00:00', 'True', timestamp_ntz'2024-03-06 10:00:00'),
                         (7L, 3L, '2024-03-04 10:00:00', 'False', timestamp_ntz'2024-03-04 10:00:09')
                         AS v(user_id, apartment_id, viewed_at, is_wishlisted, ingested_at)""")
    attributes = spark.createDataFrame([(3, 2, 1.0)], "id long, bedrooms int, bathrooms double")
    found = {r.booking_id: tuple(r[f] for f in FEATURES[:7]) for r in booking_features(
        bookings(spark, rows), recorded_views(views), attributes, recorded=True).collect()}
    assert found == {1: (5, 2, 10, 1, 0, 1, 0), 2: (0, 0, 0, 1, 0, 1, 1), 3: (0, 0, 30, 2, 1, 2, 1)}


def test_histories_are_given_for_the_days_asked_for(spark):
    events = spark.sql("SELECT * FROM VALUES (7L, date'2024-01-01', 2L, 0L), (7L, date'2024-01-03', 1L, 1L), (7L, date'2024-01-05', 4L, 0L), "
                       "(8L, date'2024-01-05', 4L, 1L) AS e(user_id, booking_date, views, asked)")
    found = _history(events, ["user_id"], {"views": "user_views"})
    assert sorted((r.user_id, r.booking_date.day, r.user_views) for r in found.collect()) == [(7, 3, 2), (8, 5, None)]


def test_monthly_fits_equal_single_fits(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, len(FEATURES))) * 10.0 ** np.arange(-2, len(FEATURES) - 2) + 3
    x[:, 4] = 1.0  # a feature that never varies
    y = (rng.random(900) < 1 / (1 + np.exp(1 - (x[:, 0] - 3) * 80))).astype(int)
    since, until = rng.integers(0, 5, 900), rng.integers(5, 9, 900)
    rows = [(int(s), int(u), int(c), *map(float, f)) for s, u, c, f in zip(since, until, y, x)]
    table = spark.createDataFrame(rows, "since int, until int, canceled int, " + ", ".join(f"{f} double" for f in FEATURES)).repartition(3).cache()
    fitted = model_review.fit_by_month(table, [2, 6, 50])
    for month, weights in zip([2, 6], fitted):
        stages = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
                                  LogisticRegression(labelCol="canceled", regParam=0.01, maxIter=500, tol=1e-12)]).fit(
            table.where(f"since <= {month} and {month} < until")).stages
        scale = stages[1].std.toArray()
        expected = np.where(scale > 0, stages[2].coefficients.toArray() / np.where(scale > 0, scale, 1), 0)
        assert np.allclose(weights[1:] * scale, expected * scale, atol=1e-4)
        shown = slice(0, 50)
        assert np.allclose(x[shown] @ weights[1:] + weights[0], x[shown] @ expected + stages[2].intercept, atol=1e-3)
    assert not fitted[2].any()


def test_months_after_the_first_year(spark, sf001):
    rows = jobs.cancellation_model_evaluation(spark, sf001).collect()
    assert sorted((r.year, r.month) for r in rows) == [(y, m) for y in range(2020, 2025) for m in range(1, 13)]
    for r in rows:
        assert 0 < r.canceled < r.bookings and 0 <= r.auc <= 1
        assert r.calibration_error >= abs(r.mean_score - r.cancel_rate) - 1e-12
    assert abs(sum(r.mean_score * r.bookings for r in rows) - sum(r.canceled for r in rows)) < 0.05 * sum(r.bookings for r in rows)
