"""A replay of the cancellation model: every month scored by what was known before it.

A version of a booking teaches the models of the months between its own writing and that
of the next version; so a booking canceled in May still counts as standing for the model
of April.  The models of all months are fitted together: each pass over the bookings adds
up gradient and curvature for every month at once, and the next pass starts from the
improved weights.  Only those sums, about a hundred numbers a month, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.operators.evaluation import calibration, ranking_quality
from staylake.operators.ordered import month_bucket, with_neighbor
from staylake.plans.model import FEATURES, booking_features, is_canceled, recorded_views
from staylake.session import checkpoint_root

ALWAYS = 1 << 30


def known_labels(bookings: DataFrame) -> DataFrame:
    """``(booking_id, canceled, since, until)``: the label that a booking has for the models of some months.

    Months are counted from year 0, and ``until`` is the first month no longer meant.
    """
    versions = bookings.select("booking_id", "updated_at", "booking_status").distinct()
    placed = with_neighbor(versions, ["booking_id"], ["updated_at", "booking_status"], "updated_at",
                           month_bucket("updated_at"), "replaced_at")
    until = F.when(F.col("replaced_at").isNull(), ALWAYS).otherwise(month_bucket("replaced_at") + 1)
    return placed.select("booking_id", is_canceled("booking_status").cast("int").alias("canceled"),
                         (month_bucket("updated_at") + 1).alias("since"), until.alias("until")).where(
        "canceled is not null and since < until")


def _sums(rows: DataFrame, months: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    """Per month, summed over the rows its model learns from: gradient and curvature at ``weights``.

    Without weights: the number of rows, of cancellations, and the sums and squares of all features.
    """
    size = 1 + len(FEATURES)
    # A curvature is symmetric, so half of it is enough.
    upper = np.triu_indices(size)
    width = 2 * size if weights is None else size + len(upper[0])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(months), width))
        for batch in batches:
            if batch.empty:
                continue
            since, until = batch["since"].to_numpy(), batch["until"].to_numpy()
            # Rows sorted by ``since`` leave out most months that learn from none of them.
            some = slice(*np.searchsorted(months, [since.min(), until.max()]))
            x = np.column_stack([np.ones(len(batch)), batch[FEATURES].to_numpy(dtype=np.float64)])
            y = batch["canceled"].to_numpy(dtype=np.float64)[:, None]
            learned = ((since[:, None] <= months[some]) & (months[some] < until[:, None])).astype(np.float64)
            if weights is None:
                total[some] += np.hstack([learned.T @ np.hstack([x[:, :1], y, x[:, 1:]]), learned.T @ x[:, 1:] ** 2])
            else:
                chance = 1 / (1 + np.exp(-np.clip(x @ weights[some].T, -500, 500)))
                squares = x[:, upper[0]] * x[:, upper[1]]
                total[some] += np.hstack([(learned * (chance - y)).T @ x, (learned * chance * (1 - chance)).T @ squares])
        yield pd.DataFrame({"month": np.arange(len(months)), "total": list(total)})

    found = rows.select("since", "until", "canceled", *FEATURES).mapInPandas(run, "month int, total array<double>")
    result = np.zeros((len(months), width))
    for row in found.groupBy("month").agg(F.array(*(F.sum(F.get("total", i)) for i in range(width))).alias("total")).collect():
        result[row["month"]] = row["total"]
    if weights is None:
        return result
    curvature = np.zeros((len(months), size, size))
    curvature[:, upper[0], upper[1]] = curvature[:, upper[1], upper[0]] = result[:, size:]
    return np.hstack([result[:, :size], curvature.reshape(len(months), -1)])


def fit_by_month(rows: DataFrame, months: list[int], penalty: float = 0.01, passes: int = 25) -> np.ndarray:
    """Logistic regressions, one for each month: an intercept and a weight per feature.

    Each minimises the mean log loss plus half the ``penalty`` times the squared weights of
    features scaled to unit deviation, over the rows with ``since <= month < until``.  A
    month whose rows all have one label predicts that label, and one without rows one half.
    """
    wanted = np.array(months, dtype=np.int64)
    first = _sums(rows, wanted, None)
    count, canceled = np.maximum(first[:, 0], 1), first[:, 1]
    means, squares = np.split(first[:, 2:] / count[:, None], 2, axis=1)
    spread = np.sqrt(np.maximum(squares - means ** 2, 0) * (count / np.maximum(count - 1, 1))[:, None])
    useful = spread > 1e-9 * np.abs(means)
    scale = np.hstack([np.ones((len(months), 1)), np.where(useful, spread, np.inf)])
    share = np.clip(np.where(first[:, 0] > 0, canceled / count, 0.5), 1e-12, 1 - 1e-12)
    weights = np.zeros((len(months), 1 + len(FEATURES)))
    weights[:, 0] = np.log(share / (1 - share))
    open_months = np.flatnonzero((canceled > 0) & (canceled < first[:, 0]))
    shrink = np.diag([0.0] + [penalty] * len(FEATURES))
    for _ in range(passes):
        if not len(open_months):
            break
        sums = _sums(rows, wanted[open_months], weights[open_months])
        size, unit = weights.shape[1], scale[open_months]
        gradient = sums[:, :size] / unit / count[open_months, None]
        curvature = sums[:, size:].reshape(-1, size, size) / unit[:, :, None] / unit[:, None, :] / count[open_months, None, None]
        scaled = np.where(np.isinf(unit), 0, weights[open_months] * np.where(np.isinf(unit), 0, unit))
        # The tiny diagonal keeps features without any spread at a weight of 0.
        step = np.linalg.solve(curvature + shrink + 1e-12 * np.eye(size), (gradient + scaled @ shrink)[:, :, None])[:, :, 0]
        weights[open_months] -= step / unit
        open_months = open_months[np.abs(step).max(axis=1) > 1e-7]
    return weights


def review_by_month(bookings: DataFrame, views: DataFrame, attributes: DataFrame) -> DataFrame:
    """Bookings, cancellations and the quality of their predicted chances per month of booking.

    The first calendar year only teaches.  Bookings without a date are left out; one without
    a status counts as not canceled.
    """
    checkpoint_root(bookings.sparkSession)
    month = F.col("booking_month")
    features = (booking_features(bookings, recorded_views(views), attributes, recorded=True).where("booking_date is not null")
                .select("booking_id", month_bucket("booking_date").alias("booking_month"),
                        F.coalesce("canceled", F.lit(0.0)).alias("canceled"), *FEATURES).checkpoint())
    months = sorted(r[0] for r in features.select("booking_month").distinct().collect())
    # Months count from 1, so December of a year is 12 times the next year's number.
    year = (month - 1 - F.pmod(month - 1, F.lit(12))) / 12
    judged = [m for m in months if (m - 1) // 12 > (months[0] - 1) // 12]
    rows = (features.drop("canceled").join(known_labels(bookings), "booking_id")
            .withColumn("since", F.greatest("since", month + 1)).where("since < until")
            .sortWithinPartitions("since").checkpoint())
    weights = fit_by_month(rows, judged)
    models = bookings.sparkSession.createDataFrame(
        [(m, *w) for m, w in zip(judged, weights.tolist(), strict=True)],
        "booking_month int, intercept double, " + ", ".join(f"w_{f} double" for f in FEATURES))
    margin: Column = sum((F.col(f"w_{f}") * F.col(f) for f in FEATURES), F.col("intercept"))
    scored = features.join(F.broadcast(models), "booking_month").select(
        year.cast("int").alias("year"), (F.pmod(month - 1, F.lit(12)) + 1).cast("int").alias("month"), "canceled",
        (1 / (1 + F.exp(-margin))).alias("score"))
    keys = ["year", "month"]
    found = calibration(scored, keys, "score", "canceled").join(ranking_quality(scored, keys, "score", "canceled"), keys)
    return found.select(*keys, F.col("n").alias("bookings"), "canceled", (F.col("canceled") / F.col("n")).alias("cancel_rate"),
                        "mean_score", "auc", "calibration_error")
