"""A cancellation-risk model for bookings, trained with Spark ML.

Each booking becomes one feature row built with
DataFrame joins and aggregates:

* stay features: lead time from booking to check-in, nights, total price;
* viewing behaviour: how often the booker had viewed the listing, how often with it
  on their wishlist, and how much they had browsed overall;
* booker activity: the user's earlier bookings;
* listing features: bedrooms and bathrooms of its first attribute row.

Views and bookings count only from before the day of the booking.  They are summed
per day first, so a heavy viewer adds one row a day.  Every booking is scored: one
without a date or a user has no history, and one without a status teaches nothing.  The label is whether the latest status is a
cancellation ('canceled'/'cancelled', any case or padding).  Training uses the
bookings made before a cut-off date and scoring the rest, so the held-out rows
measure how well the model predicts future bookings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import iso_date, parse_date_dayfirst
from staylake.functions.flags import is_wishlisted
from staylake.operators.versions import rank_key
from staylake.session import checkpoint_root

FEATURES = ["lead_days", "nights", "price", "pair_views", "pair_wishlisted", "user_views",
            "earlier_bookings", "bedrooms", "bathrooms"]


def _history(events: DataFrame, keys: list[str], names: dict[str, str]) -> DataFrame:
    """Sums of the named event counts over all days before each day asked for, of the same keys."""
    before = Window.partitionBy(*keys).orderBy("booking_date").rowsBetween(Window.unboundedPreceding, -1)
    daily = events.groupBy(*keys, "booking_date").agg(*(F.sum(c).alias(c) for c in [*names, "asked"]))
    sums = daily.select(*keys, "booking_date", "asked", *(F.sum(c).over(before).alias(name) for c, name in names.items()))
    return sums.where("asked > 0").drop("asked")


def _day(name: str) -> Column:
    return F.coalesce(iso_date(name), parse_date_dayfirst(name))


def recorded_views(views: DataFrame) -> DataFrame:
    """Views dated by the day on which they were known: late ones count from their arrival."""
    return views.withColumn("viewed_at", F.greatest(_day("viewed_at"), F.to_date("ingested_at")))


def is_canceled(status: str) -> Column:
    """Whether a status text is a cancellation; null for null."""
    return F.lower(F.trim(status)).isin("canceled", "cancelled")


def booking_features(bookings: DataFrame, views: DataFrame, attributes: DataFrame, recorded: bool = False) -> DataFrame:
    """One row per booking id with the model features and the label ``canceled`` (null without a status).

    Price and stay are those of the booking's first version, its date is the earliest that
    a version gives, and the label is from the last.  With ``recorded``, nothing counts that
    was written after the booking's date: a booking first written later has no price and
    stay, and enters its user's history on the day it was written.
    """
    rank = rank_key(["updated_at", "booking_status"])
    first = F.min_by(F.struct("user_id", "apartment_id", "checkin_date", "checkout_date", "total_price"), rank).alias("first")
    last = F.max_by(F.struct("booking_status"), rank).alias("last")
    b = (bookings.groupBy("booking_id").agg(first, last, F.min(_day("booking_date")).alias("booking_date"),
                                            F.to_date(F.min("updated_at")).alias("written"))
         .select("booking_id", "first.*", "last.*", "booking_date", "written"))
    known = F.lit(True) if not recorded else F.col("written") <= F.col("booking_date")
    b = b.select(
        "booking_id", "user_id", "apartment_id", "booking_date", "written",
        F.when(known, F.datediff(_day("checkin_date"), "booking_date")).alias("lead_days"),
        F.when(known, F.datediff(_day("checkout_date"), _day("checkin_date"))).alias("nights"),
        F.when(known, F.col("total_price").cast("double")).alias("price"),
        is_canceled("booking_status").cast("double").alias("canceled"))
    keys = ["user_id", "apartment_id", "booking_date"]
    viewed = F.col("viewed_at") if dict(views.dtypes)["viewed_at"] == "date" else _day("viewed_at")
    seen = views.select("user_id", "apartment_id", viewed.alias("booking_date"), F.lit(1).alias("views"),
                        F.coalesce(is_wishlisted().cast("int"), F.lit(0)).alias("wished"), F.lit(0).alias("booked"), F.lit(0).alias("asked"))
    made = F.greatest("booking_date", "written") if recorded else F.col("booking_date")
    # A booking's own day is an event without a count, so that every booking finds its history.
    events = seen.union(b.select(*keys, F.lit(0), F.lit(0), F.lit(0), F.lit(1))).union(
        b.where("booking_date is not null").select(*keys[:2], made, F.lit(0), F.lit(0), F.lit(1), F.lit(0)))
    checkpoint_root(bookings.sparkSession)
    # Dates are read and events summed per day once, for both histories.
    # Those without a user or a date are left out afterwards, as a filter before would read every date twice.
    events = events.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("views", "wished", "booked", "asked"))).checkpoint().where(
        "user_id is not null and booking_date is not null")
    listing = attributes.groupBy(F.col("id").alias("apartment_id")).agg(
        F.min("bedrooms").alias("bedrooms"), F.min("bathrooms").alias("bathrooms"))
    j = (b.join(_history(events, keys[:2], {"views": "pair_views", "wished": "pair_wishlisted"}), keys, "left")
         .join(_history(events, keys[:1], {"views": "user_views", "booked": "earlier_bookings"}),
               ["user_id", "booking_date"], "left")
         .join(listing, "apartment_id", "left")).drop("written")
    return j.withColumns({c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in FEATURES})


def train_and_score(features: DataFrame, cutoff: str = "2023-07-01") -> DataFrame:
    """Fit a logistic regression on bookings made before ``cutoff`` and score all;
    bookings without a date are not trained on.

    Features are scaled to unit deviation and fitted with Spark ML; scoring then
    applies the fitted coefficients as one column expression
    (``1 / (1 + exp(-(b + sum(w_i * x_i / sd_i))))``), so it runs inside
    whole-stage codegen and the scored plan holds no model object.
    Returns booking_id, booking_date, split ('train'/'test'), canceled and
    p_canceled (the predicted probability of cancellation).
    """
    cut = F.lit(cutoff).cast("date")
    checkpoint_root(features.sparkSession)
    # Fitting reads the features many times, so they are worked out once and kept.
    labeled = (features.select("booking_id", "booking_date", "canceled", *FEATURES)
               .withColumn("split", F.when(F.col("booking_date") < cut, "train").otherwise("test")).checkpoint())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="canceled", maxIter=50, regParam=0.01),
    ])
    fitted = pipeline.fit(labeled.filter((F.col("split") == "train") & F.col("canceled").isNotNull()))
    scaler, lr = fitted.stages[1], fitted.stages[2]
    margin = F.lit(float(lr.intercept))
    for name, w, sd in zip(FEATURES, lr.coefficients.toArray(), scaler.std.toArray()):
        if sd > 0:
            margin = margin + F.lit(float(w / sd)) * F.col(name)
    return labeled.select("booking_id", "booking_date", "split", "canceled",
                          (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("p_canceled"))
