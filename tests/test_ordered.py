"""The bucketed ordered scans against a brute-force computation in Python,
on small rows with a heavy key, ties, NULL dates and bucket edges."""

import datetime as dt
import random

from pyspark.sql import functions as F

from staylake.operators.ordered import hour_bucket, month_bucket, with_neighbor, with_session_start


def _bookings(seed=7):
    rnd = random.Random(seed)
    rows, bid = [], 0
    for user in range(12):
        n = 60 if user == 0 else rnd.randint(1, 6)  # user 0 is a heavy booker
        for _ in range(n):
            bid += 1
            d = None if rnd.random() < 0.1 else dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 400))
            rows.append((bid, user, d))
    rows.append((bid + 1, 3, rows[-1][2]))  # a same-day tie
    return rows


def test_next_matches_brute_force(spark):
    rows = _bookings()
    df = spark.createDataFrame(rows, "booking_id bigint, user_id bigint, booking_date date")
    got = {r.booking_id: r.nxt for r in with_neighbor(
        df, ["user_id"], ["booking_date", "booking_id"], "booking_date",
        month_bucket("booking_date"), "nxt", "next").collect()}
    want = {}
    for user in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == user),
                     key=lambda r: (r[2] is not None, r[2] or dt.date.min, r[0]))
        for a, b in zip(seq, seq[1:] + [None]):
            want[a[0]] = b[2] if b else None
    assert got == want


def test_previous_matches_brute_force(spark):
    rows = _bookings(11)
    df = spark.createDataFrame(rows, "booking_id bigint, user_id bigint, booking_date date")
    got = {r.booking_id: r.prv for r in with_neighbor(
        df, ["user_id"], ["booking_date", "booking_id"], "booking_id",
        month_bucket("booking_date"), "prv", "prev").collect()}
    want = {}
    for user in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == user),
                     key=lambda r: (r[2] is not None, r[2] or dt.date.min, r[0]))
        for a, b in zip([None] + seq, seq):
            want[b[0]] = a[0] if a else None
    assert got == want


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 3, 1, 23, 0)
    rows = []
    for user in range(6):
        t = base
        for _ in range(200 if user == 0 else 15):  # user 0 is a crawler
            t += dt.timedelta(minutes=rnd.choice([0, 1, 29, 30, 31, 90, 600]))
            rows.append((user, t))
    df = spark.createDataFrame(rows, "user_id bigint, view_time timestamp_ntz")
    gap = F.make_dt_interval(mins=F.lit(30))
    out = with_session_start(df, ["user_id"], "view_time", hour_bucket("view_time"),
                             lambda prev, cur: cur <= prev + gap)
    got = sorted((r.user_id, r.view_time, r.session_start) for r in out.collect())
    want = []
    for user in range(6):
        seq = sorted(t for u, t in rows if u == user)
        start = None
        for i, t in enumerate(seq):
            if i == 0 or t - seq[i - 1] > dt.timedelta(minutes=30):
                start = t
            want.append((user, t, start))
    assert got == sorted(want)
