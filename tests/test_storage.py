import os
import tempfile
from decimal import Decimal

from staylake.plans import layers
from staylake.plans.incremental import fold_revenue, revenue_table_view, upsert_latest
from staylake.sources.csv import read_csv_text, write_csv
from staylake.sources.store import BucketedTable, TableStore
from staylake.streaming.bookings import BookingUpsertJob


def test_csv_round_trip_keeps_text(spark):
    # Made-up rows with padding, empty text, quotes and a line break.
    rows = [(1, "  pad ", "", Decimal("1.50")), (2, None, 'q"uote', None), (3, "a\nb", " ", Decimal("-0.01"))]
    df = spark.createDataFrame(rows, "id bigint, s string, t string, m decimal(10,2)")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    write_csv(df.repartition(2), path)
    back = sorted(tuple(r) for r in read_csv_text(spark, path).collect())
    assert back == [("1", "  pad ", "", "1.50"), ("2", None, 'q"uote', None), ("3", "a\nb", " ", "-0.01")]


def test_table_store_replaces(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write("t", spark.range(5))
    store.write("t", spark.range(3))
    assert store.read("t").count() == 3
    store.stage("t", spark.range(10))  # staged but never committed
    assert store.read("t").count() == 3


def test_bucketed_upsert_is_idempotent_and_keeps_newest(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="bucketed-"), ["k"], buckets=4)
    first = spark.createDataFrame([(1, 10, "a"), (2, 10, "a"), (3, 10, "a")], "k bigint, ts bigint, v string")
    upsert_latest(table, first, ["ts", "v"])
    batch = spark.createDataFrame([(1, 5, "old"), (2, 20, "new"), (2, 20, "new"), (9, 1, "ins")],
                                  "k bigint, ts bigint, v string")
    upsert_latest(table, batch, ["ts", "v"])
    upsert_latest(table, batch, ["ts", "v"])
    assert sorted(tuple(r) for r in table.read().collect()) == [
        (1, 10, "a"), (2, 20, "new"), (3, 10, "a"), (9, 1, "ins")]


def test_revenue_rows_count_once_in_any_batch(spark):
    rows = spark.sql("""SELECT id AS booking_id, 1L AS user_id, id % 2 AS apartment_id, date'2024-01-03' AS booking_date,
                        10.50BD AS total_price, 'confirmed' AS booking_status, timestamp_ntz'2024-01-03 10:00:00' AS updated_at
                        FROM range(6)""")
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="revenue-"), ["apartment_id", "week"], buckets=4)
    for part in (rows.where("booking_id < 4"), rows, rows.union(rows.limit(0))):
        fold_revenue(table, part)
    assert {(r.apartment_id, r.week): r.total_revenue for r in revenue_table_view(table).collect()} == {
        (0, 1): Decimal("31.50"), (1, 1): Decimal("31.50")}


def test_a_second_booking_stream_loses_nothing(spark):
    job = BookingUpsertJob(spark, tempfile.mkdtemp(prefix="bookings-"))
    rows = spark.sql("SELECT id AS booking_id, timestamp_ntz'2024-01-01 00:00:00' AS updated_at, 'x' AS booking_status FROM range(8)")
    job.handle(rows.where("booking_id < 4"), 0)
    job.handle(rows.where("booking_id >= 4"), 0)
    assert job.publish().count() == 8


def test_a_group_of_tables_appears_with_one_commit(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="group-"))
    store.write_group({"a": spark.range(2), "b": spark.range(2)})
    snapshot = store.stage("a", spark.range(5))
    store.stage("b", spark.range(5), snapshot=snapshot)
    assert [store.read(t).count() for t in ("a", "b")] == [2, 2] and store.tables() == ["a", "b"]
    store.commit(snapshot)
    assert [store.read(t).count() for t in ("a", "b")] == [5, 5]


def test_extracts_are_appended_and_replace_only_themselves(spark):
    history = layers.raw_history(spark, tempfile.mkdtemp(prefix="history-"), "user_viewing")
    rows = spark.sql("SELECT id AS user_id, 1L AS apartment_id, '2024-01-01' AS viewed_at, 'True' AS is_wishlisted, "
                     "'' AS call_to_action, timestamp_ntz'2024-01-01 00:00:00' AS ingested_at FROM range(4)")
    for year, part in ((2023, rows), (2024, rows.union(rows)), (2023, rows.limit(3))):
        layers.append_extract(history, part, "user_viewing", year)
    report = layers.history_report({"user_viewing": history}).collect()
    assert {(r.load_year, r.row_count) for r in report} == {(2023, 3), (2024, 8)}
