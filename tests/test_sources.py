import os
import tempfile

import pytest

from staylake.operators.profiling import preview_rows
from staylake.operators.slices import even_cuts, slice_conditions, with_slice
from staylake.sources import csv, jdbc
from staylake.sources.csv import export_csv, has_line_breaks, read_csv_text, write_csv
from staylake.sources.jdbc import jdbc_options


def test_partitioned_jdbc_options():
    # The URL, user and password are made up for this test; nothing connects.
    opts = jdbc_options("jdbc:postgresql://db.example/rent", "bookings", user="reader", password="made-up",
                        partition_column="booking_id", lower_bound=1, upper_bound=1_000_000, num_partitions=64)
    assert opts["partitionColumn"] == "booking_id" and opts["numPartitions"] == "64"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "1000000"


def test_partition_options_go_together():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:postgresql://db.example/rent", "bookings", partition_column="booking_id")


def test_preview_head_and_tail(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 7, 2, 8]], "k int")
    assert [r.k for r in preview_rows(df, ["k"], n=3).collect()] == [1, 2, 3]
    assert [r.k for r in preview_rows(df, ["k"], n=3, tail=True).collect()] == [9, 8, 7]


def test_tables_are_read_in_ranges_of_their_key(spark, monkeypatch):
    # Stands in for the database, which has ids 3 to 9 in one table and nothing in the other.
    asked = []

    def scan(spark, url, table, **options):
        asked.append((table, options))
        return spark.createDataFrame([(3, 9) if "bookings" in table else (None, None)], "low long, high long")

    monkeypatch.setattr(jdbc, "jdbc_scan", scan)
    assert list(jdbc.jdbc_tables(spark, "jdbc:x", {"bookings": "booking_id", "views": "user_id"}, slices=4, user="reader")) == [
        "bookings", "views"]
    assert asked[1] == ("bookings", {"partition_column": "booking_id", "lower_bound": 3, "upper_bound": 10,
                                     "num_partitions": 4, "user": "reader"})
    assert asked[3] == ("views", {"user": "reader"})


def test_slices_of_clustered_keys_are_even(spark):
    # Half of the keys lie close together, the others far apart; one is very frequent and some are missing.
    keys = [*range(10_000, 14_000), *(10**9 + 10**6 * i for i in range(4000)), *[12_345] * 900, *[None] * 50, -5]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    cuts = even_cuts(rows, "k", 32)
    sizes = {r["slice"]: r["count"] for r in with_slice(rows, "k", cuts).groupBy("slice").count().collect()}
    assert sorted(sizes) == list(range(1, len(cuts) + 2)) and sum(sizes.values()) == len(keys)
    assert max(sizes.values()) <= 1.1 * len(keys) / 32 + 900
    assert sorted(sizes.values())[-2] <= 1.1 * len(keys) / 32 + 50
    found = [rows.where(condition).count() for condition in slice_conditions("k", cuts)]
    assert found == [sizes[i] for i in sorted(sizes)]
    assert even_cuts(rows.limit(0), "k", 32) == [] and with_slice(rows.limit(0), "k", []).count() == 0


def test_database_table_is_read_in_slices_of_equal_size(spark, monkeypatch):
    # A stand-in for the database: its queries run on a view, whose rows and login are made up.
    keys = [*range(100), *range(10**6, 10**6 + 5), *[None] * 3]
    spark.createDataFrame([(k,) for k in keys], "booking_id long").createOrReplaceTempView("stand_in")
    monkeypatch.setattr(jdbc, "jdbc_scan", lambda spark, url, table, **login: spark.sql(f"SELECT * FROM {table}"))
    asked = {}

    class Reader:
        def jdbc(self, url, table, predicates, properties):
            asked.update(properties)
            return [spark.sql(f"SELECT * FROM {table} WHERE {p}").count() for p in predicates]

    class Session:
        read, sql = Reader(), spark.sql

    sizes = jdbc.jdbc_scan_evenly(Session(), "jdbc:x", "stand_in", "booking_id", slices=5, user="reader")
    assert sizes == [24, 21, 21, 21, 21] and asked["user"] == "reader"


def test_exported_file_reads_back_equal(spark):
    # Made-up rows with line breaks, quotes, padding and empty text.
    rows = [(i, ["plain", "", None, ' "q", \r\nnext ', "a\nb", "x" * 40_000][i % 6], i / 4) for i in range(60)]
    frame = spark.createDataFrame(rows, 'id long, `a "b", c` string, n double').repartition(5)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "one.csv")
    export_csv(frame, path)
    assert os.path.isfile(path) and os.listdir(os.path.dirname(path)).count("one.csv") == 1
    assert not [name for name in os.listdir(os.path.dirname(path)) if name.startswith("one.csv.")]
    back = read_csv_text(spark, path)
    assert back.columns == frame.columns
    assert sorted((int(r[0]), r[1], float(r[2])) for r in back.collect()) == rows
    with pytest.raises(FileExistsError):
        export_csv(frame, path)
    export_csv(frame.limit(0), f"{path}-empty")
    assert read_csv_text(spark, f"{path}-empty").columns == frame.columns


def test_large_exported_file_is_read_by_many_tasks(spark):
    # Made-up rows without line breaks, but with quotes, padding, commas and empty text.
    rows = [(i, ["plain", "", None, ' "q", x ', "é" * 3000][i % 5]) for i in range(3000)]
    frame = spark.createDataFrame(rows, "id long, note string").repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "one.csv")
    export_csv(frame, path)
    assert not has_line_breaks(frame) and has_line_breaks(spark.createDataFrame([("a", None), (None, "b\rc")], "x string, y string"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        back = read_csv_text(spark, path, has_line_breaks(frame))
        assert back.rdd.getNumPartitions() > 4
        assert sorted((int(r[0]), r[1]) for r in back.collect()) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_large_parts_of_a_table_become_several_landing_files(spark, monkeypatch):
    monkeypatch.setattr(csv, "FILE_ROWS", 10)
    path = f"{tempfile.mkdtemp(prefix='landing-')}/numbers"
    write_csv(spark.range(0, 35, 1, 1), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    assert sorted(int(r.id) for r in read_csv_text(spark, path).collect()) == list(range(35))
