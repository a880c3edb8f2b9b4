"""Layers that take in extracts one by one equal layers built from all rows at once."""

import tempfile

import pytest
from pyspark.sql import functions as F

from staylake.operators.cleaning import curate_table, raw_table
from staylake.plans import layer_updates
from staylake.plans.kpis import compute_kpis
from staylake.plans.layer_updates import ARRIVALS, UpdatedLayers, row_changes
from staylake.schemas import SOURCE_TABLES
from staylake.sources.tables import read_tables


def extracts(sources, count):
    """Rows dealt into extracts by a hash of their arrival time, attributes whole in the first."""
    return [{t: rows.where(F.pmod(F.xxhash64(ARRIVALS[t]), F.lit(count)) == i) if t in ARRIVALS else rows
             for t, rows in sources.items() if i == 0 or t in ARRIVALS} for i in range(count)]


def assert_layers(stored, sources):
    curated = {t: curate_table(sources[t], t) for t in SOURCE_TABLES}
    for t in SOURCE_TABLES:
        assert row_changes(stored.raw[t].read().drop("extract"), raw_table(sources[t], t)) == (0, 0)
        assert row_changes(stored.curated[t].read().drop("extract"), curated[t]) == (0, 0)
    for name, rows in compute_kpis(curated).items():
        found = stored.presentation.read(name)
        assert found.dtypes == rows.dtypes and row_changes(found, rows) == (0, 0), name


def test_extracts_add_up_and_a_stopped_load_is_completed(spark, data_dir, monkeypatch):
    sources = read_tables(spark, f"{data_dir}/odd")
    first, second = extracts({t: sources[t] for t in SOURCE_TABLES}, 2)
    stored = UpdatedLayers(spark, tempfile.mkdtemp(prefix="updates-"))
    stored.load(1, first)
    before = stored.state()
    with monkeypatch.context() as patched:
        def stop(*_):
            raise RuntimeError("stopped before the KPI tables")
        patched.setattr(layer_updates.kpis, "repeat_days", stop)
        with pytest.raises(RuntimeError):
            stored.load(2, second)
    assert stored.state()["presentation", "top_listings"] == before["presentation", "top_listings"]
    stored.load(2, second)
    assert_layers(stored, sources)
    changes = {(layer, t): rest for layer, t, *rest in stored.changes_since(before)}
    assert len(changes) == 15 and changes["raw", "apartment_attributes"][1:] == [0, 0]
    assert changes["raw", "bookings"] == [sources["bookings"].count(), second["bookings"].count(), 0]
    after = stored.state()
    stored.load(2, second)
    assert stored.state() == after
    # Rows that an earlier extract had come again: raw rows of their own, but no new curated ones.
    stored.load(3, {"bookings": first["bookings"].limit(5)})
    assert stored.curated["bookings"].read([3]).count() == 0 and stored.raw["bookings"].read([3]).count() == 5


def test_row_changes_count_repeats(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "n int, t string")
    b = spark.createDataFrame([(1, None), (3, "x")], "n int, t string")
    assert row_changes(a, b) == (2, 1)
    assert row_changes(a.limit(0), b.limit(0)) == (0, 0)


def test_new_parts_are_counted_and_packed(spark, monkeypatch):
    # Bookings made up for the test; the other tables are absent.
    sources = {"bookings": spark.sql(
        "SELECT id booking_id, id % 3 user_id, 1L apartment_id, '2024-01-03' booking_date, '2024-01-05' checkin_date, '2024-01-07' checkout_date, "
        "2.50BD total_price, 'confirmed' booking_status, timestamp_ntz'2024-01-03 10:00:00' updated_at FROM range(9)")}
    stored, compared = UpdatedLayers(spark, tempfile.mkdtemp(prefix="updates-")), []
    before = stored.state()
    stored.load(1, sources)
    monkeypatch.setattr(layer_updates, "row_changes", lambda now, old: compared.append(now.columns) or row_changes(now, old))
    changes = stored.changes_since(before)
    # Rows of new parts have nothing to be compared with; only the seven KPI tables are.
    assert len(compared) == 7 and all(rows == added and removed == 0 for _, _, rows, added, removed in changes)
    assert all(".zstd." in f for f in stored.archive["bookings"].read().inputFiles() + stored.presentation.read("top_listings").inputFiles())
