"""The layered jobs: CSV landing reproduces the direct curated tables, raw keeps
every row, a rerun replaces tables, an empty source keeps its old landing copy,
and a failing table fails the stage only after the others were processed."""

import tempfile

import pytest

from staylake import jobs
from staylake.plans import layers
from staylake.schemas import SOURCE_TABLES
from staylake.sources.csv import read_csv_text
from staylake.sources.tables import read_tables


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir):
    wh = layers.Warehouse.at(spark, tempfile.mkdtemp(prefix="warehouse-"))
    report = layers.run_all_layers(read_tables(spark, odd_dir), wh)
    return wh, report


@pytest.mark.parametrize("table", SOURCE_TABLES)
def test_curated_via_landing_equals_direct(spark, warehouse, odd_dir, table):
    wh, _ = warehouse
    via_csv = wh.curated.read(table)
    direct = getattr(jobs, f"curated_{table}")(spark, odd_dir)
    assert via_csv.schema.simpleString() == direct.schema.simpleString()
    assert via_csv.exceptAll(direct).count() == 0 and direct.exceptAll(via_csv).count() == 0


def test_raw_keeps_every_row(spark, warehouse, odd_dir):
    wh, report = warehouse
    sources = read_tables(spark, odd_dir)
    for t in SOURCE_TABLES:
        assert wh.raw.read(t).count() == sources[t].count()
    assert {(r[0], r[1]) for r in report} >= {("landing", t) for t in SOURCE_TABLES}


def test_rerun_replaces_not_appends(spark, warehouse, odd_dir):
    wh, report = warehouse
    again = layers.run_all_layers(read_tables(spark, odd_dir), wh)
    assert sorted(again) == sorted(report)
    assert wh.presentation.read("top_listings").count() == dict(
        ((layer, t), n) for layer, t, n in report)[("presentation", "top_listings")]


def test_empty_source_is_skipped_and_old_copy_kept(spark, warehouse):
    wh, _ = warehouse
    before = wh.landing.read("bookings", reader=read_csv_text).count()
    empty = {"bookings": spark.createDataFrame([], "booking_id bigint")}
    result = layers.extract_source_tables(empty, wh.landing)
    assert [(r.table_name, r.status) for r in result] == [("bookings", "skipped")]
    assert wh.landing.read("bookings", reader=read_csv_text).count() == before > 0


def test_failure_is_raised_after_trying_all(spark):
    store = layers.Warehouse.at(spark, tempfile.mkdtemp(prefix="failing-")).landing
    good = spark.range(3)
    bad = spark.range(3).selectExpr("raise_error('source unavailable') AS id")
    with pytest.raises(layers.StageError) as err:
        layers.extract_source_tables({"bad": bad, "good": good}, store)
    assert "bad" in err.value.failures
    assert store.read("good", reader=read_csv_text).count() == 3


def test_first_run_without_views_succeeds(spark, odd_dir):
    sources = read_tables(spark, odd_dir)
    sources["user_viewing"] = sources["user_viewing"].limit(0)
    report = layers.run_all_layers(sources, layers.Warehouse.at(spark, tempfile.mkdtemp(prefix="first-run-")))
    assert len({name for layer, name, _ in report if layer == "presentation"}) == 7


def test_day_first_dates_survive_repair(spark, odd_dir):
    report = {(r.layer, r.table_name): r for r in jobs.run_layers_with_repaired_dates(spark, odd_dir).collect()}
    assert len(report) == 15 and all(r.null_dates == 0 for (layer, _), r in report.items() if layer == "curated")
    assert report["curated", "bookings"].row_count > jobs.curated_bookings(spark, odd_dir).dropna().count()
