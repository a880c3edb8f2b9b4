"""Physical-plan checks: built-in expressions only, no Cartesian products,
filters reaching the Parquet scan and pre-aggregation before joins."""

import pytest

from staylake import jobs
from staylake.operators.cleaning import curate_table
from staylake.plans.kpis import compute_kpis
from staylake.sources.tables import read_tables

REPORTS = ["average_listing_price", "occupancy_rate", "popular_cities", "top_listings",
            "bookings_per_user", "avg_booking_duration", "repeat_customers",
            "next_booking_gap", "user_viewing_sessions", "city_weekly_revenue",
            "view_to_booking_conversion", "wishlist_rate_by_city"]


def _report(spark, source, name):
    """A report as it is computed; KPI jobs return the table that they have written."""
    kpis = compute_kpis({t: curate_table(df, t) for t, df in read_tables(spark, source).items()})
    return kpis[name] if name in kpis else getattr(jobs, name)(spark, source)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(_report(spark, sf001, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_status_filter_is_pushed_to_scan(spark, sf001):
    plan = _plan(jobs.confirmed_bookings(spark, sf001))
    assert "PushedFilters: [IsNotNull(booking_status), EqualTo(booking_status,confirmed)]" in plan


def test_popular_cities_aggregates_before_join(spark, sf001):
    plan = _report(spark, sf001, "popular_cities")._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0 and "Aggregate" in plan[join_at:]


def _pushed_filters(df):
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [leaves.apply(i).metadata().apply("PushedFilters") for i in range(leaves.size())
            if leaves.apply(i).nodeName().startswith("Scan")]


def test_curated_status_filter_reaches_scan(spark, sf001):
    (pushed,) = _pushed_filters(_report(spark, sf001, "top_listings"))
    assert "EqualTo(booking_status,confirmed)" in pushed
