"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from transitlens.operators import positions as P
from transitlens.plans import observed
from transitlens.sources.tables import DataSet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_previous_pings_are_looked_up_by_hour_of_a_trip(spark, medium):
    """Whole pings are shuffled once by trip, day and hour; a second time only the candidates for each stop are."""
    plan = _plan(observed.estimate_speeds(spark, medium))
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("trip_id" in line and "__part" in line for line in shuffled) and len(shuffled) <= 5
    assert "WindowGroupLimit" in plan
    assert "SinglePartition" not in plan


def test_stored_pings_have_no_python_and_no_single_partition(spark, medium):
    ds = DataSet(spark, medium)
    plan = _plan(P.stored_positions(ds.positions, ds.polls))
    assert "EvalPython" not in plan and "SinglePartition" not in plan
    assert "partial_min(id" in plan and "ShuffledHashJoin" in plan


def test_stored_pings_are_never_sorted(spark, medium):
    """Sorting whole pings spills them to disk once a table is large."""
    ds = DataSet(spark, medium)
    plan = _plan(P.stored_positions(ds.positions, ds.polls))
    assert "Sort " not in plan and "Window" not in plan


def test_digest_and_grid_are_not_one_method(spark, medium):
    """The JVM doesn't compile the long method that Spark makes of both, which is then several times slower."""
    ds = DataSet(spark, medium)
    assert _plan(P.stored_positions(ds.positions, ds.polls)).count(f"Coalesce {P.EVERY_PARTITION}") >= 2


def test_box_filter_reaches_the_scan(spark, medium):
    plan = _plan(observed.within_latlon_box(spark, medium))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude,53.0)" in plan
    assert "ReadSchema: struct<id:bigint,latitude:double,longitude:double>" in plan


def test_delay_statistics_aggregate_before_the_shuffle(spark, medium):
    plan = _plan(observed.delay_stats(spark, medium))
    assert plan.count("HashAggregate") >= 2
    assert "partial_" in plan
