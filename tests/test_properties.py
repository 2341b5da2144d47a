"""Properties on generated inputs: interpolation and dedupe."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlens.operators import delays as D
from transitlens.operators import positions as P

trips = st.lists(
    st.lists(st.one_of(st.none(), st.floats(-3600, 3600, allow_nan=False).map(lambda x: round(x, 3))),
             min_size=1, max_size=8),
    min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(trips)
def test_interpolation_matches_pandas_and_keeps_known_values(spark, values):
    rows = [(f"T{t}", seq * 2 + 1, v) for t, trip in enumerate(values) for seq, v in enumerate(trip)]
    df = spark.createDataFrame(rows, "trip_id string, stop_sequence int, mean_estimated_delay_secs double")
    df = df.withColumns({"min_estimated_delay_secs": F.col("mean_estimated_delay_secs"),
                         "max_estimated_delay_secs": F.col("mean_estimated_delay_secs")})
    got = {(r.trip_id, r.stop_sequence): r.mean_delay for r in D.interpolate_full(df).collect()}
    for t, trip in enumerate(values):
        s = pd.Series(trip, dtype="float64")
        want = s.interpolate().where(s.ffill().notna())
        for seq, (known, expected) in enumerate(zip(trip, want)):
            value = got[(f"T{t}", seq * 2 + 1)]
            if known is not None:
                assert value == known
            elif pd.isna(expected):
                assert value is None
            else:
                assert abs(value - expected) < 1e-9


reports = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from([1.0, 2.0, None]),
                             st.sampled_from([0, 1])), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pings=reports)
def test_dedupe_is_idempotent(spark, small, pings):
    schema = spark.read.parquet(f"{small}/vehicle_positions.parquet").schema
    filled = {"entity_id": "0", "vehicle_id": "V1", "is_deleted": False, "has_alert": False}
    rows = []
    for i, (trip, lat, seq) in enumerate(pings):
        values = dict(filled, id=i + 1, poll_id=i % 3, trip_id=trip, latitude=lat, current_stop_sequence=seq)
        rows.append(tuple(values.get(f.name) for f in schema.fields))
    df = spark.createDataFrame(rows, schema)
    once = P.dedupe_positions(df)
    kept = df.join(once.select("id"), "id", "left_semi")
    twice = P.dedupe_positions(kept)
    assert sorted(r.id for r in twice.collect()) == sorted(r.id for r in once.collect())
    assert all(r.repeats == 0 for r in twice.collect())
    assert sum(r.repeats for r in once.collect()) + once.count() == len(pings)


def test_no_pings_leave_the_timetable_unchanged(spark, small):
    from transitlens.functions.clocks import seconds_to_clock
    from transitlens.plans import observed

    sched = observed.prepared(spark, small)
    no_delays = spark.createDataFrame([], "trip_id string, current_stop_sequence int, sample_size long, "
                                          "min_estimated_delay_secs double, max_estimated_delay_secs double, "
                                          "mean_estimated_delay_secs double")
    adjusted = D.adjust_timetable(D.interpolate_full(D.attach_delays_full(sched, no_delays)))
    want = sched.select("trip_id", "stop_sequence", seconds_to_clock("arrival_secs").alias("a"),
                        seconds_to_clock("departure_secs").alias("d"))
    for s in ("mean", "min", "max"):
        got = adjusted.select("trip_id", "stop_sequence", F.col(f"{s}_arrival_time").alias("a"),
                              F.col(f"{s}_departure_time").alias("d"))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert {r.dataset for r in adjusted.select("dataset").distinct().collect()} == {"stop_times_only"}


def test_shuffle_partitions_do_not_change_results(spark, small):
    from transitlens.operators import timetable as TT
    from transitlens.sources.tables import DataSet

    ds = DataSet(spark, small)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            chain = D.estimate_delays(P.stored_positions(ds.positions, ds.polls),
                                      TT.prepare_timetable(ds.stop_times, ds.stops))
            results.append(sorted(map(tuple, chain["stop_delays"].collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and len(results[0]) > 0
