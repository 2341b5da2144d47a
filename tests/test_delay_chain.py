"""One trip worked by hand, end to end through the two-pass delay estimate.

Pings on 2024-01-01 (UTC) along a straight road at northing 0; stops every
1000 m with a numbering gap before the last stop. The third ping is a GPS
jump 20 km off the road and must be removed before speeds are recomputed.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlens.operators import delays as D
from transitlens.operators import trips as TR

DAY = dt.datetime(2024, 1, 1)


def _t(h, m, s):
    return DAY.replace(hour=h, minute=m, second=s)


PINGS = [
    # id, seq, time, easting, northing, status
    (1, 2, _t(8, 0, 50), 200.0, 0.0, "IN_TRANSIT_TO"),
    (2, 2, _t(8, 1, 50), 600.0, 0.0, "IN_TRANSIT_TO"),
    (3, 3, _t(8, 3, 50), 1500.0, 20000.0, "IN_TRANSIT_TO"),
    (4, 4, _t(8, 6, 50), 2700.0, 0.0, "IN_TRANSIT_TO"),
    (5, 5, _t(8, 10, 0), 4000.0, 0.0, "STOPPED_AT"),
]

STOPS = [
    # seq, easting, scheduled seconds, spacing to sequence - 1
    (1, 0.0, 8 * 3600, None),
    (2, 1000.0, 8 * 3600 + 120, 1000.0),
    (3, 2000.0, 8 * 3600 + 240, 1000.0),
    (4, 3000.0, 8 * 3600 + 360, 1000.0),
    (5, 4000.0, 8 * 3600 + 480, 1000.0),
    (7, 5000.0, 8 * 3600 + 600, None),
]


@pytest.fixture(scope="module")
def stored(spark):
    rows = [(i, 100 + i, "T1", "V1", seq, ts, e, n, st) for i, seq, ts, e, n, st in PINGS]
    return spark.createDataFrame(
        rows, "id long, poll_id long, trip_id string, vehicle_id string, current_stop_sequence int, "
              "timestamp timestamp, easting double, northing double, current_status string")


@pytest.fixture(scope="module")
def prepared(spark):
    def clock(s):
        return f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"
    rows = [("T1", clock(secs), clock(secs), f"S{seq}", seq, None, 0, 0, None, 1, None, e, 0.0, secs, secs, gap)
            for seq, e, secs, gap in STOPS]
    return spark.createDataFrame(
        rows, "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence int, "
              "stop_headsign string, pickup_type int, drop_off_type int, shape_dist_traveled double, "
              "timepoint int, stop_direction_name string, stop_east double, stop_north double, "
              "arrival_secs long, departure_secs long, stop_distance_metres double")


@pytest.fixture(scope="module")
def chain(stored, prepared):
    return D.estimate_delays(stored, prepared)


def test_first_pass_rejects_the_jump(chain):
    rejected = {r.position_id: r.rule for r in chain["rejected"].collect()}
    assert rejected == {3: "speed"}


def test_first_pass_estimate_without_second_pass(stored, prepared):
    first = {r.position_id: r.estimated_delay_secs
             for r in D.match_schedule(TR.estimate_speeds(stored), prepared).collect()}
    assert first[2] == 50.0
    assert first[4] == 53.0


def test_final_delays(chain):
    got = {r.position_id: r.estimated_delay_secs for r in chain["stop_delays"].collect()}
    assert got == {2: 50.0, 4: 93.0, 5: 120.0}


def test_ping_without_predecessor_on_day_is_not_a_speed(chain):
    speeds = {r.position_id: r.speed_ms for r in chain["speeds"].collect()}
    assert 1 not in speeds  # replaced by the later ping of the same stop
    assert speeds[4] == pytest.approx(7.0)


def test_filled_and_adjusted_timetable(chain, prepared):
    stats = D.delay_stats(chain["stop_delays"])
    filled = D.interpolate_full(D.attach_delays_full(prepared, stats))
    mean = {r.stop_sequence: r.mean_delay for r in filled.collect()}
    assert mean == {1: None, 2: 50.0, 3: 71.5, 4: 93.0, 5: 120.0, 7: 120.0}
    adjusted = {r.stop_sequence: r.mean_arrival_time for r in D.adjust_timetable(filled).collect()}
    assert adjusted == {1: "08:00:00", 2: "08:02:50", 3: "08:05:12", 4: "08:07:33", 5: "08:10:00",
                        7: "08:12:00"}


def test_published_variants_have_schedule_rows(chain, prepared):
    stats = D.delay_stats(chain["stop_delays"])
    adjusted = D.adjust_timetable(D.interpolate_full(D.attach_delays_full(prepared, stats)))
    published = D.publish_variants(adjusted)
    counts = {r.variant: r["count"] for r in published.groupBy("variant").count().collect()}
    assert counts == {"mean": 6, "min": 6, "max": 6}
    assert published.columns[:3] == ["variant", "trip_id", "arrival_time"]


def test_midnight_and_stopped_rules(spark):
    # Estimate 660 s after midnight against a stop scheduled at 24:10:00.
    rows = [(1, "T", 1, dt.datetime(2024, 1, 2, 0, 11, 0), "STOPPED_AT", 660.0, 87000, 660.0 - 87000),
            (2, "T", 2, dt.datetime(2024, 1, 2, 0, 9, 0), "IN_TRANSIT_TO", 660.0, 87000, 660.0 - 87000)]
    df = spark.createDataFrame(rows, "position_id long, trip_id string, current_stop_sequence int, "
                                     "timestamp timestamp, current_status string, "
                                     "estimated_arrival_seconds double, arrival_secs long, "
                                     "estimated_delay_secs double")
    df = df.withColumn("estimated_arrival_time", F.col("timestamp"))
    out = {r.position_id: r.estimated_delay_secs for r in D.use_stopped_time(D.wrap_midnight(df)).collect()}
    assert out[2] == 60.0
    assert out[1] == 660.0 - 87000
    folded = D.fold_to_nearest_day(D.use_stopped_time(D.wrap_midnight(df)))
    assert {r.position_id: r.estimated_delay_secs for r in folded.collect()}[1] == 60.0


def test_bad_gps_limits_are_strict_and_null_safe(spark):
    rows = [(1, "T", 1, 35.0, 5000.0, 7200.0, 500.0),
            (2, "T", 2, None, 900.0, 10.0, None),
            (3, "T", 3, 36.0, 1001.0, 0.0, 5000.0),
            (4, "T", 4, 1.0, 20.0, -7201.0, 100.0),
            (5, "T", 5, 1.0, 1001.0, 0.0, 100.0)]
    df = spark.createDataFrame(rows, "position_id long, trip_id string, current_stop_sequence int, "
                                     "speed_ms double, stop_dist_metres double, estimated_delay_secs double, "
                                     "stop_distance_metres double")
    got = {r.position_id: r.rule for r in D.flag_bad_gps(df).collect()}
    assert got == {3: "speed", 4: "delay", 5: "spacing"}


def test_interpolation_is_by_row_position(spark):
    rows = [("T", 1, None), ("T", 2, 10.0), ("T", 3, None), ("T", 10, None), ("T", 11, 40.0), ("T", 12, None),
            ("U", 1, None)]
    df = spark.createDataFrame(rows, "trip_id string, stop_sequence int, mean_estimated_delay_secs double")
    df = df.withColumns({"min_estimated_delay_secs": F.col("mean_estimated_delay_secs"),
                         "max_estimated_delay_secs": F.col("mean_estimated_delay_secs")})
    got = {(r.trip_id, r.stop_sequence): r.mean_delay for r in D.interpolate_full(df).collect()}
    assert got == {("T", 1): None, ("T", 2): 10.0, ("T", 3): 20.0, ("T", 10): 30.0, ("T", 11): 40.0,
                   ("T", 12): 40.0, ("U", 1): None}


def test_delay_summary_keeps_empty_groups(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (None,)], "estimated_delay_secs double")
    got = {r.group: (r.sample_size, r.mean_estimated_delay_secs) for r in D.delay_summary(df).collect()}
    assert got == {"all": (2, 15.0), "positive": (2, 15.0), "negative": (0, None), "zero": (0, None)}
    union = {r.group: (r.sample_size, r.mean_estimated_delay_secs) for r in D.union_summaries(df).collect()}
    assert union == got
