"""Small cases worked out by hand for jobs whose results no other test states."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlens.operators import delays as D
from transitlens.operators import polls as PL
from transitlens.operators import positions as P
from transitlens.operators import timetable as TT
from transitlens.operators import trips as TR
from transitlens.sources import siri as S


def at(second: int) -> dt.datetime:
    return dt.datetime(2024, 3, 4, 10, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


def test_poll_range_numbers_polls_by_receipt(spark):
    polls = spark.createDataFrame([(7, at(60)), (3, at(0)), (9, at(120)), (4, at(60))], "id long, received_at timestamp")
    pings = spark.createDataFrame([(1, 3), (2, 4), (3, 7), (4, 7), (5, 9), (6, 99)], "id long, poll_id long")
    everything = {(1, 3, 0), (2, 4, 1), (3, 7, 2), (4, 7, 2), (5, 9, 3)}
    assert {tuple(r) for r in PL.poll_range(polls, pings).collect()} == everything
    assert {tuple(r) for r in PL.poll_range(polls, pings, 1, 2).collect()} == {r for r in everything if r[2] in (1, 2)}
    with pytest.raises(ValueError):
        PL.poll_range(polls, pings, 2, 1)


def test_previous_ping_by_stop_follows_stops_then_time(spark):
    """Made-up pings of one trip, ten metres apart; the last two have the same time."""
    pings = spark.createDataFrame(
        [(1, "t", 2, at(0), 0.0, 0.0), (2, "t", 1, at(50), 0.0, 10.0), (3, "t", None, at(90), 0.0, 20.0),
         (4, "t", 2, at(0), 0.0, 30.0), (5, None, 1, at(0), 0.0, 0.0), (6, "u", 1, at(0), 0.0, 0.0)],
        "id long, trip_id string, current_stop_sequence int, timestamp timestamp, easting double, northing double")
    found = {r.id: (r.distance_metres, r.delta_time_seconds, r.speed_ms) for r in TR.previous_ping_by_stop(pings).collect()}
    assert found == {3: (None, None, None), 2: (10.0, -40.0, -0.25), 1: (10.0, -50.0, -0.2), 4: (30.0, 0.0, None),
                     6: (None, None, None)}


def test_grid_and_degree_boxes_select_by_their_edges(spark):
    rows = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate([(0, 5), (5, 5), (10, 5), (5, 10), (4, 9)])],
                                 "id long, latitude double, longitude double")
    strict = P.within_grid_box(rows, "latitude", "longitude", 0, 10, 0, 10)
    assert sorted(r.id for r in strict.collect()) == [1, 4]
    closed = P.within_latlon_box(rows, 0, 10, 0, 10)
    assert sorted(r.id for r in closed.collect()) == [0, 1, 2, 3, 4]


def test_delay_coverage_counts_missing_delays(spark):
    rows = spark.createDataFrame([(1.0, None, 3.0), (None, None, 0.0), (2.0, None, 1.0), (0.0, 5.0, 2.0)],
                                 "mean_delay double, min_delay double, max_delay double")
    found = {tuple(r) for r in D.delay_coverage(rows).collect()}
    assert found == {("mean", 1, 4, 0.25), ("min", 3, 4, 0.75), ("max", 0, 4, 0.0)}
    assert {tuple(r) for r in D.delay_coverage(rows.limit(0)).collect()} == {(s, 0, 0, None) for s in ("mean", "min", "max")}


def test_stop_spacing_ordered_spans_gaps_in_the_numbering(spark):
    """A hundredth of a degree of latitude on the grid's central meridian is 1,112.1 metres."""
    stops = spark.createDataFrame([("a", 52.0, -2.0), ("b", 52.01, -2.0), ("c", 52.03, -2.0), ("d", None, None)],
                                  "stop_id string, stop_lat double, stop_lon double")
    times = spark.createDataFrame([("t", 1, "a"), ("t", 2, "b"), ("t", 5, "c"), ("t", 6, "d"), ("t", 7, "a"), ("u", 3, "b")],
                                  "trip_id string, stop_sequence int, stop_id string")
    found = {(r.trip_id, r.stop_sequence): r.stop_distance_metres for r in TT.stop_spacing_ordered(times, stops).collect()}
    assert found.pop(("t", 2)) == pytest.approx(1112.1, rel=5e-4)
    assert found.pop(("t", 5)) == pytest.approx(2224.2, rel=5e-4)
    assert found == {("t", 1): None, ("t", 6): None, ("t", 7): None, ("u", 3): None}


def test_vehicle_daily_distance_adds_up_each_trip(spark):
    """Made-up pings: two trips of one vehicle, and a ping off any trip."""
    pings = spark.createDataFrame(
        [(1, "v", "t", at(0), 0.0, 0.0), (2, "v", "t", at(60), 300.0, 400.0), (3, "v", "t", at(90), 300.0, 900.0),
         (4, "v", "u", at(200), 0.0, 0.0), (5, "v", "u", at(260), 0.0, 2000.0), (6, "v", None, at(300), 0.0, 9000.0),
         (7, "w", "x", at(0), 0.0, 0.0)],
        "id long, vehicle_id string, trip_id string, timestamp timestamp, easting double, northing double")
    found = {(r.vehicle_id, r.pings, r.trips, r.distance_km) for r in TR.vehicle_daily_distance(pings).collect()}
    assert found == {("v", 5, 2, 3.0), ("w", 1, 1, 0.0)}


def test_latest_siri_location_breaks_ties_by_document_and_place(spark):
    """Made-up activities; rejected ones and those without a vehicle don't count."""
    rows = [(1, 0, "v", at(50), None), (2, 0, "v", at(60), None), (2, 1, "v", at(60), None), (1, 3, "v", at(60), None),
            (3, 0, "v", at(99), "missing_required"), (3, 1, None, at(70), None), (4, 0, "w", at(1), None)]
    activities = spark.createDataFrame(rows, "doc_id long, activity_index int, vehicle_ref string, recorded timestamp, "
                                             "reject_reason string")
    activities = activities.withColumns({"line_ref": F.lit("1"), "longitude": F.lit(0.0), "latitude": F.lit(0.0)})
    found = {(r.vehicle_ref, r.doc_id, r.activity_index) for r in S.siri_vehicle_latest(activities).collect()}
    assert found == {("v", 2, 1), ("w", 4, 0)}
