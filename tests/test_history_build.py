"""Loading polls in two batches, and observed timetables per base version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from transitlens.operators import positions as P
from transitlens.plans import jobs
from transitlens.sources.sinks import Store
from transitlens.sources.tables import DataSet


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def test_appending_polls_twice_adds_nothing_and_keeps_each_report_once(spark, small, tmp_path):
    ds = DataSet(spark, small)
    first = jobs.append_polls(spark, small, store_root=str(tmp_path))
    rows = sorted(map(tuple, first.select("id", "batch").collect()))
    again = jobs.append_polls(spark, small, store_root=str(tmp_path))
    assert sorted(map(tuple, again.select("id", "batch").collect())) == rows
    everything = P.stored_positions(ds.positions, ds.polls)
    assert len(rows) == everything.count()
    assert Store(spark, str(tmp_path)).read("positions").groupBy("identifier_hash").count().where("count > 1").isEmpty()


def test_each_version_learns_from_its_own_pings_only(spark, tmp_path):
    """Made-up pings of a bus that stands at its stop: 1 minute late under version 1, 5 minutes under version 2."""
    versions = spark.createDataFrame(
        [(1, at(1), "t/a.zip", False, None, None, at(1), None, "made-up", None),
         (2, at(6), "t/b.zip", False, None, None, at(6), None, "made-up", None),
         (3, at(9), "t/c.zip", False, None, None, at(9), None, "made-up", None)],
        "id long, feed_update_time timestamp, timetable_path string, adjusted boolean, base_timetable_id long, "
        "delay_calculation string, created_date timestamp, modified timestamp, created_by string, modified_by string")
    stops = spark.createDataFrame([("s", 51.5, -2.5)], "stop_id string, stop_lat double, stop_lon double")
    times = (spark.createDataFrame([(v, "x:y", "10:00:00", "10:00:00", "s", 1) for v in (1, 2, 3)],
                                   "base_timetable_id long, trip_id string, arrival_time string, departure_time string, "
                                   "stop_id string, stop_sequence int")
             .withColumns({"stop_headsign": F.lit(None).cast("string"), "pickup_type": F.lit(0), "drop_off_type": F.lit(0),
                           "shape_dist_traveled": F.lit(None).cast("double"), "timepoint": F.lit(0),
                           "stop_direction_name": F.lit(None).cast("string")}))
    pings = spark.createDataFrame([(1, "x:y", 1, "STOPPED_AT", at(4, 10, 1), 0.0, 0.0), (2, "x:y", 1, "STOPPED_AT", at(7, 10, 5), 0.0, 0.0),
                                   (3, "x:y", 1, "STOPPED_AT", None, 0.0, 0.0)],
                                  "id long, trip_id string, current_stop_sequence int, current_status string, "
                                  "timestamp timestamp, easting double, northing double")
    store = Store(spark, str(tmp_path))
    for run in (1, 2):
        found = jobs.build_timetable_history(pings, times, stops, versions, store).collect()
        assert sorted((r.base_timetable_id, r.trip_id, r.sample_size, r.mean_arrival_secs) for r in found) == [
            (1, "x:y", 1, 36060.0), (2, "x:y", 1, 36300.0)]
        history = store.read("timetable_versions").where("adjusted")
        assert history.count() == 6 * run == history.select("id").distinct().count()
    kept = {(r.timetable_id, r.arrival_time) for r in store.read("versioned_stop_times").collect()}
    assert len(kept) == 12 and {t for _, t in kept} == {"10:01:00", "10:05:00"}
