"""Readers round-trip what the jobs write: log files and published timetables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from transitlens.plans import jobs
from transitlens.sources.gtfs import read_timetable


def test_published_feed_reads_back_through_the_timetable_reader(spark, small):
    root = tempfile.mkdtemp(prefix="publish-")
    published = jobs.publish_timetables(spark, small, store_root=root)
    (version,) = os.listdir(f"{root}/published")
    feed = read_timetable(spark, f"{root}/published/{version}/mean")
    mean = published.filter(F.col("variant") == "mean").drop("variant")
    assert feed["stop_times"].columns == mean.columns
    assert feed["stop_times"].exceptAll(mean).count() == 0 and mean.exceptAll(feed["stop_times"]).count() == 0
    stops = spark.read.parquet(f"{small}/gtfs_stops.parquet")
    assert feed["stops"].count() == stops.count()


def test_missing_members_are_all_named(spark):
    empty = tempfile.mkdtemp(prefix="feed-")
    with pytest.raises(FileNotFoundError, match="stop_times, stops"):
        read_timetable(spark, empty)


def test_zipped_timetable_reads_back(spark, small):
    import zipfile

    from transitlens.sources.gtfs import read_timetable_archives

    stops = spark.read.parquet(f"{small}/gtfs_stops.parquet")
    stop_times = spark.read.parquet(f"{small}/gtfs_stop_times.parquet")
    folder = tempfile.mkdtemp(prefix="archives-")
    with zipfile.ZipFile(os.path.join(folder, "timetable.zip"), "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("stops.txt", stops.toPandas().convert_dtypes().to_csv(index=False))
        zf.writestr("stop_times.txt", stop_times.toPandas().convert_dtypes().to_csv(index=False))
    feed = read_timetable_archives(spark, folder)
    got_stops = feed["stops"].drop("archive")
    assert got_stops.exceptAll(stops.select(*got_stops.columns)).count() == 0
    assert got_stops.count() == stops.count()
    got_times = feed["stop_times"].drop("archive")
    want_times = stop_times.select(*got_times.columns)
    assert got_times.exceptAll(want_times).count() == 0 and want_times.exceptAll(got_times).count() == 0
    with zipfile.ZipFile(os.path.join(folder, "partial.zip"), "w") as zf:
        zf.writestr("stops.txt", "stop_id,stop_name\n1,A\n")
    with pytest.raises(FileNotFoundError, match="stop_times"):
        read_timetable_archives(spark, folder)


def test_many_archives_are_read_by_one_plan_for_each_header(spark):
    """Made-up stops: one in each archive, with the columns in one of two orders."""
    import zipfile

    from transitlens.sources.gtfs import read_timetable_archives

    def plan_lines(archives: int) -> int:
        folder = tempfile.mkdtemp(prefix="archives-")
        for n in range(archives):
            text = f"stop_id,stop_name\n{n},Stop {n}\n" if n % 2 else f'stop_name,stop_id,stop_lat\n"Stop, {n}",{n},5{n}.5\n'
            with zipfile.ZipFile(os.path.join(folder, f"{n}.zip"), "w") as zf:
                zf.writestr("stops.txt", text)
        stops = read_timetable_archives(spark, folder, ("stops",))["stops"]
        found = {(r.stop_id, r.stop_name, r.stop_lat, r.archive.rsplit("/", 1)[-1]) for r in stops.collect()}
        assert found == {(str(n), f"Stop {n}" if n % 2 else f"Stop, {n}", None if n % 2 else float(f"5{n}.5"), f"{n}.zip")
                         for n in range(archives)}
        return stops._jdf.queryExecution().optimizedPlan().toString().count("\n")

    assert plan_lines(2) == plan_lines(60)


def test_trip_trace_export_keeps_global_order(spark, small):
    root = tempfile.mkdtemp(prefix="traces-")
    jobs.trip_traces(spark, small, store_root=root)
    folder = f"{root}/exports/trip_traces"
    parts = sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))
    assert len(parts) >= 1
    import pyarrow.parquet as pq

    rows = []
    for p in parts:
        t = pq.read_table(os.path.join(folder, p)).to_pylist()
        rows += [(r["trip_id"], r["current_stop_sequence"] is not None, r["current_stop_sequence"] or 0,
                  r["timestamp"] is not None, r["timestamp"], r["id"]) for r in t]
    key = [(a, b, c, d, e.timestamp() if e is not None else 0, f) for a, b, c, d, e, f in rows]
    assert key == sorted(key)
    assert len(rows) == spark.read.parquet(folder).count()
