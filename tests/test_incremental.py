"""Refreshing speeds day by day ends with the same table as computing them all at once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from transitlens.operators import delays as D
from transitlens.plans import jobs, observed
from transitlens.sources.sinks import Store


def test_incremental_refresh_equals_full_estimate(spark, small):
    root = tempfile.mkdtemp(prefix="incremental-")
    refreshed = jobs.incremental_speeds(spark, small, store_root=root)
    full = observed.estimate_speeds(spark, small).select(*refreshed.columns)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0
    days = [d for d in os.listdir(f"{root}/speeds") if d.startswith("day=")]
    assert len(days) >= 1


def test_timetable_from_daily_statistics_equals_a_full_run(spark, small):
    """Only changed days are written again, and the same polls added again change nothing."""
    root = tempfile.mkdtemp(prefix="daily-")
    polls = spark.read.parquet(f"{small}/feed_polls.parquet")
    last_day = polls.selectExpr("max(to_date(received_at)) as day").first().day
    new = [r.id for r in polls.where(F.to_date("received_at") == last_day).collect()]

    def files():
        return {name: os.stat(f"{folder}/{name}").st_mtime_ns for table in ("positions", "daily_delay_stats")
                for folder, _, names in os.walk(f"{root}/{table}/") for name in names if name.startswith("part-")}

    rows = jobs.incremental_timetable(spark, small, new, store_root=root)
    recomputed = {r.day: r.recomputed for r in rows.select("day", "recomputed").distinct().collect()}
    assert set(recomputed.values()) == {True, False} and recomputed[last_day]
    want = observed.delay_stats(spark, small)
    merged = D.merge_daily_stats(rows).select(*want.columns)
    assert merged.exceptAll(want).count() == 0 and want.exceptAll(merged).count() == 0
    full, adjusted = observed.adjust_timetable(spark, small), Store(spark, root).read("adjusted_stop_times")
    assert adjusted.select(*full.columns).exceptAll(full).count() == 0 and adjusted.count() == full.count()
    before = files()
    again = jobs.incremental_timetable(spark, small, new, store_root=root)
    assert again.where("recomputed").count() == 0 and again.count() == rows.count() and files() == before


def test_ingest_job_counters_equal_the_counts_query(spark, small):
    root = tempfile.mkdtemp(prefix="ingest-")
    stored = jobs.collect_positions(spark, small, store_root=root)
    assert stored.count() == observed.stored(spark, small).count()
    written = Store(spark, root).read("ingest_counts")
    want = observed.ingest_counts(spark, small).select(*written.columns)
    assert written.exceptAll(want).count() == 0 and want.exceptAll(written).count() == 0
