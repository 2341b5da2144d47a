"""Timetable history: registering adjusted versions and finding the newest one."""

from __future__ import annotations

import datetime as dt
from transitlens.plans import feeds, jobs


def test_registering_appends_to_history(spark, medium):
    new = jobs.register_adjusted_timetables(spark, medium, run_time=dt.datetime(2024, 3, 11))
    assert new.count() == 3
    assert feeds.register_adjusted_timetables(spark, medium).count() == 3


def test_refresh_appends_versions_and_stores_tables_under_them(spark, small):
    import os
    import tempfile

    from transitlens.sources.sinks import Store

    root = tempfile.mkdtemp(prefix="refresh-")
    new = jobs.refresh_timetable(spark, small, store_root=root).collect()
    assert sorted(r.delay_calculation for r in new) == ["max", "mean", "min"]
    store = Store(spark, root)
    versions = spark.read.parquet(f"{small}/timetable_versions.parquet")
    assert store.read("timetable_versions").count() == versions.count() + 3
    ids = {f"timetable_id={r.id}" for r in new}
    assert ids <= set(os.listdir(store.path("versioned_stop_times")))
    n = spark.read.parquet(f"{small}/gtfs_stop_times.parquet").count()
    per_version = store.read("versioned_stop_times").groupBy("timetable_id").count().collect()
    assert {r["count"] for r in per_version} == {n}
