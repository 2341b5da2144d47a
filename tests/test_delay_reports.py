"""Delay reports agree with each other over a real data set."""

from __future__ import annotations

from pyspark.sql import functions as F

from transitlens.plans import observed


def test_context_has_one_row_per_stop_delay_and_top_k_is_its_head(spark, medium):
    delays = observed.stop_delays(spark, medium)
    ctx = observed.delay_context(spark, medium)
    assert ctx.count() == delays.count() == ctx.select("position_id").distinct().count()
    k = 50
    head = [r.position_id for r in ctx.orderBy(F.abs("estimated_delay_secs").desc_nulls_last(), "position_id")
            .limit(k).collect()]
    top = observed.largest_delays(spark, medium, k)
    assert [r.position_id for r in top.collect()] == head
    minutes = {r.position_id: r.delay_minutes for r in top.collect()}
    secs = {r.position_id: r.estimated_delay_secs for r in ctx.filter(F.col("position_id").isin(head)).collect()}
    for pid, m in minutes.items():
        s = secs[pid]
        assert m == (None if s is None else float(int(abs(s) / 60 + 0.5)) * (1 if s >= 0 else -1) + 0.0)


def test_summary_counts_add_up(spark, medium):
    rows = {r.group: r for r in observed.delay_summary(spark, medium).collect()}
    assert rows["all"].sample_size == sum(rows[g].sample_size for g in ("positive", "negative", "zero"))
    minutes = observed.delay_stats_minutes(spark, medium)
    stats = observed.delay_stats(spark, medium)
    assert minutes.count() == stats.count()


def test_each_published_variant_has_the_timetable_rows(spark, medium):
    published = observed.publish_timetables(spark, medium)
    n = spark.read.parquet(f"{medium}/gtfs_stop_times.parquet").count()
    counts = {r.variant: r["count"] for r in published.groupBy("variant").count().collect()}
    assert counts == {"mean": n, "min": n, "max": n}


def test_area_extract_cuts_strictly_inside(spark, small):
    import tempfile

    from transitlens.plans import jobs
    from transitlens.sources.sinks import Store

    bounds = (350000.0, 500000.0, 150000.0, 300000.0)
    root = tempfile.mkdtemp(prefix="area-")
    rows = {r.table: r.rows for r in jobs.area_extract(spark, small, store_root=root, bounds=bounds).collect()}
    x0, x1, y0, y1 = bounds
    clean = Store(spark, root).read("positions")
    inside = clean.filter((F.col("easting") > x0) & (F.col("easting") < x1)
                          & (F.col("northing") > y0) & (F.col("northing") < y1)).count()
    assert rows["positions"] == inside > 0
    assert set(rows) == {"positions", "speeds", "stop_times", "stop_delays"}
