"""The periodic refresh builds from the capture and the base timetable that it chose."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from transitlens.plans import jobs
from transitlens.sources.sinks import Store


def test_refresh_reads_the_chosen_archives(spark, small, tmp_path):
    def table(name):
        return spark.read.parquet(f"{small}/{name}.parquet")

    capture, timetable = "captures/positions_20240308", "timetables/region_07.zip"
    halfway = table("feed_polls").agg(F.percentile("id", F.lit(0.5))).first()[0]
    polls = table("feed_polls").where(F.col("id") < halfway)
    polls.write.parquet(f"{tmp_path}/{capture}/feed_polls.parquet")
    pings = table("vehicle_positions").join(polls.select(F.col("id").alias("poll_id")), "poll_id", "left_semi")
    pings.write.parquet(f"{tmp_path}/{capture}/vehicle_positions.parquet")
    trips = table("gtfs_stop_times").groupBy("trip_id").count().orderBy(F.desc("count"), "trip_id").limit(40)
    stop_times = table("gtfs_stop_times").join(trips.select("trip_id"), "trip_id", "left_semi")
    (tmp_path / "timetables").mkdir()
    with zipfile.ZipFile(tmp_path / timetable, "w") as archive:
        archive.writestr("stops.txt", table("gtfs_stops").toPandas().convert_dtypes().to_csv(index=False))
        archive.writestr("stop_times.txt", stop_times.toPandas().convert_dtypes().to_csv(index=False))

    new = jobs.refresh_timetable(spark, small, store_root=f"{tmp_path}/store", archive_root=str(tmp_path)).collect()
    assert {r.delay_calculation for r in new} == {"mean", "min", "max"} and {r.base_timetable_id for r in new} == {20}
    store = Store(spark, f"{tmp_path}/store")
    published = store.read("versioned_stop_times")
    assert published.count() == 3 * stop_times.count()
    assert published.join(trips, "trip_id", "left_anti").isEmpty()
    used = store.read("positions")
    assert not used.isEmpty() and used.where(F.col("poll_id") >= halfway).isEmpty()
