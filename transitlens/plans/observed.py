"""Jobs over one data set folder: realtime ingest results and the delay chain.

Each function takes a session and the folder holding the stored tables and
returns a lazy DataFrame. Jobs that must also write (replace a stored
table, export a report) take an output folder; without one they only build
the plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.timecols import utc_day
from transitlens.operators import delays as D
from transitlens.operators import positions as P
from transitlens.operators import timetable as TT
from transitlens.operators import trips as TR
from transitlens.plans.derived import derived_table
from transitlens.sources.sinks import Store
from transitlens.sources.tables import DataSet


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """The stored-ping table derived from the raw snapshots of ``folder`` (written once)."""
    ds = DataSet(spark, folder)
    return derived_table(spark, folder, "positions", ("vehicle_positions", "feed_polls"),
                         lambda: P.stored_positions(ds.positions, ds.polls))


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared schedule of ``folder`` (written once; fails on a bad timetable)."""
    ds = DataSet(spark, folder)
    return derived_table(spark, folder, "prepared_stop_times", ("gtfs_stop_times", "gtfs_stops"),
                         lambda: TT.prepare_timetable(ds.stop_times, ds.stops))


REALTIME_AND_SCHEDULE = ("vehicle_positions", "feed_polls", "gtfs_stop_times", "gtfs_stops")


def delay_tables(spark: SparkSession, folder: str, midnight: str = "stopped_overrides", pick: str = "latest",
                 store: Store | None = None, timetable_folder: str | None = None,
                 **limits: float) -> dict[str, DataFrame]:
    """All tables of the two-pass delay estimate for ``folder``.

    With a ``store``, the timetable may come from ``timetable_folder``.

    Each pass runs once and each table is written once: into ``store`` when one
    is given, replacing what it held, else into the session's shared folder, for
    later jobs with the same options. The first pass is a lazy view, which costs
    nothing unless it is read.
    """
    if store is None and timetable_folder not in (None, folder):
        raise ValueError("a timetable from another folder needs a store")
    planned = prepared(spark, timetable_folder or folder)
    pings, sched = stored(spark, folder), planned
    options = (midnight, pick, tuple(sorted(limits.items())))

    def keep(name: str, build: Callable[[], DataFrame], by_day: bool = False) -> DataFrame:
        if store is None:
            return derived_table(spark, folder, name, REALTIME_AND_SCHEDULE, build, options)
        table = build()
        store.replace(name, table.withColumn("day", utc_day("timestamp")) if by_day else table,
                      partition_by=["day"] if by_day else None)
        return store.read(name).select(*table.columns)

    if store is not None:
        sched = keep("prepared_stop_times", lambda: planned)
    rejected = keep("rejected_positions", lambda: D.estimate_delays(pings, sched, midnight=midnight, pick=pick,
                                                                    **limits)["rejected"])
    cleaned = pings.join(rejected.select(F.col("position_id").alias("id")), "id", "left_anti").select(*pings.columns)
    clean = cleaned if store is None else keep("positions", lambda: cleaned, by_day=True)
    speeds = keep("speeds", lambda: TR.estimate_speeds(clean, pick), by_day=True)
    second = D.use_stopped_time(D.wrap_midnight(D.match_schedule(speeds, sched)))
    if midnight == "nearest":
        second = D.fold_to_nearest_day(second)
    stop_delays = keep("stop_delays", lambda: second.select(*D.STOP_DELAY_COLUMNS))
    first = D.match_schedule(TR.estimate_speeds(pings, pick), sched)
    if midnight == "nearest":
        first = D.fold_to_nearest_day(first)
    return {"first_pass": first, "rejected": rejected, "clean_positions": clean, "speeds": speeds,
            "stop_delays": stop_delays, "prepared": sched}


def match_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """First-pass arrival and delay estimates of the chosen pings."""
    first = D.match_schedule(TR.estimate_speeds(stored(spark, folder)), prepared(spark, folder))
    return first.select(*D.MATCH_COLUMNS)


def flag_bad_gps(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected-positions audit table."""
    return delay_tables(spark, folder)["rejected"]


def stop_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-ping delay estimates."""
    return delay_tables(spark, folder)["stop_delays"]


def delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Delay statistics per trip and stop sequence."""
    return D.delay_stats(stop_delays(spark, folder))


def delay_stats_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return D.delay_stats_minutes(delay_stats(spark, folder))


def delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    return D.delay_summary(stop_delays(spark, folder))


def largest_delays(spark: SparkSession, folder: str, k: int = 1000) -> DataFrame:
    t = delay_tables(spark, folder)
    return D.largest_delays(t["stop_delays"], t["speeds"], k)


def attach_delays(spark: SparkSession, folder: str, log_coverage: bool = True) -> DataFrame:
    """Schedule joined with delay statistics; logs the join coverage."""
    sched = prepared(spark, folder)
    stats = D.delay_stats(stop_delays(spark, folder))
    if log_coverage:
        D.log_coverage(sched, stats)
    return D.attach_delays(sched, stats)


def _filled(spark: SparkSession, folder: str) -> DataFrame:
    sched = prepared(spark, folder)
    stats = D.delay_stats(stop_delays(spark, folder))
    return D.interpolate_full(D.attach_delays_full(sched, stats))


def interpolate_delays(spark: SparkSession, folder: str) -> DataFrame:
    return _filled(spark, folder).select("trip_id", "stop_sequence", "dataset", "min_delay", "max_delay",
                                         "mean_delay")


def delay_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return D.delay_coverage(_filled(spark, folder))


def adjust_timetable(spark: SparkSession, folder: str) -> DataFrame:
    return D.adjust_timetable(_filled(spark, folder))


def publish_timetables(spark: SparkSession, folder: str) -> DataFrame:
    return D.publish_variants(adjust_timetable(spark, folder))


def previous_ping(spark: SparkSession, folder: str) -> DataFrame:
    return TR.previous_ping(stored(spark, folder))


def estimate_speeds(spark: SparkSession, folder: str) -> DataFrame:
    return TR.estimate_speeds(stored(spark, folder))


def previous_ping_by_stop(spark: SparkSession, folder: str) -> DataFrame:
    return TR.previous_ping_by_stop(stored(spark, folder))


def trip_traces(spark: SparkSession, folder: str) -> DataFrame:
    return TR.trip_traces(stored(spark, folder))


def vehicle_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Distance per vehicle and day with bad GPS removed."""
    return TR.vehicle_daily_distance(delay_tables(spark, folder)["clean_positions"])


def prepare_timetable(spark: SparkSession, folder: str) -> DataFrame:
    return prepared(spark, folder)


def stop_spacing_ordered(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return TT.stop_spacing_ordered(ds.stop_times, ds.stops)


def timetable_key_check(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return TT.timetable_key_check(ds.stop_times, ds.stops)


def read_timetable_stops(spark: SparkSession, folder: str) -> DataFrame:
    return TT.typed_stops(DataSet(spark, folder).stops)


def on_trip_positions(spark: SparkSession, folder: str) -> DataFrame:
    return P.on_trip(stored(spark, folder)).select("id", "trip_id")


def collect_positions(spark: SparkSession, folder: str) -> DataFrame:
    return stored(spark, folder)


def area_positions(spark: SparkSession, folder: str, min_east: float = 350000, max_east: float = 500000,
                   min_north: float = 350000, max_north: float = 500000) -> DataFrame:
    s = stored(spark, folder).select("id", "easting", "northing")
    return P.within_grid_box(s, "easting", "northing", min_east, max_east, min_north, max_north)


def within_latlon_box(spark: SparkSession, folder: str) -> DataFrame:
    return P.within_latlon_box(DataSet(spark, folder).positions)


def decode_positions(spark: SparkSession, folder: str) -> DataFrame:
    return P.decode_positions(DataSet(spark, folder).positions).select(
        "id", "poll_id", "trip_id", "start_date", "start_time", "schedule_relationship",
        "vehicle_wheelchair_accessible", "current_status", "congestion_level", "occupancy_status")


def complete_positions(spark: SparkSession, folder: str) -> DataFrame:
    return P.complete_positions(DataSet(spark, folder).positions)


def fingerprint_positions(spark: SparkSession, folder: str) -> DataFrame:
    return P.fingerprint_positions(DataSet(spark, folder).positions)


def dedupe_positions(spark: SparkSession, folder: str) -> DataFrame:
    return P.dedupe_positions(DataSet(spark, folder).positions)


def position_age(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return P.position_age(ds.positions, ds.polls)


def clean_positions(spark: SparkSession, folder: str) -> DataFrame:
    return P.clean_positions(DataSet(spark, folder).positions)


def alert_ids(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return P.alert_ids(ds.positions, ds.trip_updates)


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    ds = DataSet(spark, folder)
    return P.ingest_counts(ds.polls, ds.positions, ds.trip_updates)


def project_to_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Grid coordinates of every ping and every stop."""
    from transitlens.functions.geo import project_to_grid as project
    ds = DataSet(spark, folder)
    pings = project(ds.positions.select(F.lit("ping").alias("kind"), F.col("id").cast("string").alias("ref"),
                                        "latitude", "longitude"), "latitude", "longitude")
    stops = project(ds.stops.select(F.lit("stop").alias("kind"), F.col("stop_id").alias("ref"),
                                    F.col("stop_lat").alias("latitude"), F.col("stop_lon").alias("longitude")),
                    "latitude", "longitude")
    return pings.unionByName(stops).select("kind", "ref", "easting", "northing")


def delay_context(spark: SparkSession, folder: str) -> DataFrame:
    """Every final stop delay with its previous-ping context and the stop spacing."""
    t = delay_tables(spark, folder)
    return D.delay_context(t["stop_delays"], t["speeds"], t["prepared"])
