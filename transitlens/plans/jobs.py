"""Composed jobs that also write: ingest, the observed timetable, reports.

Each job reads one data-set folder and writes its tables into a ``Store``
(by default a fresh folder under the session's shared checkpoint folder).
Large intermediate results are written once and read back, the way the
collector keeps its positions table: later steps scan Parquet instead of
recomputing the dedupe, and a lost executor costs only the current stage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.timecols import utc_day
from transitlens.operators import delays as D
from transitlens.operators import history as H
from transitlens.operators import polls as PL
from transitlens.operators import positions as P
from transitlens.operators import quality as Q
from transitlens.operators import timetable as TT
from transitlens.operators import trips as TR
from transitlens.plans.observed import delay_tables
from transitlens.plans.observed import stored as stored_pings
from transitlens.session import run_dir
from transitlens.sources import siri as S
from transitlens.sources.gtfs import read_timetable_archives
from transitlens.sources.logs import log_lines
from transitlens.sources.sinks import CSV_OPTIONS, Store, export_csv
from transitlens.sources.tables import DataSet, PollBatch

log = logging.getLogger(__name__)


def _store(spark: SparkSession, name: str, root: str | None) -> Store:
    return Store(spark, root or run_dir(spark, name))


# --- realtime ingest --------------------------------------------------------------------------


def store_polls(ds: DataSet, store: Store) -> None:
    """Add the pings and polls of one batch of snapshots to the store.

    Appends stored pings to ``positions`` (partitioned by UTC day) and every
    valid poll to ``polls`` (even when all its pings repeat), and writes rejected
    polls with their reason to ``quarantine``. Reports that the store holds from
    an earlier batch are not stored again, so a batch can be repeated after a
    failure.
    """
    stored = P.stored_positions(ds.positions, ds.polls).withColumn("day", utc_day("timestamp"))
    store.append_new("positions", stored, "identifier_hash", partition_by=["day"])
    store.append_new("polls", PL.valid_polls(ds.polls), "id")
    store.append_new("quarantine", PL.quarantine_snapshots(ds.polls, ds.positions), "poll_id")


def ingest_positions(ds: DataSet, store: Store) -> dict[str, int]:
    """``store_polls``, with per-poll counters in ``ingest_counts``; returns the totals of the counters."""
    store_polls(ds, store)
    store.append_new("ingest_counts", P.ingest_counts(ds.polls, ds.positions, ds.trip_updates), "poll_id")
    totals = store.read("ingest_counts").agg(*[F.sum(c).alias(c) for c in
                                               ("pings", "stored", "repeated", "rejected")]).first()
    summary = {k: int(v or 0) for k, v in totals.asDict().items()}
    log.info("ingest: %s", summary)
    return summary


def collect_positions(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Whole realtime ingest of ``folder``; returns the stored pings as written."""
    store = _store(spark, "collect_positions", store_root)
    ingest_positions(DataSet(spark, folder), store)
    return store.read("positions").select(*P.STORED_COLUMNS)


def append_polls(spark: SparkSession, folder: str, later_poll_ids: list[int] | None = None,
                 store_root: str | None = None) -> DataFrame:
    """Store the earlier polls, then the later ones; returns the stored pings with their batch.

    Of the later polls only reports that the store doesn't hold yet are added,
    even when their ids are smaller, so loading either batch again changes
    nothing. By default the later polls are the second half by time of receipt.
    """
    store = _store(spark, "append_polls", store_root)
    numbered = PL.number_polls(DataSet(spark, folder).polls)
    if later_poll_ids is None:
        later = F.col("poll_number") >= F.lit(numbered.count() // 2)
    else:
        later = F.col("id").isin([int(i) for i in later_poll_ids])
    dealt = numbered.select(F.col("id").alias("poll_id"), F.when(later, 2).otherwise(1).alias("batch"))
    store.replace("poll_batches", dealt)
    dealt = store.read("poll_batches")
    for batch in (1, 2):
        store_polls(PollBatch(spark, folder, dealt.where(F.col("batch") == batch).select("poll_id")), store)
    return store.read("positions").join(dealt, "poll_id").select("id", "poll_id", "batch", "trip_id", "timestamp")


def estimate_speeds(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Compute the speeds table and replace the stored one."""
    store = _store(spark, "estimate_speeds", store_root)
    speeds = TR.estimate_speeds(stored_pings(spark, folder))
    store.replace("speeds", speeds.withColumn("day", utc_day("timestamp")), partition_by=["day"])
    return store.read("speeds").select(*TR.SPEED_COLUMNS)


def prepare_timetable(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Prepare the schedule and replace the stored one; fails on a bad timetable."""
    ds = DataSet(spark, folder)
    store = _store(spark, "prepare_timetable", store_root)
    store.replace("prepared_stop_times", TT.prepare_timetable(ds.stop_times, ds.stops))
    return store.read("prepared_stop_times").select(*TT.PREPARED_COLUMNS)


# --- the observed timetable -------------------------------------------------------------------


def run_delay_chain(ds: DataSet, store: Store, **options) -> dict[str, DataFrame]:
    """The two-pass delay estimate with its tables stored in ``store``.

    Stores ``prepared_stop_times``, the ``rejected_positions`` audit table,
    ``positions`` (by UTC day) without the flagged pings, ``speeds`` (by day)
    and ``stop_delays``.
    """
    t = delay_tables(ds.spark, ds.folder, store=store, timetable_folder=ds.timetable_folder, **options)
    return {"positions": t["clean_positions"], "prepared": t["prepared"], "rejected": t["rejected"],
            "speeds": t["speeds"], "stop_delays": t["stop_delays"]}


def run_observed_timetable(ds: DataSet, store: Store, base_feed: dict[str, DataFrame] | None = None,
                           **options) -> tuple[DataFrame, str]:
    """The flagship: delays, statistics, filled gaps and three published timetables.

    Exports the statistics as CSV and the adjusted table as bzip2 CSV, then
    publishes one feed per statistic (stop times in the standard column
    order, the base feed's other tables unchanged) into a new version below
    ``published``, all or nothing. Returns the published rows and their folder.
    """
    t = run_delay_chain(ds, store, **options)
    stats = D.delay_stats(t["stop_delays"])
    store.replace("delay_stats", stats)
    stats = store.read("delay_stats")
    export_csv(stats, store.path("exports/delay_stats"))
    filled = D.interpolate_full(D.attach_delays_full(t["prepared"], stats))
    adjusted = D.adjust_timetable(filled)
    store.replace("adjusted_stop_times", adjusted)
    adjusted = store.read("adjusted_stop_times")
    D.log_dataset_coverage(adjusted)
    export_csv(adjusted, store.path("exports/adjusted_stop_times"), compression="bzip2")
    published = D.publish_variants(adjusted)
    others = base_feed if base_feed is not None else {"stops": ds.stops}
    parts = {}
    for variant in D.STATISTICS:
        rows = published.filter(F.col("variant") == variant).drop("variant")
        parts[f"{variant}/stop_times"] = (rows, None)
        for name, table in others.items():
            parts[f"{variant}/{name}"] = (table, None)
    return published, store.publish("published", parts)


def build_observed_timetable(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Run the flagship over ``folder``; returns the published stop times (all variants)."""
    store = _store(spark, "observed_timetable", store_root)
    _, target = run_observed_timetable(DataSet(spark, folder), store)
    out = None
    for variant in D.STATISTICS:
        part = (spark.read.options(**CSV_OPTIONS).schema(_published_schema()).csv(f"{target}/{variant}/stop_times")
                .select(F.lit(variant).alias("variant"), "*"))
        out = part if out is None else out.unionByName(part)
    return out


def _published_schema() -> str:
    types = TT.STOP_TIME_TYPES
    return ", ".join(f"{c} {types[c]}" for c in TT.STOP_TIME_COLUMNS)


def flag_bad_gps(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The audit table of rejected pings, replaced in the store."""
    store = _store(spark, "flag_bad_gps", store_root)
    return run_delay_chain(DataSet(spark, folder), store)["rejected"]


def stop_delays(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Final per-ping delays; flagged pings deleted from the stored positions."""
    store = _store(spark, "stop_delays", store_root)
    return run_delay_chain(DataSet(spark, folder), store)["stop_delays"]


def delay_stats(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Delay statistics per trip and stop, also exported as CSV with a header."""
    store = _store(spark, "delay_stats", store_root)
    stats = D.delay_stats(run_delay_chain(DataSet(spark, folder), store)["stop_delays"])
    store.replace("delay_stats", stats)
    export_csv(store.read("delay_stats"), store.path("exports/delay_stats"))
    return store.read("delay_stats")


def adjust_timetable(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The observed timetable, exported as bzip2-compressed CSV with a header."""
    store = _store(spark, "adjust_timetable", store_root)
    t = run_delay_chain(DataSet(spark, folder), store)
    filled = D.interpolate_full(D.attach_delays_full(t["prepared"], D.delay_stats(t["stop_delays"])))
    store.replace("adjusted_stop_times", D.adjust_timetable(filled))
    adjusted = store.read("adjusted_stop_times")
    export_csv(adjusted, store.path("exports/adjusted_stop_times"), compression="bzip2")
    return adjusted


def publish_timetables(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The three published stop-time tables, written as feeds."""
    store = _store(spark, "publish_timetables", store_root)
    return run_observed_timetable(DataSet(spark, folder), store)[0]


def incremental_speeds(spark: SparkSession, folder: str, new_poll_ids: list[int] | None = None,
                       store_root: str | None = None) -> DataFrame:
    """Refresh stored speeds for the UTC days that received new pings only.

    Pings of the other polls are stored first with their speeds; then the
    new pings are appended by day and the speeds of the touched days are
    recomputed over all stored pings of those days, overwriting only those
    day partitions. Returns the whole speeds table afterwards.
    """
    ds = DataSet(spark, folder)
    store = _store(spark, "incremental_speeds", store_root)
    polls = ds.polls
    if new_poll_ids is None:
        total = polls.count()
        new = (PL.number_polls(polls).filter(F.col("poll_number") >= total // 2)
               .select(F.col("id").alias("poll_id")))
    else:
        new = spark.createDataFrame([(int(i),) for i in new_poll_ids], "poll_id long")
    stored = stored_pings(spark, folder).withColumn("day", utc_day("timestamp"))
    old_pings = stored.join(new, "poll_id", "left_anti")
    new_pings = stored.join(new, "poll_id", "left_semi")
    store.append("positions", old_pings, partition_by=["day"])
    speed_cols = [c for c in TR.SPEED_COLUMNS] + ["day"]
    store.replace("speeds", TR.estimate_speeds(store.read("positions")).withColumn("day", utc_day("timestamp"))
                  .select(*speed_cols), partition_by=["day"])
    store.append("positions", new_pings, partition_by=["day"])
    # One row per UTC day; reading the list lets the scan below prune to the touched day partitions.
    touched = [r["day"] for r in new_pings.select("day").distinct().collect()]
    touched_pings = store.read("positions").filter(F.col("day").isin(touched))
    refreshed = TR.estimate_speeds(touched_pings).withColumn("day", utc_day("timestamp")).select(*speed_cols)
    store.replace("speeds", refreshed, partition_by=["day"], only_given_partitions=True)
    return store.read("speeds").select("position_id", "trip_id", "current_stop_sequence", "timestamp", "speed_ms")


def update_daily_delays(batch: DataSet, store: Store, prepared: DataFrame) -> list[dt.date]:
    """Add a batch of polls to the store and work out the delay statistics of the days that it changes.

    ``positions`` and ``daily_delay_stats`` are kept by UTC day. Only days with a
    report that the store doesn't hold yet, or holds with a larger id, are
    read and written again; a trip's pings never count across days, so the
    others cannot change. Returns the changed days; a batch added again changes none.
    """
    fresh = P.stored_positions(batch.positions, batch.polls).withColumn("day", utc_day("timestamp"))
    store.replace("arrived_positions", fresh.where("day is not null"))
    arrived = store.read("arrived_positions")
    if store.exists("positions"):
        # One row per UTC day; the lists of days let scans prune to their partitions.
        days = [r.day for r in arrived.select("day").distinct().collect()]
        known = store.read("positions").where(F.col("day").isin(days))
        held = known.groupBy("identifier_hash").agg(F.min("id").alias("held_id"))
        news = arrived.join(held.hint("shuffle_hash"), "identifier_hash", "left").where("held_id is null or id < held_id").drop("held_id")
        changed = [r.day for r in news.select("day").distinct().collect()]
        replaced = news.where(F.col("day").isin(changed)).select("identifier_hash")
        merged = (known.where(F.col("day").isin(changed)).join(replaced.hint("shuffle_hash"), "identifier_hash", "left_anti")
                  .select(*news.columns).unionByName(news))
    else:
        changed, merged = [r.day for r in arrived.select("day").distinct().collect()], arrived
    if changed:
        store.replace("changed_positions", merged)
        merged = store.read("changed_positions")
        # The pings come last: after a failure in between, the same batch changes the same days again.
        daily = D.daily_delay_stats(D.estimate_delays(merged.drop("day"), prepared)["stop_delays"])
        store.replace("daily_delay_stats", daily, partition_by=["day"], only_given_partitions=store.exists("daily_delay_stats"))
        store.replace("positions", merged, partition_by=["day"], only_given_partitions=store.exists("positions"))
    return changed


def incremental_timetable(spark: SparkSession, folder: str, new_poll_ids: list[int] | None = None,
                          store_root: str | None = None) -> DataFrame:
    """Bring the observed timetable up to date after new polls; returns the daily delay statistics.

    All other polls are in the store first. The mean, min and max timetables are made
    from the merged daily statistics, so no old ping is read for them. ``recomputed`` tells the days
    that the new polls changed. By default the new polls are the second half by time of receipt.
    """
    ds, store = DataSet(spark, folder), _store(spark, "incremental_timetable", store_root)
    numbered = PL.number_polls(ds.polls)
    new = (F.col("poll_number") >= numbered.count() // 2 if new_poll_ids is None
           else F.col("id").isin([int(i) for i in new_poll_ids]))
    store.replace("poll_batches", numbered.select(F.col("id").alias("poll_id"), new.alias("new")))
    dealt = store.read("poll_batches")
    store.replace("prepared_stop_times", TT.prepare_timetable(ds.stop_times, ds.stops))
    prepared = store.read("prepared_stop_times")
    if not store.exists("positions"):
        update_daily_delays(PollBatch(spark, folder, dealt.where("not new").select("poll_id")), store, prepared)
    changed = update_daily_delays(PollBatch(spark, folder, dealt.where("new").select("poll_id")), store, prepared)
    daily = store.read("daily_delay_stats")
    filled = D.interpolate_full(D.attach_delays_full(prepared, D.merge_daily_stats(daily)))
    store.replace("adjusted_stop_times", D.adjust_timetable(filled))
    return daily.select("day", "trip_id", "current_stop_sequence", "sample_size", "sum_delay_secs", "min_delay_secs",
                        "max_delay_secs", F.col("day").isin(changed).alias("recomputed"))


# --- history, extracts and reports ------------------------------------------------------------


def _register_published(store: Store, history: DataFrame, published: DataFrame, base_id: int | None,
                        run_time: dt.datetime | None) -> DataFrame:
    """Append three versions to the store's history and store the published stop times under their ids."""
    if not store.exists("timetable_versions"):
        store.append("timetable_versions", history)
    new = H.register_adjusted_timetables(store.read("timetable_versions"), base_id=base_id, run_time=run_time)
    store.replace("new_versions", new)
    new = store.read("new_versions")
    store.append("timetable_versions", H.history_rows(new))
    versions = new.select(F.col("delay_calculation").alias("variant"), F.col("id").alias("timetable_id"))
    store.append("versioned_stop_times", published.join(F.broadcast(versions), "variant"),  # three rows
                 partition_by=["timetable_id"])
    return new.select("delay_calculation", "adjusted", "base_timetable_id", "feed_update_time", "created_date",
                      "id", "timetable_path")


def register_adjusted_timetables(spark: SparkSession, folder: str, store_root: str | None = None,
                                 run_time: dt.datetime | None = None) -> DataFrame:
    """Add three adjusted versions (mean, min, max) to the version history, each with its stop times."""
    ds = DataSet(spark, folder)
    store = _store(spark, "register_adjusted_timetables", store_root)
    published, _ = run_observed_timetable(ds, store)
    return _register_published(store, ds.timetable_versions, published, None, run_time)


def refresh_timetable(spark: SparkSession, folder: str, store_root: str | None = None,
                      as_of: dt.date = dt.date(2024, 3, 11), max_age_days: int = 7,
                      archive_root: str | None = None) -> DataFrame:
    """Periodic run: newest base timetable and a recent capture, build, register three versions.

    The capture is the newest file named by date within ``max_age_days``;
    when none qualifies there is nothing to build and no version is added.
    With ``archive_root``, both are read from below it: the timetable from its
    zip archive and the capture from the folder of poll and ping tables that has
    its name without the suffix. Without, ``folder`` holds their tables itself.
    The published tables are stored under the new version ids.
    """
    ds = DataSet(spark, folder)
    store = _store(spark, "refresh_timetable", store_root)
    capture = H.recent_capture(ds.archive_files, as_of, max_age_days).first()
    base = H.latest_timetable(ds.timetable_versions, adjusted=False).first()
    if capture is None or base is None:
        log.warning("nothing to refresh: capture=%s base=%s", capture, base)
        return spark.createDataFrame([], "delay_calculation string, adjusted boolean, base_timetable_id long, "
                                         "feed_update_time timestamp, created_date timestamp, id long, "
                                         "timetable_path string")
    log.info("refreshing timetable %s with capture %s", base["timetable_path"], capture["path"])
    chosen = ds
    if archive_root is not None:
        feed = read_timetable_archives(spark, f"{archive_root}/{base['timetable_path']}")
        for name in ("stops", "stop_times"):
            store.replace(f"base_timetable/gtfs_{name}.parquet", feed[name].drop("archive"))
        chosen = DataSet(spark, f"{archive_root}/{capture['path'].rsplit('.', 1)[0]}", store.path("base_timetable"))
    published, _ = run_observed_timetable(chosen, store)
    return _register_published(store, ds.timetable_versions, published, base["id"],
                               dt.datetime.combine(as_of, dt.time()))


def build_timetable_history(pings: DataFrame, stop_times: DataFrame, stops: DataFrame, versions: DataFrame,
                            store: Store, run_time: dt.datetime | None = None) -> DataFrame:
    """An observed timetable for each base timetable, from the pings of the time it was in force.

    ``stop_times`` has the rows of every base version, named by
    ``base_timetable_id``. A ping belongs to the version created last before it.
    Trips are named by version and trip throughout, so one run of the delay
    estimate serves all versions and nothing crosses from one to the next.
    The mean, min and max timetables are stored under version ids of their own,
    registered with their base; those of earlier runs stay. Returns the observed
    arrivals per version and stop time, for versions with pings.
    """
    trip = F.concat_ws(":", "base_timetable_id", "trip_id")
    dated = pings.withColumn("base_timetable_id", H.version_in_force("timestamp", versions)) \
        .where("base_timetable_id is not null")
    store.replace("dated_positions", dated.withColumn("trip_id", F.when(F.col("trip_id").isNotNull(), trip)))
    dated = store.read("dated_positions")
    used = dated.select("base_timetable_id").distinct()
    named = stop_times.join(used, "base_timetable_id", "left_semi").withColumn("trip_id", trip)
    store.replace("prepared_by_version", TT.prepare_timetable(named, stops))
    sched = store.read("prepared_by_version")
    delays = D.estimate_delays(dated.drop("base_timetable_id"), sched)["stop_delays"]
    filled = D.interpolate_full(D.attach_delays_full(sched, D.delay_stats(delays))).where("dataset != 'avl_delays_only'")
    store.replace("filled_by_version", filled)
    filled = store.read("filled_by_version")

    base = F.substring_index("trip_id", ":", 1).cast("long").alias("base_timetable_id")
    own_trip = F.expr("substring(trip_id, instr(trip_id, ':') + 1)").alias("trip_id")
    if not store.exists("timetable_versions"):
        store.append("timetable_versions", versions)
    store.replace("new_versions", H.adjusted_versions(store.read("timetable_versions"),
                                                      used.withColumnRenamed("base_timetable_id", "id"), run_time))
    new = store.read("new_versions")
    published = D.publish_variants(D.adjust_timetable(filled))
    published = published.select("variant", base, own_trip, *[c for c in TT.STOP_TIME_COLUMNS if c != "trip_id"])
    ids = new.select(F.col("delay_calculation").alias("variant"), "base_timetable_id", F.col("id").alias("timetable_id"))
    store.append("versioned_stop_times", published.join(ids, ["variant", "base_timetable_id"]).drop("base_timetable_id"),
                 partition_by=["timetable_id"])
    store.append("timetable_versions", H.history_rows(new))
    observed = [(F.col("arrival_secs") + F.coalesce(f"{s}_delay", F.lit(0.0))).alias(f"{s}_arrival_secs")
                for s in D.STATISTICS]
    return filled.select(base, own_trip, "stop_sequence", "arrival_secs", "sample_size", *observed)


AREA_DEFAULT = (350000.0, 500000.0, 150000.0, 300000.0)


def area_extract(spark: SparkSession, folder: str, store_root: str | None = None,
                 bounds: tuple[float, float, float, float] = AREA_DEFAULT) -> DataFrame:
    """Cut positions, speeds, prepared stop times and stop delays to a grid rectangle.

    ``bounds`` is (min_east, max_east, min_north, max_north), strict. Pings
    and speeds are tested on vehicle coordinates; stop times and delays on
    stop coordinates. Each cut is exported as CSV; returns rows per table.
    """
    ds = DataSet(spark, folder)
    store = _store(spark, "area_extract", store_root)
    t = run_delay_chain(ds, store)
    x0, x1, y0, y1 = bounds
    sched = t["prepared"]
    delays = t["stop_delays"].join(sched.select("trip_id", F.col("stop_sequence").alias("current_stop_sequence"),
                                                "stop_east", "stop_north"), ["trip_id", "current_stop_sequence"])
    cuts = {
        "positions": P.within_grid_box(t["positions"].drop("day"), "easting", "northing", x0, x1, y0, y1),
        "speeds": P.within_grid_box(t["speeds"], "easting", "northing", x0, x1, y0, y1),
        "stop_times": P.within_grid_box(sched, "stop_east", "stop_north", x0, x1, y0, y1),
        "stop_delays": P.within_grid_box(delays, "stop_east", "stop_north", x0, x1, y0, y1),
    }
    rows = []
    for name, df in cuts.items():
        path = store.path(f"area/{name}")
        export_csv(df, path)
        rows.append((name, spark.read.option("header", True).csv(path).count(), path))
    return spark.createDataFrame(rows, "table string, rows long, path string")


def area_positions(spark: SparkSession, folder: str, store_root: str | None = None,
                   min_east: float = 350000, max_east: float = 500000, min_north: float = 350000,
                   max_north: float = 500000) -> DataFrame:
    """Stored pings strictly inside a grid rectangle, exported as CSV."""
    ds = DataSet(spark, folder)
    store = _store(spark, "area_positions", store_root)
    cut = P.within_grid_box(stored_pings(spark, folder).select("id", "easting", "northing"),
                            "easting", "northing", min_east, max_east, min_north, max_north)
    path = store.path("exports/area_positions")
    export_csv(cut, path)
    return spark.read.option("header", True).schema("id long, easting double, northing double").csv(path)


def trip_traces(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """On-trip pings written in trip, sequence and time order across files."""
    ds = DataSet(spark, folder)
    store = _store(spark, "trip_traces", store_root)
    ordered = TR.trip_traces(stored_pings(spark, folder))
    ordered.write.mode("overwrite").parquet(store.path("exports/trip_traces"))
    return ordered


def feed_quality_report(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Every table behind the feed-quality report, written to the store; returns rows per table."""
    ds = DataSet(spark, folder)
    store = _store(spark, "feed_quality_report", store_root)
    stored = stored_pings(spark, folder)
    counts = Q.poll_age_counts(stored, ds.polls)
    store.replace("poll_age_counts", counts)
    counts = store.read("poll_age_counts")
    bands = Q.poll_age_bands(counts)
    totals = Q.poll_totals(bands)
    cycles = Q.ingest_cycles(log_lines(ds.collector_logs))
    store.replace("ingest_cycles", cycles)
    cycles = store.read("ingest_cycles")
    tables = {
        "poll_age_bands": bands, "poll_totals": totals,
        "rolling_poll_counts": Q.rolling_poll_counts(totals, bands),
        "age_histogram": Q.age_histogram(stored),
        "profile_positions": Q.profile_positions(stored),
        "profile_polls": Q.profile(ds.polls, {"all": F.lit(True)}),
        "cumulative_rows": Q.cumulative_rows(cycles),
        "flag_slow_cycles": Q.flag_slow_cycles(cycles),
        "cycle_time_stats": Q.cycle_time_stats(cycles),
        "rolling_cycle_mean": Q.rolling_cycle_mean(cycles),
    }
    rows = [("poll_age_counts", counts.count()), ("ingest_cycles", cycles.count())]
    for name, df in tables.items():
        store.replace(name, df)
        rows.append((name, store.read(name).count()))
    return spark.createDataFrame(rows, "table string, rows long")


def _collect_siri(docs: DataFrame, store: Store) -> DataFrame:
    """Store the deliveries and activities of SIRI documents; returns all activities with their check.

    Accepted activities of every well-formed document are stored, linked to
    their delivery by ``doc_id``. Malformed documents, deliveries that lack a
    required tag and activities that do go to ``siri_quarantine``. Documents that
    the store already holds are not stored again. The XML is parsed once, into
    ``siri_parsed``, and all else reads the elements from there.
    """
    store.replace("siri_parsed", S.parse_documents(docs).drop("xml"))
    parsed = store.read("siri_parsed")
    checked, deliveries = S.activities(parsed), S.deliveries(parsed)
    bad = F.col("reject_reason").isNotNull()
    quarantine = deliveries.filter(bad).select("doc_id", F.lit(None).cast("int").alias("activity_index"),
                                               F.col("reject_reason").alias("reason")) \
        .unionByName(checked.filter(bad).select("doc_id", "activity_index", F.col("reject_reason").alias("reason")))
    store.append_new("siri_activities", checked.filter(~bad), "doc_id")
    store.append_new("siri_quarantine", quarantine, "doc_id")
    store.append_new("siri_deliveries", deliveries.filter(F.coalesce("reject_reason", F.lit("")) != "malformed"), "doc_id")
    return checked


def siri_activities(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Every vehicle activity with its reject reason; the good ones stored, the bad ones quarantined."""
    return _collect_siri(DataSet(spark, folder).siri_documents, _store(spark, "siri_activities", store_root))


def collect_siri(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Whole XML ingest of ``folder``; returns the stored activities."""
    store = _store(spark, "collect_siri", store_root)
    _collect_siri(DataSet(spark, folder).siri_documents, store)
    return store.read("siri_activities")


def quarantine_snapshots(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Store valid polls, and the rejected ones with their reason in a table of their own; returns the latter."""
    ds = DataSet(spark, folder)
    store = _store(spark, "quarantine_snapshots", store_root)
    store.append_new("polls", PL.valid_polls(ds.polls), "id")
    store.append_new("quarantine", PL.quarantine_snapshots(ds.polls, ds.positions), "poll_id")
    return store.read("quarantine")
