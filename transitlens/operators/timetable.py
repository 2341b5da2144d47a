"""The schedule side: locate stops, time stop times and space them.

``prepare_timetable`` is the schedule every delay job joins against. Its
checks (unknown stop, repeated key, unparseable clock) are evaluated inside
the plan with ``raise_error``, so a bad timetable fails the job that reads it
without an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.clocks import clock_to_seconds
from transitlens.functions.geo import planar_distance, project_to_grid

# The stop-time file columns, in the published order.
STOP_TIME_COLUMNS = (
    "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "stop_headsign",
    "pickup_type", "drop_off_type", "shape_dist_traveled", "timepoint", "stop_direction_name",
)

# The stop file columns and their types.
STOP_COLUMNS = {
    "stop_id": "string", "stop_code": "string", "stop_name": "string", "stop_lat": "double",
    "stop_lon": "double", "wheelchair_boarding": "int", "location_type": "double",
    "parent_station": "string", "platform_code": "string",
}

STOP_TIME_TYPES = {
    "trip_id": "string", "arrival_time": "string", "departure_time": "string", "stop_id": "string",
    "stop_sequence": "int", "stop_headsign": "string", "pickup_type": "int", "drop_off_type": "int",
    "shape_dist_traveled": "double", "timepoint": "int", "stop_direction_name": "string",
}

PREPARED_COLUMNS = STOP_TIME_COLUMNS + ("stop_east", "stop_north", "arrival_secs", "departure_secs",
                                        "stop_distance_metres")


def locate_stops(stops: DataFrame) -> DataFrame:
    """Grid coordinates of every stop (NULL when the stop has no coordinates)."""
    located = project_to_grid(stops.select("stop_id", "stop_lat", "stop_lon"), "stop_lat", "stop_lon",
                              "stop_east", "stop_north")
    return located.select("stop_id", "stop_east", "stop_north")


def _fail_when(condition: F.Column, message: F.Column) -> F.Column:
    """A filter predicate that is true, or fails the query when ``condition`` holds."""
    return F.when(condition, F.raise_error(message)).otherwise(F.lit(True))


def prepare_timetable(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Located, timed and spaced schedule: one row per stop time.

    Adds stop grid coordinates, clock seconds, and the distance to the trip's
    stop whose sequence is exactly one less (NULL for the first stop, after
    a numbering gap, or without coordinates). Fails on a stop id missing from
    ``stops``, a repeated (trip, stop sequence) or an unparseable clock.

    The stop table is small and joined as Spark chooses (a broadcast while it
    fits the broadcast threshold). One shuffle by trip serves both windows.
    """
    located = locate_stops(stops).withColumn("__known", F.lit(True))
    st = stop_times.select(*STOP_TIME_COLUMNS).join(located, "stop_id", "left")
    st = st.filter(_fail_when(F.col("__known").isNull(),
                              F.concat(F.lit("stop time refers to unknown stop_id '"),
                                       F.coalesce(F.col("stop_id"), F.lit("NULL")), F.lit("'"))))
    st = st.withColumns({
        "arrival_secs": clock_to_seconds("arrival_time"),
        "departure_secs": clock_to_seconds("departure_time"),
    })
    by_trip = Window.partitionBy("trip_id").orderBy("stop_sequence")
    by_key = Window.partitionBy("trip_id", "stop_sequence")
    st = st.withColumns({
        "__copies": F.count(F.lit(1)).over(by_key),
        "__prev_seq": F.lag("stop_sequence").over(by_trip),
        "__prev_east": F.lag("stop_east").over(by_trip),
        "__prev_north": F.lag("stop_north").over(by_trip),
    })
    st = st.filter(_fail_when(F.col("__copies") > 1,
                              F.format_string("repeated stop time key: trip_id '%s', stop_sequence %s",
                                              F.col("trip_id"), F.col("stop_sequence"))))
    st = st.withColumn("stop_distance_metres", F.when(
        F.col("__prev_seq") == F.col("stop_sequence") - 1,
        planar_distance("__prev_east", "__prev_north", "stop_east", "stop_north")))
    return st.select(*PREPARED_COLUMNS)


def stop_spacing_ordered(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Distance to the previous row of the trip, whatever the numbering gap."""
    st = stop_times.select("trip_id", "stop_sequence", "stop_id").join(locate_stops(stops), "stop_id", "left")
    w = Window.partitionBy("trip_id").orderBy("stop_sequence")
    return st.select(
        "trip_id", "stop_sequence",
        planar_distance(F.lag("stop_east").over(w), F.lag("stop_north").over(w), F.col("stop_east"),
                        F.col("stop_north")).alias("stop_distance_metres"))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur more than once, with their counts."""
    return df.groupBy(*keys).count().filter("count > 1")


def join_coverage(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Matched, left-only, right-only and total rows of an outer join on ``keys``."""
    lk = left.select(*keys).withColumn("__l", F.lit(True))
    rk = right.select(*keys).withColumn("__r", F.lit(True))
    j = lk.join(rk, keys, "full")
    return j.agg(F.count_if(F.col("__l").isNotNull() & F.col("__r").isNotNull()).alias("both"),
                 F.count_if(F.col("__r").isNull()).alias("left_only"),
                 F.count_if(F.col("__l").isNull()).alias("right_only"),
                 F.count(F.lit(1)).alias("total"))


def timetable_key_check(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """The four cardinality and coverage guards of the timetable joins.

    stop_times_key and stops_key count repeated keys; unknown_stop counts
    stop times whose stop is missing; unused_stop counts stops no stop time
    uses (informational, always passes).
    """
    st_dups = duplicate_keys(stop_times, ["trip_id", "stop_sequence"]).agg(F.count(F.lit(1)).alias("n"))
    stop_dups = duplicate_keys(stops, ["stop_id"]).agg(F.count(F.lit(1)).alias("n"))
    unknown = stop_times.select("stop_id").join(stops.select("stop_id"), "stop_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("n"))
    unused = stops.select("stop_id").join(stop_times.select("stop_id"), "stop_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("n"))
    parts = [st_dups.select(F.lit("stop_times_key").alias("check"), "n"),
             stop_dups.select(F.lit("stops_key").alias("check"), "n"),
             unknown.select(F.lit("unknown_stop").alias("check"), "n"),
             unused.select(F.lit("unused_stop").alias("check"), "n")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.col("n").cast("long").alias("offending"),
                      ((F.col("n") == 0) | (F.col("check") == "unused_stop")).alias("passed"))


def typed_stops(stops: DataFrame, *keep: str) -> DataFrame:
    """The stops member cast by column name, then the columns ``keep``; fails when ``stop_id`` is absent.

    Columns are matched by name, so their order in the file does not matter;
    optional columns that are absent come back as NULL.
    """
    if "stop_id" not in stops.columns:
        raise ValueError("timetable stops member has no stop_id column")
    return stops.select(*[
        (F.col(name).cast(t) if name in stops.columns else F.lit(None).cast(t)).alias(name)
        for name, t in STOP_COLUMNS.items()], *keep)


def typed_stop_times(stop_times: DataFrame, *keep: str) -> DataFrame:
    """The stop-times member cast by column name, then the columns ``keep``; fails on missing required columns."""
    required = ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence")
    missing = [c for c in required if c not in stop_times.columns]
    if missing:
        raise ValueError(f"timetable stop_times member lacks columns: {', '.join(missing)}")
    return stop_times.select(*[
        (F.col(name).cast(t) if name in stop_times.columns else F.lit(None).cast(t)).alias(name)
        for name, t in STOP_TIME_TYPES.items()], *keep)


# DuckDB statements over the stored tables (registered as views under their
# own names) that state the same results; the tests compare the two.

TIMETABLE_KEY_CHECKS_SQL = """
WITH st AS (SELECT count(*) AS n FROM (SELECT trip_id, stop_sequence FROM gtfs_stop_times
                                       GROUP BY ALL HAVING count(*) > 1)),
     sk AS (SELECT count(*) AS n FROM (SELECT stop_id FROM gtfs_stops GROUP BY ALL HAVING count(*) > 1)),
     uk AS (SELECT count(*) AS n FROM gtfs_stop_times t WHERE NOT EXISTS
              (SELECT 1 FROM gtfs_stops s WHERE s.stop_id = t.stop_id)),
     un AS (SELECT count(*) AS n FROM gtfs_stops s WHERE NOT EXISTS
              (SELECT 1 FROM gtfs_stop_times t WHERE s.stop_id = t.stop_id))
SELECT 'stop_times_key' AS "check", n AS offending, n = 0 AS passed FROM st
UNION ALL SELECT 'stops_key', n, n = 0 FROM sk
UNION ALL SELECT 'unknown_stop', n, n = 0 FROM uk
UNION ALL SELECT 'unused_stop', n, true FROM un
"""
