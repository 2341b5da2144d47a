"""Trip trajectories: previous ping, segment speeds and one ping per stop.

A trajectory is one trip's pings on one UTC day in time order. Previous-ping
lookups are keyed by trip (and day), so the work spreads over all trips;
pings without a trip are removed before the shuffle. ``ordered.lag_by_key``
looks back within hours of a trip, so a trip id that holds a very large share of
the pings (a feed that puts one id on everything) is not one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.geo import planar_distance
from transitlens.functions.timecols import utc_day
from transitlens.operators.ordered import lag_by_key
from transitlens.operators.positions import on_trip

PREVIOUS_COLUMNS = ("prev_easting", "prev_northing", "prev_time", "distance_metres",
                    "delta_time_seconds", "speed_ms")
PREVIOUS_SOURCES = {"prev_easting": "easting", "prev_northing": "northing", "prev_time": "timestamp"}


def segment_columns(df: DataFrame) -> DataFrame:
    """Distance, elapsed seconds and speed from the ``prev_*`` columns.

    Speed is NULL when no time passed or there is no previous ping; the
    feed's own speed is not used.
    """
    delta = (F.unix_micros("timestamp") - F.unix_micros("prev_time")) / 1e6
    return df.withColumns({
        "distance_metres": planar_distance("prev_easting", "prev_northing", "easting", "northing"),
        "delta_time_seconds": delta.cast("double"),
    }).withColumn("speed_ms", F.try_divide(F.col("distance_metres"), F.col("delta_time_seconds")))


def with_previous_ping(stored: DataFrame) -> DataFrame:
    """On-trip pings with a time, each with its predecessor on the same trip and UTC day."""
    pings = on_trip(stored).filter(F.col("timestamp").isNotNull()).withColumn("day", utc_day("timestamp"))
    pings = lag_by_key(pings, ["trip_id", "day"], F.date_trunc("hour", "timestamp"), ["timestamp", "id"],
                       PREVIOUS_SOURCES)
    return segment_columns(pings)


def previous_ping(stored: DataFrame) -> DataFrame:
    """Previous ping and straight-line speed for every on-trip ping with a time."""
    return with_previous_ping(stored).select("id", "trip_id", *PREVIOUS_COLUMNS)


SPEED_COLUMNS = ("position_id", "trip_id", "current_stop_sequence", "timestamp", "current_status",
                 "easting", "northing", "prev_easting", "prev_northing", "prev_time", "distance_metres",
                 "delta_time_seconds", "speed_ms")


def stop_observations(segments: DataFrame, pick: str = "latest") -> DataFrame:
    """One ping per trip, stop sequence and UTC day, chosen after speeds exist.

    ``pick="latest"`` keeps the latest ping (ties by larger id);
    ``"earliest"`` the first. Pings without a stop sequence served as
    predecessors and are dropped here.
    """
    if pick == "latest":
        order = [F.col("timestamp").desc(), F.col("id").desc()]
    elif pick == "earliest":
        order = [F.col("timestamp").asc(), F.col("id").asc()]
    else:
        raise ValueError(f"pick must be 'latest' or 'earliest', not {pick!r}")
    w = Window.partitionBy("trip_id", "current_stop_sequence", "day").orderBy(*order)
    return (segments.filter(F.col("current_stop_sequence").isNotNull())
            .withColumn("__pick", F.row_number().over(w)).filter("__pick = 1").drop("__pick")
            .withColumnRenamed("id", "position_id"))


def estimate_speeds(stored: DataFrame, pick: str = "latest") -> DataFrame:
    """The speeds table: one estimate per trip, stop sequence and UTC day."""
    return stop_observations(with_previous_ping(stored), pick).select(*SPEED_COLUMNS)


def previous_ping_by_stop(stored: DataFrame) -> DataFrame:
    """Diagnostic: previous ping of the trip by stop sequence then time, days mixed.

    Gaps can be negative or NULL; speed is NULL when the gap is 0 or NULL.
    """
    pings = lag_by_key(on_trip(stored), ["trip_id"], F.coalesce("current_stop_sequence", F.lit(-1)),
                       ["current_stop_sequence", "timestamp", "id"], PREVIOUS_SOURCES)
    return segment_columns(pings).select("id", "trip_id", *PREVIOUS_COLUMNS)


def trip_traces(stored: DataFrame) -> DataFrame:
    """On-trip pings in trip, stop sequence and time order, for inspection.

    The global sort is a range-partitioned shuffle, so the written files
    follow one another in order.
    """
    return (on_trip(stored)
            .select("id", "trip_id", "current_stop_sequence", "timestamp", "latitude", "longitude")
            .orderBy("trip_id", F.col("current_stop_sequence").asc_nulls_first(),
                     F.col("timestamp").asc_nulls_first(), "id"))


def vehicle_daily_distance(clean_stored: DataFrame) -> DataFrame:
    """Distance per vehicle and UTC day over consecutive on-trip pings.

    ``clean_stored`` is the stored pings with bad GPS already removed.
    """
    segs = with_previous_ping(clean_stored)
    return (segs.groupBy("vehicle_id", "day")
            .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("trip_id").alias("trips"),
                 (F.sum(F.coalesce("distance_metres", F.lit(0.0))) / 1000.0).alias("distance_km")))
