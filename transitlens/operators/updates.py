"""Trip updates: predicted arrival and departure per stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.enums import enum_name
from transitlens.operators.positions import normalise_trip_id


def trip_update_stops(trip_updates: DataFrame) -> DataFrame:
    """One row per predicted stop of each trip update; an empty list gives no row.

    The stop relationship defaults to SCHEDULED; arrival and departure fields
    are NULL when their struct is absent.
    """
    rows = trip_updates.select("update_id", "poll_id", "trip",
                               F.posexplode("stop_time_update").alias("update_index", "u"))
    u = F.col("u")
    return rows.select(
        "update_id", F.col("update_index").cast("int"), "poll_id",
        normalise_trip_id(F.col("trip.trip_id")).alias("trip_id"),
        u["stop_sequence"].alias("stop_sequence"), u["stop_id"].alias("stop_id"),
        enum_name(u["schedule_relationship"], "stop_schedule_relationship").alias("schedule_relationship"),
        u["arrival"]["delay"].alias("arrival_delay"), u["arrival"]["time"].alias("arrival_time"),
        u["arrival"]["uncertainty"].alias("arrival_uncertainty"),
        u["departure"]["delay"].alias("departure_delay"), u["departure"]["time"].alias("departure_time"),
        u["departure"]["uncertainty"].alias("departure_uncertainty"))


# DuckDB statements over the stored tables (registered as views under their
# own names) that state the same results; the tests compare the two.

PREDICTED_STOPS_SQL = """
SELECT update_id, CAST(i - 1 AS INTEGER) AS update_index, poll_id,
       nullif(regexp_replace(trip.trip_id, '^\\s+|\\s+$', '', 'g'), '') AS trip_id,
       u.stop_sequence, u.stop_id,
       CASE coalesce(u.schedule_relationship, 0) WHEN 0 THEN 'SCHEDULED' WHEN 1 THEN 'SKIPPED'
            WHEN 2 THEN 'NO_DATA' END AS schedule_relationship,
       u.arrival.delay AS arrival_delay, u.arrival."time" AS arrival_time,
       u.arrival.uncertainty AS arrival_uncertainty,
       u.departure.delay AS departure_delay, u.departure."time" AS departure_time,
       u.departure.uncertainty AS departure_uncertainty
FROM (SELECT *, unnest(stop_time_update) AS u, generate_subscripts(stop_time_update, 1) AS i FROM trip_updates)
"""
