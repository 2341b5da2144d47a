"""Poll (feed snapshot) checks, numbering and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.enums import enum_name
from transitlens.operators.ordered import row_numbers

SUPPORTED_VERSION = "2.0"


def poll_reject_reason() -> F.Column:
    """The first failing header rule of a poll, or NULL when it may be stored.

    'missing_field' when the header time, version or incrementality is NULL;
    'bad_version' when the version is not exactly 2.0; 'not_full_dataset'
    when the snapshot is a differential one.
    """
    return (F.when(F.col("header_timestamp").isNull() | F.col("gtfs_realtime_version").isNull()
                   | F.col("incrementality").isNull(), F.lit("missing_field"))
            .when(F.col("gtfs_realtime_version") != SUPPORTED_VERSION, F.lit("bad_version"))
            .when(F.col("incrementality") != 0, F.lit("not_full_dataset")))


def validate_polls(polls: DataFrame) -> DataFrame:
    """Every poll with its incrementality name and reject reason (NULL when valid)."""
    return polls.select(
        "id", "header_timestamp", "gtfs_realtime_version",
        enum_name("incrementality", "incrementality").alias("incrementality_name"),
        poll_reject_reason().alias("reject_reason"),
    )


def valid_polls(polls: DataFrame) -> DataFrame:
    """Polls whose header passes every rule; these are the storable snapshots."""
    return polls.filter(poll_reject_reason().isNull())


def quarantine_snapshots(polls: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per rejected poll: its reason and how many vehicle entities it held.

    Pings are counted per poll first (map-side partial aggregation), so only
    one row per poll crosses the network for the join.
    """
    bad = polls.select(F.col("id").alias("poll_id"), poll_reject_reason().alias("reason")) \
        .filter(F.col("reason").isNotNull())
    counts = positions.groupBy("poll_id").agg(F.count(F.lit(1)).alias("entities"))
    return (bad.join(counts, "poll_id", "left")
            .select("poll_id", "reason", F.coalesce("entities", F.lit(0)).cast("long").alias("entities")))


def number_polls(polls: DataFrame) -> DataFrame:
    """Dense poll numbers from 0 in order of receipt (ties by id).

    Numbered with range-partitioned pieces and per-piece offsets rather than
    one global window, so no task holds the whole poll table.
    """
    return row_numbers(polls.select("id", "received_at"), [], ["received_at", "id"], "poll_number") \
        .select("id", "poll_number")


def poll_range(polls: DataFrame, positions: DataFrame, first: int = 0, last: int | None = None) -> DataFrame:
    """Pings of polls numbered ``first`` to ``last`` inclusive (None: to the end), with the number."""
    if last is not None and first > last:
        raise ValueError(f"poll range is empty: first ({first}) > last ({last})")
    chosen = (number_polls(polls)
              .filter((F.col("poll_number") >= first) & (F.lit(True) if last is None else F.col("poll_number") <= last))
              .select(F.col("id").alias("poll_id"), "poll_number"))
    return positions.select("id", "poll_id").join(chosen, "poll_id", "inner") \
        .select("id", "poll_id", "poll_number")


# DuckDB statements over the stored tables (registered as views under their
# own names) that state the same results; the tests compare the two.

VALIDATE_POLLS_SQL = """
SELECT id, header_timestamp, gtfs_realtime_version,
       CASE incrementality WHEN 0 THEN 'FULL_DATASET' WHEN 1 THEN 'DIFFERENTIAL' END AS incrementality_name,
       CASE WHEN header_timestamp IS NULL OR gtfs_realtime_version IS NULL OR incrementality IS NULL
                 THEN 'missing_field'
            WHEN gtfs_realtime_version <> '2.0' THEN 'bad_version'
            WHEN incrementality <> 0 THEN 'not_full_dataset' END AS reject_reason
FROM feed_polls
"""

QUARANTINED_POLLS_SQL = """
WITH v AS (
  SELECT id AS poll_id,
         CASE WHEN header_timestamp IS NULL OR gtfs_realtime_version IS NULL OR incrementality IS NULL
                   THEN 'missing_field'
              WHEN gtfs_realtime_version <> '2.0' THEN 'bad_version'
              WHEN incrementality <> 0 THEN 'not_full_dataset' END AS reason
  FROM feed_polls)
SELECT v.poll_id, v.reason, (SELECT count(*) FROM vehicle_positions p WHERE p.poll_id = v.poll_id) AS entities
FROM v WHERE v.reason IS NOT NULL
"""

POLL_NUMBERS_SQL = """
SELECT id, row_number() OVER (ORDER BY received_at, id) - 1 AS poll_number FROM feed_polls
"""
