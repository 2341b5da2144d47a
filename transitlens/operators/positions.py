"""Vehicle pings: decode, validate, project, fingerprint and dedupe.

The stored-ping table (``stored_positions``) is the base of every later job:
pings of valid polls, with a position and vehicle, projected to the grid,
typed, aged against their poll and reduced to one row per distinct report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.enums import enum_name
from transitlens.functions.geo import project_to_grid
from transitlens.functions.hashing import CONTENT_FIELDS, content_hashes, fingerprint
from transitlens.functions.text import blank_to_null, trim_space
from transitlens.functions.timecols import seconds_between
from transitlens.operators.polls import valid_polls

# Column order of the stored-ping table.
STORED_COLUMNS = (
    "id", "poll_id", "entity_id", "trip_id", "route_id", "direction_id", "start_time", "start_date",
    "schedule_relationship", "vehicle_id", "vehicle_label", "vehicle_license_plate",
    "vehicle_wheelchair_accessible", "latitude", "longitude", "easting", "northing", "bearing",
    "odometer", "speed", "current_stop_sequence", "stop_id", "current_status", "timestamp",
    "position_delay_seconds", "congestion_level", "occupancy_status", "is_deleted", "identifier_hash",
)

STRING_COLUMNS = ("trip_id", "route_id", "vehicle_id", "vehicle_label", "vehicle_license_plate", "stop_id")
#: More partitions than any table has.
EVERY_PARTITION = 1 << 30
START_TIME_PATTERN = r"^\d{1,2}:\d{2}:\d{2}$"


def parse_start_date(col: Column | str) -> Column:
    """A trip start date written ``yyyyMMdd`` or ``yyyy-MM-dd``; anything else is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.rlike(r"^\d{8}$"), F.try_to_date(c, "yyyyMMdd"))
            .when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd")))


def normalise_trip_id(col: Column | str) -> Column:
    """Trip id trimmed of white space; empty becomes NULL."""
    return blank_to_null(col)


def decode_positions(positions: DataFrame) -> DataFrame:
    """Typed pings: normalised trip fields and enum names, every row kept.

    Deleted entities and cancelled trips stay; the columns are there for
    callers to filter on. A NULL stop status means IN_TRANSIT_TO and a NULL
    wheelchair code NO_VALUE; other NULL or unknown codes stay NULL.
    """
    return positions.withColumns({
        "trip_id": normalise_trip_id("trip_id"),
        "start_date": parse_start_date("start_date"),
        "schedule_relationship": enum_name("schedule_relationship", "trip_schedule_relationship"),
        "vehicle_wheelchair_accessible": enum_name("vehicle_wheelchair_accessible", "wheelchair_accessible"),
        "current_status": enum_name("current_status", "vehicle_stop_status"),
        "congestion_level": enum_name("congestion_level", "congestion_level"),
        "occupancy_status": enum_name("occupancy_status", "occupancy_status"),
    })


def incomplete_reason() -> Column:
    """'no_position' without coordinates, 'no_vehicle' without a vehicle id, else NULL."""
    return (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_position"))
            .when(F.col("vehicle_id").isNull(), F.lit("no_vehicle")))


def complete_positions(positions: DataFrame) -> DataFrame:
    """Every ping with the reason it cannot be stored (NULL when it can)."""
    return positions.select("id", incomplete_reason().alias("reject_reason"))


def fingerprint_positions(positions: DataFrame) -> DataFrame:
    """Each ping's content digest; equal digests mean equal reports."""
    return positions.select("id", fingerprint(positions).alias("identifier_hash"))


def dedupe_positions(positions: DataFrame) -> DataFrame:
    """One row per distinct report: the first stored ping and how often it repeated.

    Grouping is on the digest with partial aggregation before the shuffle, so
    a report repeated millions of times costs one row per map task.
    """
    return (positions.withColumn("identifier_hash", fingerprint(positions))
            .groupBy("identifier_hash")
            .agg(F.min("id").alias("id"), F.min_by("poll_id", "id").alias("poll_id"),
                 (F.count(F.lit(1)) - 1).alias("repeats"))
            .select("id", "poll_id", "repeats"))


def position_age(positions: DataFrame, polls: DataFrame) -> DataFrame:
    """Seconds from each ping's own time to its poll's header time (staleness)."""
    heads = polls.select(F.col("id").alias("poll_id"), "header_timestamp")
    return (positions.select("id", "poll_id", "timestamp").join(heads, "poll_id", "left")
            .select("id", seconds_between("header_timestamp", "timestamp").alias("position_delay_seconds")))


def _first_ids(df: DataFrame, *key: Column | str) -> DataFrame:
    """The smallest id of each key, as ``first_id``."""
    return df.groupBy(*key).agg(F.min("id").alias("first_id")).select("first_id")


def _with_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of the ids. They are shuffled, but not sorted, so wide rows don't spill."""
    return df.join(ids.hint("shuffle_hash"), F.col("id") == F.col("first_id"), "left_semi")


def first_of_each_report(df: DataFrame, key: str = "identifier_hash") -> DataFrame:
    """Keep the row with the smallest id of each digest; ids are unique.

    Digests and ids alone are aggregated, before the shuffle already, so a
    report repeated millions of times is little work.
    """
    return _with_ids(df, _first_ids(df, key))


def _valid_complete(positions: DataFrame, polls: DataFrame, poll_columns: tuple[str, ...] = ()) -> DataFrame:
    """Decoded, complete and aged pings of valid polls (no projection, no digest)."""
    heads = valid_polls(polls).select(F.col("id").alias("poll_id"), "header_timestamp", *poll_columns)
    pings = decode_positions(positions).join(heads, "poll_id", "inner").filter(incomplete_reason().isNull())
    return pings.withColumn("position_delay_seconds", seconds_between("header_timestamp", "timestamp"))


def with_digest_and_grid(pings: DataFrame) -> DataFrame:
    """Pings with ``identifier_hash``, ``easting`` and ``northing``.

    Spark makes one method of neighbouring steps, and the JVM doesn't compile very long ones, which
    then take several times as long. Each coalesce leaves all partitions as they are and parts two steps.
    """
    digested = pings.coalesce(EVERY_PARTITION).withColumn("identifier_hash", fingerprint(pings))
    return project_to_grid(digested.coalesce(EVERY_PARTITION), "latitude", "longitude")


def storable_pings(positions: DataFrame, polls: DataFrame, poll_columns: tuple[str, ...] = ()) -> DataFrame:
    """Decoded, complete, projected and aged pings of valid polls, before dedupe.

    ``positions`` may be a streaming DataFrame (the polls are then joined as
    a static table each micro-batch); ``poll_columns`` carries extra poll
    fields such as ``received_at`` along.
    """
    return with_digest_and_grid(_valid_complete(positions, polls, poll_columns))


def stored_positions(positions: DataFrame, polls: DataFrame) -> DataFrame:
    """The stored-ping table: valid polls, complete pings, one row per report.

    Repeats have equal content fields (NULL equal to NULL, -0.0 equal to 0.0)
    and are found by short hashes of these, aggregated before the shuffle. The
    pings themselves are shuffled as they came, and decoded, projected and given
    their digest afterwards, where the work is spread over all shuffle partitions.
    """
    pings = _valid_complete(positions, polls)
    kept = _valid_complete(_with_ids(positions, _first_ids(pings, *content_hashes(pings))), polls)
    return with_digest_and_grid(kept).select(*STORED_COLUMNS)


def on_trip(df: DataFrame) -> DataFrame:
    """Pings that belong to a trip (trip id present after trimming)."""
    return df.filter(F.col("trip_id").isNotNull() & (F.length(trim_space("trip_id")) > 0))


def clean_positions(positions: DataFrame) -> DataFrame:
    """Raw pings tidied for reports: text trimmed, blanks NULL, dates typed."""
    start_time = blank_to_null("start_time")
    return positions.select(
        "id", *[blank_to_null(c).alias(c) for c in STRING_COLUMNS],
        parse_start_date(blank_to_null("start_date")).alias("start_date"),
        F.when(start_time.rlike(START_TIME_PATTERN), start_time).alias("start_time"),
    )


def within_latlon_box(positions: DataFrame, min_lat: float = 53.0, max_lat: float = 54.0,
                      min_lon: float = -2.0, max_lon: float = -1.0) -> DataFrame:
    """Pings inside a degree rectangle, edges included; pushed into the scan."""
    return positions.select("id", "latitude", "longitude").filter(
        F.col("latitude").between(min_lat, max_lat) & F.col("longitude").between(min_lon, max_lon))


def within_grid_box(df: DataFrame, x: str, y: str, min_x: float, max_x: float,
                    min_y: float, max_y: float) -> DataFrame:
    """Rows strictly inside a grid rectangle; a point on an edge is outside."""
    return df.filter((F.col(x) > min_x) & (F.col(x) < max_x) & (F.col(y) > min_y) & (F.col(y) < max_y))


def alert_ids(positions: DataFrame, trip_updates: DataFrame) -> DataFrame:
    """Distinct (poll, entity) pairs flagged with an alert in either table."""
    a = positions.filter(F.col("has_alert")).select("poll_id", "entity_id")
    b = trip_updates.filter(F.col("has_alert")).select("poll_id", "entity_id")
    return a.unionByName(b).distinct()


def ingest_counts(polls: DataFrame, positions: DataFrame, trip_updates: DataFrame) -> DataFrame:
    """Per poll: updates, pings and alerts received; pings stored, repeated, rejected.

    A ping is rejected without coordinates, or when its poll fails validation.
    Any other ping is repeated when one that isn't rejected either has the same
    content and a smaller id. Everything is aggregated per poll before the joins.
    """
    accepted = valid_polls(polls).select(F.col("id").alias("poll_id"), F.lit(True).alias("valid"))
    rejected = F.col("valid").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()
    first = (positions.withColumn("content", fingerprint(positions)).join(accepted, "poll_id").where(~rejected)
             .groupBy("content").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("is_first")))
    received = (positions.select("id", "poll_id", "latitude", "longitude")
                .join(accepted, "poll_id", "left").join(first, "id", "left")
                .groupBy("poll_id")
                .agg(F.count(F.lit(1)).alias("pings"), F.count_if(rejected).alias("rejected"),
                     F.count_if(~rejected & F.col("is_first").isNull()).alias("repeated")))
    updates = trip_updates.groupBy("poll_id").agg(F.count(F.lit(1)).alias("updates"))
    alerts = alert_ids(positions, trip_updates).groupBy("poll_id").agg(F.count(F.lit(1)).alias("alerts"))
    out = polls.select(F.col("id").alias("poll_id"))
    for part in (updates, received, alerts):
        out = out.join(part, "poll_id", "left")

    def z(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long")

    return out.select(
        "poll_id", z("updates").alias("updates"), z("pings").alias("pings"), z("alerts").alias("alerts"),
        (z("pings") - z("rejected") - z("repeated")).alias("stored"), z("repeated").alias("repeated"),
        z("rejected").alias("rejected"))


__all__ = [
    "CONTENT_FIELDS", "STORED_COLUMNS", "alert_ids", "clean_positions", "complete_positions",
    "decode_positions", "dedupe_positions", "fingerprint_positions", "first_of_each_report",
    "ingest_counts", "on_trip", "position_age", "storable_pings", "stored_positions",
    "with_digest_and_grid", "within_grid_box", "within_latlon_box",
]


# DuckDB statements over the stored tables (registered as views under their
# own names) that state the same results; the tests compare the two.

INCOMPLETE_PINGS_SQL = """
SELECT id, CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
                WHEN vehicle_id IS NULL THEN 'no_vehicle' END AS reject_reason
FROM vehicle_positions
"""

POSITION_AGE_SQL = """
SELECT p.id, CAST(epoch(f.header_timestamp) - epoch(p.timestamp) AS BIGINT) AS position_delay_seconds
FROM vehicle_positions p LEFT JOIN feed_polls f ON f.id = p.poll_id
"""

ALERTED_ENTITIES_SQL = """
SELECT DISTINCT poll_id, entity_id FROM (
  SELECT poll_id, entity_id FROM vehicle_positions WHERE has_alert
  UNION ALL
  SELECT poll_id, entity_id FROM trip_updates WHERE has_alert)
"""

REPORT_GROUPS_SQL = """
SELECT min(id) AS id, arg_min(poll_id, id) AS poll_id, count(*) - 1 AS repeats
FROM vehicle_positions
GROUP BY trip_id, route_id, direction_id, start_time, start_date, schedule_relationship, vehicle_id,
         vehicle_label, vehicle_license_plate, vehicle_wheelchair_accessible, latitude, longitude, bearing,
         odometer, speed, current_stop_sequence, stop_id, current_status, "timestamp", congestion_level,
         occupancy_status, is_deleted
"""

LATLON_BOX_SQL = """
SELECT id, latitude, longitude FROM vehicle_positions
WHERE latitude BETWEEN 53.0 AND 54.0 AND longitude BETWEEN -2.0 AND -1.0
"""

_DECODED_PINGS = """
decoded AS (
  SELECT p.id, p.poll_id,
         nullif(regexp_replace(p.trip_id, '^\\s+|\\s+$', '', 'g'), '') AS trip_id, p.route_id, p.direction_id,
         p.start_time,
         CASE WHEN regexp_matches(p.start_date, '^\\d{8}$') THEN CAST(try_strptime(p.start_date, '%Y%m%d') AS DATE)
              WHEN regexp_matches(p.start_date, '^\\d{4}-\\d{2}-\\d{2}$')
                   THEN CAST(try_strptime(p.start_date, '%Y-%m-%d') AS DATE) END AS start_date,
         CASE p.schedule_relationship WHEN 0 THEN 'SCHEDULED' WHEN 1 THEN 'ADDED' WHEN 2 THEN 'UNSCHEDULED'
              WHEN 3 THEN 'CANCELED' END AS schedule_relationship,
         p.vehicle_id, p.vehicle_label, p.vehicle_license_plate,
         CASE coalesce(p.vehicle_wheelchair_accessible, 0) WHEN 0 THEN 'NO_VALUE' WHEN 1 THEN 'UNKNOWN'
              WHEN 2 THEN 'WHEELCHAIR_ACCESSIBLE' WHEN 3 THEN 'WHEELCHAIR_INACCESSIBLE'
              END AS vehicle_wheelchair_accessible,
         p.latitude, p.longitude, p.bearing, p.odometer, p.speed, p.current_stop_sequence, p.stop_id,
         CASE coalesce(p.current_status, 2) WHEN 0 THEN 'INCOMING_AT' WHEN 1 THEN 'STOPPED_AT'
              WHEN 2 THEN 'IN_TRANSIT_TO' END AS current_status,
         p."timestamp",
         CASE p.congestion_level WHEN 0 THEN 'UNKNOWN_CONGESTION_LEVEL' WHEN 1 THEN 'RUNNING_SMOOTHLY'
              WHEN 2 THEN 'STOP_AND_GO' WHEN 3 THEN 'CONGESTION' WHEN 4 THEN 'SEVERE_CONGESTION'
              END AS congestion_level,
         CASE p.occupancy_status WHEN 0 THEN 'EMPTY' WHEN 1 THEN 'MANY_SEATS_AVAILABLE'
              WHEN 2 THEN 'FEW_SEATS_AVAILABLE' WHEN 3 THEN 'STANDING_ROOM_ONLY'
              WHEN 4 THEN 'CRUSHED_STANDING_ROOM_ONLY' WHEN 5 THEN 'FULL' WHEN 6 THEN 'NOT_ACCEPTING_PASSENGERS'
              END AS occupancy_status,
         p.is_deleted
  FROM vehicle_positions p)"""

_STORED_PINGS = """
valid AS (
  SELECT id, header_timestamp FROM feed_polls
  WHERE header_timestamp IS NOT NULL AND gtfs_realtime_version IS NOT NULL AND incrementality IS NOT NULL
    AND gtfs_realtime_version = '2.0' AND incrementality = 0),
storable AS (
  SELECT d.*, CAST(epoch(v.header_timestamp) - epoch(d."timestamp") AS BIGINT) AS position_delay_seconds
  FROM decoded d JOIN valid v ON v.id = d.poll_id
  WHERE d.latitude IS NOT NULL AND d.longitude IS NOT NULL AND d.vehicle_id IS NOT NULL),
stored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trip_id, route_id, direction_id, start_time, start_date, schedule_relationship, vehicle_id,
                   vehicle_label, vehicle_license_plate, vehicle_wheelchair_accessible, latitude, longitude,
                   bearing, odometer, speed, current_stop_sequence, stop_id, current_status, "timestamp",
                   congestion_level, occupancy_status, is_deleted
      ORDER BY id) AS copy
    FROM storable) WHERE copy = 1)"""

STORED_PINGS_CTE = "WITH" + _DECODED_PINGS + "," + _STORED_PINGS + "\n"

DECODED_PINGS_SQL = "WITH" + _DECODED_PINGS + """
SELECT id, poll_id, trip_id, start_date, start_time, schedule_relationship, vehicle_wheelchair_accessible,
       current_status, congestion_level, occupancy_status
FROM decoded
"""

ON_TRIP_PINGS_SQL = STORED_PINGS_CTE + """
SELECT id, trip_id FROM stored WHERE trip_id IS NOT NULL
"""

TIDY_PINGS_SQL = """
WITH t AS (
  SELECT id,
         nullif(regexp_replace(trip_id, '^\\s+|\\s+$', '', 'g'), '') AS trip_id,
         nullif(regexp_replace(route_id, '^\\s+|\\s+$', '', 'g'), '') AS route_id,
         nullif(regexp_replace(vehicle_id, '^\\s+|\\s+$', '', 'g'), '') AS vehicle_id,
         nullif(regexp_replace(vehicle_label, '^\\s+|\\s+$', '', 'g'), '') AS vehicle_label,
         nullif(regexp_replace(vehicle_license_plate, '^\\s+|\\s+$', '', 'g'), '') AS vehicle_license_plate,
         nullif(regexp_replace(stop_id, '^\\s+|\\s+$', '', 'g'), '') AS stop_id,
         nullif(regexp_replace(start_date, '^\\s+|\\s+$', '', 'g'), '') AS d,
         nullif(regexp_replace(start_time, '^\\s+|\\s+$', '', 'g'), '') AS s
  FROM vehicle_positions)
SELECT id, trip_id, route_id, vehicle_id, vehicle_label, vehicle_license_plate, stop_id,
       CASE WHEN regexp_matches(d, '^\\d{8}$') THEN CAST(try_strptime(d, '%Y%m%d') AS DATE)
            WHEN regexp_matches(d, '^\\d{4}-\\d{2}-\\d{2}$') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
            END AS start_date,
       CASE WHEN regexp_matches(s, '^\\d{1,2}:\\d{2}:\\d{2}$') THEN s END AS start_time
FROM t
"""

POLL_INGEST_COUNTS_SQL = STORED_PINGS_CTE + """,
judged AS (
  SELECT p.poll_id, v.id IS NULL OR p.latitude IS NULL OR p.longitude IS NULL AS bad,
         p.id > min(p.id) FILTER (WHERE v.id IS NOT NULL AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL)
           OVER (PARTITION BY trip_id, route_id, direction_id, start_time, start_date,
           schedule_relationship, vehicle_id, vehicle_label, vehicle_license_plate, vehicle_wheelchair_accessible,
           latitude, longitude, bearing, odometer, speed, current_stop_sequence, stop_id, current_status,
           "timestamp", congestion_level, occupancy_status, is_deleted) AS again
  FROM vehicle_positions p LEFT JOIN valid v ON v.id = p.poll_id),
received AS (
  SELECT poll_id, count(*) AS pings, count(*) FILTER (WHERE bad) AS rejected,
         count(*) FILTER (WHERE NOT bad AND again) AS repeated
  FROM judged GROUP BY poll_id),
upd AS (SELECT poll_id, count(*) AS updates FROM trip_updates GROUP BY poll_id),
al AS (SELECT poll_id, count(*) AS alerts FROM (
         SELECT poll_id, entity_id FROM vehicle_positions WHERE has_alert
         UNION SELECT poll_id, entity_id FROM trip_updates WHERE has_alert) GROUP BY poll_id)
SELECT f.id AS poll_id, coalesce(u.updates, 0) AS updates, coalesce(r.pings, 0) AS pings,
       coalesce(a.alerts, 0) AS alerts, coalesce(r.pings - r.rejected - r.repeated, 0) AS stored,
       coalesce(r.repeated, 0) AS repeated,
       coalesce(r.rejected, 0) AS rejected
FROM feed_polls f LEFT JOIN upd u ON u.poll_id = f.id LEFT JOIN received r ON r.poll_id = f.id
     LEFT JOIN al a ON a.poll_id = f.id
"""
