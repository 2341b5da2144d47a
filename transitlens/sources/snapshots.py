"""GTFS Realtime snapshot files: decoding and flattening into the stored-table layouts.

Each file is one ``FeedMessage`` of the public GTFS Realtime specification.
The messages are declared here as a runtime protobuf descriptor (field
numbers as published in the specification, every field optional so that an
unset field reads as NULL rather than as a protobuf default). Files are read
with Spark's ``binaryFile`` source and decoded in Arrow batches by
``mapInArrow``, one file at a time, into one nested row per file: the header
and every entity with its vehicle position and trip update. Everything after
decoding (flattening, enum names, validation, dedupe) is ordinary Spark.

A file that cannot be decoded gives a row with an ``error`` and no entities,
so one corrupt download is quarantined instead of failing the job.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Executors run this module's decoding functions; sending them by value means an executor needs only
# pyspark, pyarrow and protobuf installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OPT, _REP = 1, 3  # protobuf field labels: optional, repeated
_T = {"double": 1, "float": 2, "int64": 3, "uint64": 4, "int32": 5, "bool": 8, "string": 9, "message": 11,
      "uint32": 13, "enum": 14}

# The public GTFS Realtime messages used here: (message, [(field, number, type, label, type name)]).
GTFS_REALTIME_MESSAGES = (
    ("FeedMessage", [("header", 1, "message", _OPT, "FeedHeader"), ("entity", 2, "message", _REP, "FeedEntity")]),
    ("FeedHeader", [("gtfs_realtime_version", 1, "string", _OPT, None), ("incrementality", 2, "int32", _OPT, None),
                    ("timestamp", 3, "uint64", _OPT, None)]),
    ("FeedEntity", [("id", 1, "string", _OPT, None), ("is_deleted", 2, "bool", _OPT, None),
                    ("trip_update", 3, "message", _OPT, "TripUpdate"),
                    ("vehicle", 4, "message", _OPT, "VehiclePosition"), ("alert", 5, "message", _OPT, "Alert")]),
    ("TripUpdate", [("trip", 1, "message", _OPT, "TripDescriptor"),
                    ("stop_time_update", 2, "message", _REP, "StopTimeUpdate"),
                    ("vehicle", 3, "message", _OPT, "VehicleDescriptor"), ("timestamp", 4, "uint64", _OPT, None),
                    ("delay", 5, "int32", _OPT, None)]),
    ("StopTimeEvent", [("delay", 1, "int32", _OPT, None), ("time", 2, "int64", _OPT, None),
                       ("uncertainty", 3, "int32", _OPT, None)]),
    ("StopTimeUpdate", [("stop_sequence", 1, "uint32", _OPT, None), ("arrival", 2, "message", _OPT, "StopTimeEvent"),
                        ("departure", 3, "message", _OPT, "StopTimeEvent"), ("stop_id", 4, "string", _OPT, None),
                        ("schedule_relationship", 5, "int32", _OPT, None)]),
    ("VehiclePosition", [("trip", 1, "message", _OPT, "TripDescriptor"), ("position", 2, "message", _OPT, "Position"),
                         ("current_stop_sequence", 3, "uint32", _OPT, None), ("current_status", 4, "int32", _OPT, None),
                         ("timestamp", 5, "uint64", _OPT, None), ("congestion_level", 6, "int32", _OPT, None),
                         ("stop_id", 7, "string", _OPT, None), ("vehicle", 8, "message", _OPT, "VehicleDescriptor"),
                         ("occupancy_status", 9, "int32", _OPT, None)]),
    ("Position", [("latitude", 1, "float", _OPT, None), ("longitude", 2, "float", _OPT, None),
                  ("bearing", 3, "float", _OPT, None), ("odometer", 4, "double", _OPT, None),
                  ("speed", 5, "float", _OPT, None)]),
    ("TripDescriptor", [("trip_id", 1, "string", _OPT, None), ("start_time", 2, "string", _OPT, None),
                        ("start_date", 3, "string", _OPT, None), ("schedule_relationship", 4, "int32", _OPT, None),
                        ("route_id", 5, "string", _OPT, None), ("direction_id", 6, "uint32", _OPT, None)]),
    ("VehicleDescriptor", [("id", 1, "string", _OPT, None), ("label", 2, "string", _OPT, None),
                           ("license_plate", 3, "string", _OPT, None),
                           ("wheelchair_accessible", 4, "int32", _OPT, None)]),
    ("Alert", []),
)
# Enum fields are declared as int32: the wire encoding is the same varint, and codes outside the
# enum then read back as they are instead of being dropped.

PACKAGE = "transit_realtime"


def feed_message_class():
    """The ``FeedMessage`` class built from the runtime descriptor."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    pool = descriptor_pool.DescriptorPool()
    fd = descriptor_pb2.FileDescriptorProto(name="gtfs_realtime_subset.proto", package=PACKAGE, syntax="proto2")
    for name, fields in GTFS_REALTIME_MESSAGES:
        msg = fd.message_type.add(name=name)
        for fname, number, ftype, label, type_name in fields:
            f = msg.field.add(name=fname, number=number, type=_T[ftype], label=label)
            if type_name:
                f.type_name = f".{PACKAGE}.{type_name}"
    pool.Add(fd)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{PACKAGE}.FeedMessage"))


_TRIP = "struct<trip_id:string,route_id:string,direction_id:int,start_time:string,start_date:string," \
        "schedule_relationship:int>"
_VEHICLE = "struct<id:string,label:string,license_plate:string,wheelchair_accessible:int>"
_EVENT = "struct<delay:int,time:long,uncertainty:int>"
SNAPSHOT_SCHEMA = (
    "path string, received_ms long, error string, "
    "header struct<gtfs_realtime_version:string,incrementality:int,timestamp:long>, "
    "entities array<struct<position:int,id:string,is_deleted:boolean,has_alert:boolean,"
    f"vehicle:struct<trip:{_TRIP},vehicle:{_VEHICLE},latitude:double,longitude:double,bearing:double,"
    "odometer:double,speed:double,current_stop_sequence:int,stop_id:string,current_status:int,timestamp:long,"
    "congestion_level:int,occupancy_status:int>,"
    f"trip_update:struct<trip:{_TRIP},vehicle:{_VEHICLE},timestamp:long,delay:int,"
    "stop_time_update:array<struct<stop_sequence:int,stop_id:string,schedule_relationship:int,"
    f"arrival:{_EVENT},departure:{_EVENT}>>>>>"
)


def _fields(msg, names) -> dict:
    """The named scalar fields of ``msg``; NULL for every field that is not set."""
    return {n: (getattr(msg, n) if msg.HasField(n) else None) for n in names}


def _sub(msg, name, names):
    return _fields(getattr(msg, name), names) if msg.HasField(name) else None


_TRIP_FIELDS = ("trip_id", "route_id", "direction_id", "start_time", "start_date", "schedule_relationship")
_VEHICLE_FIELDS = ("id", "label", "license_plate", "wheelchair_accessible")
_EVENT_FIELDS = ("delay", "time", "uncertainty")


def _entity(i: int, e) -> dict:
    row = {"position": i, "id": e.id if e.HasField("id") else None,
           "is_deleted": e.is_deleted if e.HasField("is_deleted") else False,
           "has_alert": e.HasField("alert"), "vehicle": None, "trip_update": None}
    if e.HasField("vehicle"):
        v = e.vehicle
        pos = _sub(v, "position", ("latitude", "longitude", "bearing", "odometer", "speed")) or {}
        row["vehicle"] = {"trip": _sub(v, "trip", _TRIP_FIELDS), "vehicle": _sub(v, "vehicle", _VEHICLE_FIELDS),
                          **{k: pos.get(k) for k in ("latitude", "longitude", "bearing", "odometer", "speed")},
                          **_fields(v, ("current_stop_sequence", "stop_id", "current_status", "timestamp",
                                        "congestion_level", "occupancy_status"))}
    if e.HasField("trip_update"):
        t = e.trip_update
        updates = [{**_fields(u, ("stop_sequence", "stop_id", "schedule_relationship")),
                    "arrival": _sub(u, "arrival", _EVENT_FIELDS), "departure": _sub(u, "departure", _EVENT_FIELDS)}
                   for u in t.stop_time_update]
        row["trip_update"] = {"trip": _sub(t, "trip", _TRIP_FIELDS), "vehicle": _sub(t, "vehicle", _VEHICLE_FIELDS),
                              **_fields(t, ("timestamp", "delay")), "stop_time_update": updates}
    return row


def _decoded(cols: dict, feed_cls) -> dict:
    """The nested row of one file."""
    mtime = cols["modificationTime"]
    received = None if mtime is None else int(mtime.timestamp() * 1000)
    msg = feed_cls()
    try:
        msg.ParseFromString(cols["content"] or b"")
    except Exception as exc:  # a corrupt file is reported, not raised
        return {"path": cols["path"], "received_ms": received, "error": f"undecodable: {exc}", "header": None,
                "entities": []}
    header = _sub(msg, "header", ("gtfs_realtime_version", "incrementality", "timestamp"))
    return {"path": cols["path"], "received_ms": received, "error": None, "header": header,
            "entities": [_entity(i, e) for i, e in enumerate(msg.entity)]}


def file_decoder(arrow_schema: pa.Schema):
    """Decodes files one by one: a batch holds thousands, whose entities together would fill a worker's memory."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feed_cls = feed_message_class()
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist([_decoded(batch.slice(i, 1).to_pylist()[0], feed_cls)], schema=arrow_schema)

    return decode


def decode_snapshot_files(files: DataFrame) -> DataFrame:
    """One nested row per snapshot file of a ``binaryFile``-shaped DataFrame.

    ``files`` has ``path``, ``modificationTime`` and ``content`` (as Spark's
    ``binaryFile`` source gives them). Decoding runs in the executors, one
    file at a time; a file never leaves its task.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    spark_schema = _parse_datatype_string(SNAPSHOT_SCHEMA)
    return (files.select("path", "modificationTime", "content")
            .mapInArrow(file_decoder(to_arrow_schema(spark_schema)), spark_schema))


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Decoded snapshots of every file under ``path`` (Spark's ``binaryFile`` source)."""
    return decode_snapshot_files(spark.read.format("binaryFile").load(path))


# Columns of Spark's binaryFile source, stated for streams, which need their schema up front.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

FILE_BITS = 31  # lower bits of an id, which tell files and entities of one second apart


def _poll_id() -> F.Column:
    """An id from the header's second (upper bits) and a hash of the file's path (lower bits).

    Ids follow the header time, and files of one second, from one feed or
    several, have ids of their own. Without a header time the time of the file counts.
    """
    second = F.coalesce("header.timestamp", F.floor(F.col("received_ms") / 1000), F.lit(0)).cast("long")
    return F.shiftleft(second, FILE_BITS) + F.pmod(F.xxhash64("path"), F.lit(1 << FILE_BITS))


def _entity_id() -> F.Column:
    """An id from the poll's id and the entity's position, counted on from the path's hash.

    Entities of one file never share an id. Two files of the same second would
    only do so if their hashes lay closer together than a file has entities.
    """
    low = F.lit((1 << FILE_BITS) - 1)
    place = (F.col("poll_id").bitwiseAND(low) + F.col("e.position")).bitwiseAND(low)
    return F.shiftleft(F.shiftright("poll_id", FILE_BITS), FILE_BITS) + place


def snapshot_polls(snapshots: DataFrame, feed_name: str = "feed") -> DataFrame:
    """One row per decoded snapshot, in the layout of the stored poll table."""
    return snapshots.filter(F.col("error").isNull()).select(
        _poll_id().alias("id"), F.lit(feed_name).alias("feed_name"),
        F.timestamp_seconds("header.timestamp").alias("header_timestamp"),
        F.col("header.gtfs_realtime_version").alias("gtfs_realtime_version"),
        F.col("header.incrementality").alias("incrementality"),
        F.timestamp_millis("received_ms").alias("received_at"))


def snapshot_positions(snapshots: DataFrame, extra: list | None = None) -> DataFrame:
    """One row per vehicle entity, in the layout of the stored vehicle-position table.

    Ids come from the header time, the file and the entity's position in it, so
    they are the same when the files are decoded again. ``extra``
    adds columns computed from the exploded entity ``e``.
    """
    ents = snapshots.filter(F.col("error").isNull()).select(_poll_id().alias("poll_id"),
                                                             F.explode("entities").alias("e"))
    v = F.col("e.vehicle")
    return ents.filter(v.isNotNull()).select(
        _entity_id().alias("id"), "poll_id",
        F.col("e.id").alias("entity_id"),
        *[v["trip"][c].alias(c) for c in ("trip_id", "route_id", "direction_id", "start_time", "start_date",
                                           "schedule_relationship")],
        v["vehicle"]["id"].alias("vehicle_id"), v["vehicle"]["label"].alias("vehicle_label"),
        v["vehicle"]["license_plate"].alias("vehicle_license_plate"),
        v["vehicle"]["wheelchair_accessible"].alias("vehicle_wheelchair_accessible"),
        *[v[c].alias(c) for c in ("latitude", "longitude", "bearing", "odometer", "speed", "current_stop_sequence",
                                  "stop_id", "current_status")],
        F.timestamp_seconds(v["timestamp"]).alias("timestamp"),
        v["congestion_level"].alias("congestion_level"), v["occupancy_status"].alias("occupancy_status"),
        F.col("e.is_deleted").alias("is_deleted"), F.col("e.has_alert").alias("has_alert"), *(extra or []))


def snapshot_positions_with_header(snapshots: DataFrame) -> DataFrame:
    """``snapshot_positions`` with each ping's poll header alongside, for streams.

    A streamed file carries its own header, so validation needs no join with
    a poll table.
    """
    heads = snapshots.select("*", F.timestamp_seconds("header.timestamp").alias("__header_timestamp"),
                             F.col("header.gtfs_realtime_version").alias("__version"),
                             F.col("header.incrementality").alias("__incrementality"),
                             F.timestamp_millis("received_ms").alias("__received_at"))
    pings = snapshot_positions(heads.withColumn("entities", F.transform(
        "entities", lambda e: e.withField("__h", F.struct(
            F.col("__header_timestamp").alias("header_timestamp"), F.col("__version").alias("gtfs_realtime_version"),
            F.col("__incrementality").alias("incrementality"), F.col("__received_at").alias("received_at"))))),
        extra=[F.col("e.__h").alias("__h")])
    return pings.select("*", "__h.*").drop("__h")


def snapshot_trip_updates(snapshots: DataFrame) -> DataFrame:
    """One row per trip-update entity, in the nested layout of the stored trip-update table."""
    ents = snapshots.filter(F.col("error").isNull()).select(_poll_id().alias("poll_id"),
                                                             F.explode("entities").alias("e"))
    t = F.col("e.trip_update")
    updates = F.transform(t["stop_time_update"], lambda u: F.struct(
        u["stop_sequence"].alias("stop_sequence"), u["stop_id"].alias("stop_id"),
        u["schedule_relationship"].alias("schedule_relationship"),
        F.when(u["arrival"].isNotNull(), F.struct(u["arrival"]["delay"].alias("delay"),
                                                  F.timestamp_seconds(u["arrival"]["time"]).alias("time"),
                                                  u["arrival"]["uncertainty"].alias("uncertainty"))).alias("arrival"),
        F.when(u["departure"].isNotNull(), F.struct(u["departure"]["delay"].alias("delay"),
                                                    F.timestamp_seconds(u["departure"]["time"]).alias("time"),
                                                    u["departure"]["uncertainty"].alias("uncertainty")))
        .alias("departure")))
    return ents.filter(t.isNotNull()).select(
        _entity_id().alias("update_id"), "poll_id",
        F.col("e.id").alias("entity_id"), t["trip"].alias("trip"),
        F.when(t["vehicle"].isNotNull(), F.struct(t["vehicle"]["id"].alias("id"), t["vehicle"]["label"].alias("label"),
                                                  t["vehicle"]["license_plate"].alias("license_plate")))
        .alias("vehicle"),
        F.timestamp_seconds(t["timestamp"]).alias("timestamp"), t["delay"].alias("delay"),
        F.col("e.is_deleted").alias("is_deleted"), F.col("e.has_alert").alias("has_alert"),
        updates.alias("stop_time_update"))


def quarantined_files(snapshots: DataFrame) -> DataFrame:
    """Files that could not be decoded, with the reason."""
    return snapshots.filter(F.col("error").isNotNull()).select("path", "error")
