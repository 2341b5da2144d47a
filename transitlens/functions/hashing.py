"""Content fingerprints of vehicle pings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampType

# Fields that describe a vehicle's reported state. Entity id, poll, alert flag
# and age are left out, so the same report in a later poll hashes the same.
CONTENT_FIELDS = (
    "trip_id", "route_id", "direction_id", "start_time", "start_date", "schedule_relationship",
    "vehicle_id", "vehicle_label", "vehicle_license_plate", "vehicle_wheelchair_accessible",
    "latitude", "longitude", "bearing", "odometer", "speed",
    "current_stop_sequence", "stop_id", "current_status", "timestamp",
    "congestion_level", "occupancy_status", "is_deleted",
)


def content_key(df: DataFrame, fields: tuple[str, ...] = CONTENT_FIELDS) -> list[Column]:
    """The content fields as grouping keys, with -0.0 normalised to 0.0.

    Grouping on these puts two rows together exactly when their digests are
    equal, without computing a digest before the shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in fields:
        c = F.col(name)
        if isinstance(types[name], (DoubleType, FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        out.append(c)
    return out


def content_hashes(df: DataFrame, fields: tuple[str, ...] = CONTENT_FIELDS) -> list[Column]:
    """Two 64-bit hashes that together stand for the content, as short grouping keys.

    NULLs leave a hash unchanged, so their places are hashed too.
    """
    nulls = F.concat(*[F.when(F.col(name).isNull(), F.lit("0")).otherwise(F.lit("1")) for name in fields])
    return [F.xxhash64(F.lit(seed), nulls, *content_key(df, fields)) for seed in (1, 2)]


def fingerprint(df: DataFrame, fields: tuple[str, ...] = CONTENT_FIELDS) -> Column:
    """Lower-case hex SHA-256 over the named fields.

    The encoding is JSON with field names, so NULL is distinct from every value
    and equal to NULL. Timestamps enter as epoch microseconds and floating
    point values are normalised (-0.0 as 0.0), so two rows get the same digest
    exactly when they are equal field by field.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for name in fields:
        c = F.col(name)
        dtype = types[name]
        if isinstance(dtype, TimestampType):
            c = F.unix_micros(c)
        elif isinstance(dtype, (DoubleType, FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        parts.append(c.alias(name))
    return F.sha2(F.to_json(F.struct(*parts)), 256)
