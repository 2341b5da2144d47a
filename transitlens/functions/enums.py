"""Enumeration codes of GTFS Realtime to their names.

Codes count from 0 in the order listed; these are the names of the public
GTFS Realtime specification, stored as text so they compare by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names per enum, in code order (code 0 first).
ENUMS: dict[str, tuple[str, ...]] = {
    "incrementality": ("FULL_DATASET", "DIFFERENTIAL"),
    "trip_schedule_relationship": ("SCHEDULED", "ADDED", "UNSCHEDULED", "CANCELED"),
    "wheelchair_accessible": ("NO_VALUE", "UNKNOWN", "WHEELCHAIR_ACCESSIBLE", "WHEELCHAIR_INACCESSIBLE"),
    "stop_schedule_relationship": ("SCHEDULED", "SKIPPED", "NO_DATA"),
    "vehicle_stop_status": ("INCOMING_AT", "STOPPED_AT", "IN_TRANSIT_TO"),
    "congestion_level": ("UNKNOWN_CONGESTION_LEVEL", "RUNNING_SMOOTHLY", "STOP_AND_GO", "CONGESTION",
                         "SEVERE_CONGESTION"),
    "occupancy_status": ("EMPTY", "MANY_SEATS_AVAILABLE", "FEW_SEATS_AVAILABLE", "STANDING_ROOM_ONLY",
                         "CRUSHED_STANDING_ROOM_ONLY", "FULL", "NOT_ACCEPTING_PASSENGERS"),
}

# The value a NULL code stands for, where the feed defines one.
DEFAULTS: dict[str, str] = {
    "wheelchair_accessible": "NO_VALUE",
    "stop_schedule_relationship": "SCHEDULED",
    "vehicle_stop_status": "IN_TRANSIT_TO",
}


def enum_name(col: Column | str, kind: str, use_default: bool = True) -> Column:
    """Name of an enum code; unknown codes give NULL, NULL gives the default if any."""
    c = F.col(col) if isinstance(col, str) else col
    names = ENUMS[kind]
    name = F.when(c.isNull(), F.lit(None).cast("string"))
    for code, label in enumerate(names):
        name = name.when(c == code, F.lit(label))
    if use_default and kind in DEFAULTS:
        return F.when(c.isNull(), F.lit(DEFAULTS[kind])).otherwise(name)
    return name
