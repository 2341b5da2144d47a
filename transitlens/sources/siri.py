"""SIRI vehicle-monitoring XML: delivery metadata and vehicle activities.

Documents are parsed with Spark's ``from_xml`` and an explicit schema (every
leaf read as text, then typed with ``try_cast``), so one bad value never
makes a whole document unreadable. A document that is not well-formed is
reported as ``malformed``; missing required tags are a ``reject_reason``, not
an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMESPACE = "http://www.siri.org.uk/siri"

_JOURNEY = (
    "struct<LineRef:string,DirectionRef:string,OperatorRef:string,VehicleRef:string,PublishedLineName:string,"
    "OriginRef:string,OriginName:string,DestinationRef:string,DestinationName:string,BlockRef:string,"
    "Occupancy:string,OriginAimedDepartureTime:string,DestinationAimedArrivalTime:string,Bearing:string,"
    "VehicleLocation:struct<Longitude:string,Latitude:string>,"
    "FramedVehicleJourneyRef:struct<DataFrameRef:string,DatedVehicleJourneyRef:string>>"
)
_EXTENSIONS = (
    "struct<VehicleJourney:struct<VehicleUniqueId:string,SeatedOccupancy:string,SeatedCapacity:string,"
    "WheelchairOccupancy:string,WheelchairCapacity:string,OccupancyThresholds:string,"
    "Operational:struct<TicketMachine:struct<TicketMachineServiceCode:string,JourneyCode:string>>>>"
)
_ACTIVITY = (f"struct<ItemIdentifier:string,RecordedAtTime:string,ValidUntilTime:string,"
             f"MonitoredVehicleJourney:{_JOURNEY},Extensions:{_EXTENSIONS}>")

# Schema of the root <Siri> element as a record.
DOCUMENT_SCHEMA = (
    "ServiceDelivery struct<ProducerRef:string,VehicleMonitoringDelivery:struct<ResponseTimestamp:string,"
    f"ValidUntil:string,ShortestPossibleCycle:string,VehicleActivity:array<{_ACTIVITY}>>>, "
    "_corrupt_record string"
)

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false", "ignoreNamespace": "true"}

DELIVERY_COLUMNS = ("doc_id", "response_time", "valid_until", "shortest_cycle", "producer_ref", "activities",
                    "reject_reason")

ACTIVITY_COLUMNS = (
    "doc_id", "activity_index", "xml_item_id", "recorded", "valid_until", "line_ref", "direction", "operator",
    "vehicle_ref", "line_name", "origin_ref", "origin_name", "destination_ref", "destination_name", "block_ref",
    "occupancy", "origin_scheduled_time", "destination_scheduled_time", "bearing", "longitude", "latitude",
    "data_frame_ref", "vehicle_journey_ref", "vehicle_id", "seated_occupancy", "seated_capacity",
    "wheelchair_occupancy", "wheelchair_capacity", "occupancy_threshold", "ticket_machine_service_code",
    "journey_code", "reject_reason",
)


_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"
# The root element with its prefix, and what may follow its end tag.
_ROOT = r"(?s)^\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*<(?:([\w.-]+):)?Siri\b([^>]*)>"
_END = r"(?s)(?:</(?:[\w.-]+:)?Siri\s*>|/>)\s*(?:<!--(?:(?!-->).)*-->\s*|<\?(?:(?!\?>).)*\?>\s*)*$"


def iso_time(col: Column) -> Column:
    """An ISO-8601 date and time with offset, as a UTC timestamp; NULL for anything else."""
    return F.when(col.rlike(_ISO_TIME), F.try_to_timestamp(col))


def in_namespace(xml: Column) -> Column:
    """Whether the root element is in the SIRI namespace, as default namespace or by its prefix."""
    prefix, attributes = F.regexp_extract(xml, _ROOT, 1), F.regexp_extract(xml, _ROOT, 2)
    name = F.when(prefix == "", F.lit("xmlns")).otherwise(F.concat(F.lit("xmlns:"), prefix))
    spaced = F.regexp_replace(F.concat(F.lit(" "), attributes, F.lit(" ")), r"\s*=\s*", "=")
    spaced = F.regexp_replace(F.regexp_replace(spaced, "'", '"'), r"\s+", " ")
    return F.contains(spaced, F.concat(F.lit(" "), name, F.lit(f'="{NAMESPACE}"')))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Documents with their parsed tree in ``siri`` and a ``well_formed`` flag.

    Text after the root element makes a document malformed. A well-formed
    document in another namespace has none of the wanted elements.
    """
    parsed = docs.withColumn("siri", F.from_xml(F.col("xml"), DOCUMENT_SCHEMA, XML_OPTIONS))
    parsed = parsed.withColumn("well_formed", F.coalesce(
        F.col("siri._corrupt_record").isNull() & F.col("siri").isNotNull() & F.col("xml").rlike(_END), F.lit(False)))
    return parsed.withColumn("siri", F.when(in_namespace(F.col("xml")), F.col("siri")))


def siri_deliveries(docs: DataFrame) -> DataFrame:
    """One row per document: response time, validity, shortest cycle, producer, activity count."""
    return deliveries(parse_documents(docs))


def deliveries(parsed: DataFrame) -> DataFrame:
    """``siri_deliveries`` of documents that ``parse_documents`` has parsed."""
    vmd = F.col("siri.ServiceDelivery.VehicleMonitoringDelivery")
    ok = F.col("well_formed")
    response = iso_time(vmd["ResponseTimestamp"])
    valid = iso_time(vmd["ValidUntil"])
    cycle = vmd["ShortestPossibleCycle"]
    out = parsed.select(
        "doc_id",
        F.when(ok, response).alias("response_time"),
        F.when(ok, valid).alias("valid_until"),
        F.when(ok, cycle).alias("shortest_cycle"),
        F.when(ok, F.coalesce(F.col("siri.ServiceDelivery.ProducerRef"), F.lit("unknown"))).alias("producer_ref"),
        F.when(ok, F.coalesce(F.size(vmd["VehicleActivity"]), F.lit(0))).otherwise(F.lit(0))
        .cast("int").alias("activities"),
        F.when(~ok, F.lit("malformed"))
        .when(response.isNull() | valid.isNull() | cycle.isNull(), F.lit("missing_required"))
        .alias("reject_reason"))
    return out.withColumn("activities", F.greatest(F.col("activities"), F.lit(0)))


def siri_activities(docs: DataFrame) -> DataFrame:
    """One typed row per vehicle activity of every well-formed document.

    ``activity_index`` counts from 0 in document order. Activities that lack
    an item id, a recorded or valid-until time, a journey or coordinates get
    reject_reason 'missing_required'. Repeats across documents stay separate.
    """
    return activities(parse_documents(docs))


def activities(parsed: DataFrame) -> DataFrame:
    """``siri_activities`` of documents that ``parse_documents`` has parsed."""
    acts = parsed.filter("well_formed").select("doc_id", F.posexplode(F.col("siri.ServiceDelivery.VehicleMonitoringDelivery.VehicleActivity"))
                    .alias("activity_index", "a"))
    a = F.col("a")
    j = a["MonitoredVehicleJourney"]
    vj = a["Extensions"]["VehicleJourney"]
    tm = vj["Operational"]["TicketMachine"]
    out = acts.select(
        "doc_id", F.col("activity_index").cast("int"),
        a["ItemIdentifier"].alias("xml_item_id"),
        iso_time(a["RecordedAtTime"]).alias("recorded"),
        iso_time(a["ValidUntilTime"]).alias("valid_until"),
        j["LineRef"].alias("line_ref"), j["DirectionRef"].alias("direction"), j["OperatorRef"].alias("operator"),
        j["VehicleRef"].alias("vehicle_ref"), j["PublishedLineName"].alias("line_name"),
        j["OriginRef"].alias("origin_ref"), j["OriginName"].alias("origin_name"),
        j["DestinationRef"].alias("destination_ref"), j["DestinationName"].alias("destination_name"),
        j["BlockRef"].alias("block_ref"), j["Occupancy"].alias("occupancy"),
        iso_time(j["OriginAimedDepartureTime"]).alias("origin_scheduled_time"),
        iso_time(j["DestinationAimedArrivalTime"]).alias("destination_scheduled_time"),
        j["Bearing"].try_cast("double").alias("bearing"),
        j["VehicleLocation"]["Longitude"].try_cast("double").alias("longitude"),
        j["VehicleLocation"]["Latitude"].try_cast("double").alias("latitude"),
        j["FramedVehicleJourneyRef"]["DataFrameRef"].alias("data_frame_ref"),
        j["FramedVehicleJourneyRef"]["DatedVehicleJourneyRef"].alias("vehicle_journey_ref"),
        vj["VehicleUniqueId"].alias("vehicle_id"),
        vj["SeatedOccupancy"].try_cast("int").alias("seated_occupancy"),
        vj["SeatedCapacity"].try_cast("int").alias("seated_capacity"),
        vj["WheelchairOccupancy"].try_cast("int").alias("wheelchair_occupancy"),
        vj["WheelchairCapacity"].try_cast("int").alias("wheelchair_capacity"),
        vj["OccupancyThresholds"].alias("occupancy_threshold"),
        tm["TicketMachineServiceCode"].alias("ticket_machine_service_code"),
        tm["JourneyCode"].alias("journey_code"),
        j.isNull().alias("__no_journey"))
    missing = (F.col("xml_item_id").isNull() | F.col("recorded").isNull() | F.col("valid_until").isNull()
               | F.col("__no_journey") | F.col("longitude").isNull() | F.col("latitude").isNull())
    return out.withColumn("reject_reason", F.when(missing, F.lit("missing_required"))).select(*ACTIVITY_COLUMNS)


def siri_vehicle_latest(activities: DataFrame) -> DataFrame:
    """Latest accepted location of each vehicle (ties: later document, later activity).

    ``row_number() == 1`` keeps one row per vehicle with a partial limit
    before the shuffle, so a vehicle with very many reports stays cheap.
    """
    from pyspark.sql import Window
    ok = activities.filter(F.col("reject_reason").isNull() & F.col("vehicle_ref").isNotNull())
    w = Window.partitionBy("vehicle_ref").orderBy(F.col("recorded").desc_nulls_last(), F.col("doc_id").desc(),
                                                  F.col("activity_index").desc())
    return (ok.withColumn("__r", F.row_number().over(w)).filter("__r = 1")
            .select("vehicle_ref", "recorded", "line_ref", "longitude", "latitude", "doc_id", "activity_index"))
