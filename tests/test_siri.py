"""SIRI parsing against a plain ElementTree reading of the same documents."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from transitlens.plans import feeds

NS = "{http://www.siri.org.uk/siri}"


def _text(node, path):
    if node is None:
        return None
    found = node.find("/".join(NS + p for p in path.split("/")))
    return None if found is None else (found.text if found.text is not None else "")


def _time(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        return t
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _num(text, kind):
    try:
        return kind(text) if text is not None else None
    except ValueError:
        return None


def brute_force(docs: pd.DataFrame):
    deliveries, activities = {}, {}
    for doc_id, xml in zip(docs["doc_id"], docs["xml"]):
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            deliveries[doc_id] = (None, None, None, None, 0, "malformed")
            continue
        sd = root.find(NS + "ServiceDelivery")
        vmd = None if sd is None else sd.find(NS + "VehicleMonitoringDelivery")
        acts = [] if vmd is None else vmd.findall(NS + "VehicleActivity")
        response, valid = _time(_text(vmd, "ResponseTimestamp")), _time(_text(vmd, "ValidUntil"))
        cycle = _text(vmd, "ShortestPossibleCycle")
        producer = _text(sd, "ProducerRef")
        reason = "missing_required" if None in (response, valid, cycle) else None
        deliveries[doc_id] = (response, valid, cycle, "unknown" if producer is None else producer, len(acts), reason)
        for i, a in enumerate(acts):
            j = a.find(NS + "MonitoredVehicleJourney")
            row = {
                "xml_item_id": _text(a, "ItemIdentifier"), "recorded": _time(_text(a, "RecordedAtTime")),
                "valid_until": _time(_text(a, "ValidUntilTime")), "line_ref": _text(j, "LineRef"),
                "vehicle_ref": _text(j, "VehicleRef"), "destination_name": _text(j, "DestinationName"),
                "bearing": _num(_text(j, "Bearing"), float),
                "longitude": _num(_text(j, "VehicleLocation/Longitude"), float),
                "latitude": _num(_text(j, "VehicleLocation/Latitude"), float),
                "vehicle_journey_ref": _text(j, "FramedVehicleJourneyRef/DatedVehicleJourneyRef"),
                "seated_capacity": _num(_text(a, "Extensions/VehicleJourney/SeatedCapacity"), int),
                "journey_code": _text(a, "Extensions/VehicleJourney/Operational/TicketMachine/JourneyCode"),
            }
            missing = (row["xml_item_id"] is None or row["recorded"] is None or row["valid_until"] is None
                       or j is None or row["longitude"] is None or row["latitude"] is None)
            row["reject_reason"] = "missing_required" if missing else None
            activities[(doc_id, i)] = row
    return deliveries, activities


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_siri_matches_elementtree(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = spark.read.parquet(f"{folder}/siri_documents.parquet").toPandas()
    want_d, want_a = brute_force(docs)
    got_d = {r.doc_id: (r.response_time, r.valid_until, r.shortest_cycle, r.producer_ref, r.activities,
                        r.reject_reason) for r in feeds.siri_deliveries(spark, folder).collect()}
    assert got_d == want_d
    got = {(r.doc_id, r.activity_index): r.asDict() for r in feeds.siri_activities(spark, folder).collect()}
    assert set(got) == set(want_a)
    for key, row in want_a.items():
        assert {k: got[key][k] for k in row} == row, key


def test_collect_siri_stores_accepted_and_quarantines_the_rest(spark, odd):
    import tempfile

    from pyspark.sql import functions as F

    from transitlens.plans import jobs
    from transitlens.sources.sinks import Store

    root = tempfile.mkdtemp(prefix="siri-")
    stored = jobs.collect_siri(spark, odd, store_root=root)
    deliveries = feeds.siri_deliveries(spark, odd)
    activities = feeds.siri_activities(spark, odd)
    good = deliveries.filter(F.col("reject_reason").isNull()).select("doc_id")
    want = activities.filter(F.col("reject_reason").isNull()).join(good, "doc_id", "left_semi")
    assert stored.count() == want.count()
    quarantine = Store(spark, root).read("siri_quarantine")
    bad_docs = deliveries.filter(F.col("reject_reason").isNotNull()).count()
    bad_acts = activities.filter(F.col("reject_reason").isNotNull()).count()
    assert quarantine.count() == bad_docs + bad_acts
