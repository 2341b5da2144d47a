"""Repeated and late input: nothing is lost, nothing is stored twice."""

from __future__ import annotations

import os
import tempfile
import zipfile
from transitlens.plans import jobs
from transitlens.sources.gtfs import read_timetable, read_timetable_archives
from transitlens.sources.siri import siri_activities, siri_deliveries
from transitlens.sources.sinks import CSV_OPTIONS, Store
from transitlens.sources.tables import DataSet


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_ingesting_a_batch_again_stores_nothing_new(spark, small):
    store = Store(spark, tempfile.mkdtemp(prefix="ingest-twice-"))
    tables = ("positions", "polls", "quarantine", "ingest_counts")
    jobs.ingest_positions(DataSet(spark, small), store)
    first = [store.read(t).count() for t in tables]
    jobs.ingest_positions(DataSet(spark, small), store)
    assert [store.read(t).count() for t in tables] == first


def test_refreshing_again_keeps_the_earlier_version(spark, small):
    root = tempfile.mkdtemp(prefix="refresh-twice-")
    first = jobs.refresh_timetable(spark, small, store_root=root).collect()
    second = jobs.refresh_timetable(spark, small, store_root=root).collect()
    ids = {r.id for r in first} | {r.id for r in second}
    assert len(ids) == 6 and len(os.listdir(f"{root}/published")) == 2
    counts = Store(spark, root).read("versioned_stop_times").groupBy("timetable_id").count().collect()
    assert {r.timetable_id for r in counts} == ids and len({r["count"] for r in counts}) == 1
    assert not [name for name in os.listdir(root) if name.startswith("_staging")]


def test_quoted_names_survive_publishing_and_reading(spark):
    names = ['The "Red Lion", High St', "Two\nlines", " padded ", '"']
    stops = spark.createDataFrame([(f"{i:03d}", n, 51.0, -2.0) for i, n in enumerate(names)],
                                  "stop_id string, stop_name string, stop_lat double, stop_lon double")
    folder = tempfile.mkdtemp(prefix="quotes-")
    store = Store(spark, folder)
    target = store.publish("feed", {"stops": (stops.coalesce(1), None)})
    back = read_timetable(spark, target, ("stops",))["stops"]
    assert sorted(r.stop_name for r in back.collect()) == sorted(names)
    (part,) = [f for f in os.listdir(f"{target}/stops") if f.endswith(".csv")]
    with open(f"{target}/stops/{part}", encoding="utf-8") as text, zipfile.ZipFile(f"{folder}/feed.zip", "w") as archive:
        content = text.read()
        archive.writestr("stops.txt", content)
    assert '"The ""Red Lion"", High St"' in content and CSV_OPTIONS["escape"] == '"'
    back = read_timetable_archives(spark, f"{folder}/feed.zip", ("stops",))["stops"]
    assert sorted(r.stop_name for r in back.collect()) == sorted(names)


def test_siri_documents_that_break_the_rules(spark):
    """Made-up documents, each with one fault."""
    def document(ns='xmlns="http://www.siri.org.uk/siri"', time="2024-03-04T10:00:00+00:00", after="", close="</ProducerRef>"):
        activity = (f"<VehicleActivity><ItemIdentifier>a</ItemIdentifier><RecordedAtTime>{time}</RecordedAtTime>"
                    f"<ValidUntilTime>{time}</ValidUntilTime><MonitoredVehicleJourney><VehicleLocation><Longitude>-2</Longitude>"
                    "<Latitude>51</Latitude></VehicleLocation></MonitoredVehicleJourney></VehicleActivity>")
        return (f"<?xml version='1.0'?><Siri {ns}><ServiceDelivery><ProducerRef>p{close}<VehicleMonitoringDelivery>"
                f"<ResponseTimestamp>{time}</ResponseTimestamp><ValidUntil>{time}</ValidUntil><ShortestPossibleCycle>PT5S"
                f"</ShortestPossibleCycle>{activity}</VehicleMonitoringDelivery></ServiceDelivery></Siri>{after}")

    cases = {
        1: (document(), None, 1, None), 2: (document(after="\n<!-- end -->\n"), None, 1, None),
        3: (document(after="<junk"), "malformed", 0, None), 4: (document(close=""), "malformed", 0, None),
        5: (document(ns='xmlns="http://other.example/ns"'), "missing_required", 0, None),
        6: (document(time="2024-03"), "missing_required", 1, "missing_required"),
        7: (document(time="2024-03-04T10:00:00"), "missing_required", 1, "missing_required"),
        8: (document(time="2024-03-04T10:00:00.5Z"), None, 1, None), 9: ("", "malformed", 0, None),
    }
    docs = spark.createDataFrame([(k, c[0]) for k, c in cases.items()], "doc_id long, xml string")
    found = {r.doc_id: (r.reject_reason, r.activities) for r in siri_deliveries(docs).collect()}
    assert found == {k: c[1:3] for k, c in cases.items()}
    assert {r.doc_id: r.reject_reason for r in siri_activities(docs).collect()} == {k: c[3] for k, c in cases.items() if c[2]}
