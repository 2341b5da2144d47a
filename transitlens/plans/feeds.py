"""Folder-level jobs for SIRI documents, trip updates and timetable history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import history as H
from transitlens.operators.updates import trip_update_stops as flatten_updates
from transitlens.sources import siri as S
from transitlens.sources.tables import DataSet


def siri_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return S.siri_deliveries(DataSet(spark, folder).siri_documents)


def siri_activities(spark: SparkSession, folder: str) -> DataFrame:
    return S.siri_activities(DataSet(spark, folder).siri_documents)


def siri_vehicle_latest(spark: SparkSession, folder: str) -> DataFrame:
    return S.siri_vehicle_latest(siri_activities(spark, folder))


def trip_update_stops(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_updates(DataSet(spark, folder).trip_updates)


def feed_versions(spark: SparkSession, folder: str) -> DataFrame:
    return H.feed_versions(DataSet(spark, folder).archive_files)


def recent_capture(spark: SparkSession, folder: str) -> DataFrame:
    return H.recent_capture(DataSet(spark, folder).archive_files)


def latest_timetable(spark: SparkSession, folder: str) -> DataFrame:
    return H.latest_timetable(DataSet(spark, folder).timetable_versions)


def register_adjusted_timetables(spark: SparkSession, folder: str) -> DataFrame:
    return H.register_adjusted_timetables(DataSet(spark, folder).timetable_versions)
