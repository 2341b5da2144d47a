"""Reading the stored tables of one data set (a folder of Parquet tables).

A data set folder holds one Parquet table per name (``<folder>/<name>.parquet``),
as a collector and timetable loader store them:

* realtime: ``feed_polls``, ``vehicle_positions``, ``trip_updates``
* timetable: ``gtfs_stops``, ``gtfs_stop_times``
* SIRI: ``siri_documents``; collector logs: ``collector_logs``
* history: ``timetable_versions``, ``archive_files``

Reads are lazy; Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REALTIME = ("feed_polls", "vehicle_positions", "trip_updates")
TIMETABLE = ("gtfs_stops", "gtfs_stop_times")
OTHER = ("siri_documents", "collector_logs", "timetable_versions", "archive_files")
ALL_TABLES = REALTIME + TIMETABLE + OTHER


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Tables with per-row work heavy enough to spread before it starts.
WIDE_WORK = ("vehicle_positions", "trip_updates", "gtfs_stop_times", "siri_documents")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    A large table stored as one unsplittable file (a single row group) is
    read by one task, and every per-row step before the first shuffle would
    run there. Such a scan is redistributed round-robin; a scan with enough
    splits, as on a cluster reading many files, is left alone and costs no
    extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the data set in ``folder``."""
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if name in WIDE_WORK else df


class DataSet:
    """Lazy access to the tables of one data set folder; the timetable may lie in a folder of its own."""

    def __init__(self, spark: SparkSession, folder: str, timetable_folder: str | None = None):
        self.spark = spark
        self.folder = folder
        self.timetable_folder = timetable_folder or folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.timetable_folder if name in TIMETABLE else self.folder, name)

    @property
    def polls(self) -> DataFrame:
        return self.table("feed_polls")

    @property
    def positions(self) -> DataFrame:
        return self.table("vehicle_positions")

    @property
    def trip_updates(self) -> DataFrame:
        return self.table("trip_updates")

    @property
    def stops(self) -> DataFrame:
        return self.table("gtfs_stops")

    @property
    def stop_times(self) -> DataFrame:
        return self.table("gtfs_stop_times")

    @property
    def siri_documents(self) -> DataFrame:
        return self.table("siri_documents")

    @property
    def collector_logs(self) -> DataFrame:
        return self.table("collector_logs")

    @property
    def timetable_versions(self) -> DataFrame:
        return self.table("timetable_versions")

    @property
    def archive_files(self) -> DataFrame:
        return self.table("archive_files")


class PollBatch(DataSet):
    """A data set of which only some polls, with their pings and trip updates, are seen.

    ``poll_ids`` has one column ``poll_id``.
    """

    POLL_KEYS = {"feed_polls": "id", "vehicle_positions": "poll_id", "trip_updates": "poll_id"}

    def __init__(self, spark: SparkSession, folder: str, poll_ids: DataFrame):
        super().__init__(spark, folder)
        self.poll_ids = poll_ids

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        if name not in self.POLL_KEYS:
            return rows
        key = self.POLL_KEYS[name]
        return rows.join(self.poll_ids.withColumnRenamed("poll_id", key), key, "left_semi").select(*rows.columns)
