"""Writing results: a folder of stored tables, CSV exports and atomic publishing.

A ``Store`` is a folder on shared storage holding one Parquet table per
name. Daily tables are partitioned by ``day`` so later runs can overwrite
only the days they touch (dynamic partition overwrite) and readers prune by
day. Publishing writes into a staging folder and renames it into place only
when every part has been written, so a failure leaves no partial feed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from transitlens.session import ensure_checkpoint_dir


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder into place (atomic on HDFS and local file systems)."""
    fs, src = _jvm_path(spark, source)
    _, dst = _jvm_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging only)."""
    fs, p = _jvm_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


# Quotes inside a value are doubled, as CSV readers expect.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str, compression: str | None = None) -> str:
    """Write ``df`` as CSV with a header row (optionally compressed, e.g. bzip2).

    Values are written exactly, without trimming surrounding spaces.
    """
    w = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)
    return path


def parquet_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """A writer of compact tables: digests and coordinates take much less room than with the default codec."""
    return df.write.mode(mode).option("compression", "zstd")


class Store:
    """A folder of named Parquet tables on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        w = parquet_writer(df, "append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def append_new(self, name: str, df: DataFrame, key: str, partition_by: list[str] | None = None) -> None:
        """Append the rows whose ``key`` the table does not hold yet, so that storing a batch again adds nothing."""
        if self.exists(name):
            df = df.join(self.read(name).select(key).distinct(), key, "left_anti").select(*df.columns)
        self.append(name, df, partition_by)

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                only_given_partitions: bool = False) -> None:
        """Replace a table; with ``only_given_partitions``, only the partitions present in ``df``."""
        w = parquet_writer(df, "overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
            if only_given_partitions:
                w = w.option("partitionOverwriteMode", "dynamic")
        w.parquet(self.path(name))

    def replace_from_self(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                          only_given_partitions: bool = False) -> None:
        """Replace a table with rows derived from itself.

        A Parquet folder cannot be overwritten while it is being read, so the
        new rows are first written as a reliable checkpoint in the shared
        checkpoint folder, which also cuts the lineage.
        """
        ensure_checkpoint_dir(self.spark)
        self.replace(name, df.checkpoint(eager=True), partition_by, only_given_partitions)

    def staging(self, name: str) -> str:
        return self.path(f"_staging-{name}-{uuid.uuid4().hex[:8]}")

    def publish(self, name: str, parts: dict[str, tuple[DataFrame, str | None]]) -> str:
        """Write several CSV tables into a new folder below ``name``, all or nothing; returns that folder.

        ``parts`` maps a relative folder to (DataFrame, partition column or
        None). Everything goes to a staging folder first, which is renamed only
        after every part is written. Each call makes a version of its own, named
        by its time, and leaves earlier ones as they are.
        """
        stage = self.staging(name)
        try:
            for rel, (df, partition) in parts.items():
                w = df.write.mode("overwrite").options(**CSV_OPTIONS)
                if partition:
                    w = w.partitionBy(partition)
                w.csv(f"{stage}/{rel}")
        except Exception:
            remove_own(self.spark, stage)
            raise
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        target = self.path(f"{name}/{version}-{uuid.uuid4().hex[:6]}")
        rename(self.spark, stage, target)
        return target
