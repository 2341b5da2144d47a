"""Derived tables that many jobs share, written once and then scanned.

The stored pings (projection, validation and a shuffle by content digest),
the prepared schedule and the tables of the two-pass delay estimate feed
most jobs. Rebuilding them inside every plan would repeat the dedupe
shuffle and the trip windows once per branch that reads them, so each is
written as Parquet into the session's shared folder the first time it is
needed and read back afterwards: the same tables a collector and the
observed-timetable job keep. Reading Parquet also gives later plans column
pruning and filter pushdown, and cuts their lineage, so a lost executor only
costs the stage it was running.

A table is reused only within one Spark application, for the same data-set
folder and the same options, and only while the input tables consist of the
same files; otherwise it is rebuilt into a new folder.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.session import run_dir
from transitlens.sources.sinks import parquet_writer, path_exists
from transitlens.sources.tables import table_path

_BUILT: dict[tuple, str] = {}
_LOCK = threading.Lock()


def _files(spark: SparkSession, path: str) -> tuple:
    """What tells one state of a table from another: number, sizes and times of all its files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return tuple(files.select("path", "length", "modificationTime")
                 .agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def forget_derived_tables() -> None:
    """Build every derived table anew when it is next needed."""
    with _LOCK:
        _BUILT.clear()


def derived_table(spark: SparkSession, folder: str, name: str, inputs: tuple[str, ...],
                  build: Callable[[], DataFrame], options: tuple = ()) -> DataFrame:
    """The table ``name`` built by ``build()`` from ``inputs`` of ``folder``, written once.

    ``options`` are the parameters that change the result; they are part of
    the identity of the written table.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), name, options,
           tuple(_files(spark, table_path(folder, t)) for t in inputs))
    with _LOCK:
        path = _BUILT.get(key)
    if path is not None and path_exists(spark, path):
        return spark.read.parquet(path)
    path = f"{run_dir(spark, 'derived')}/{name}"
    parquet_writer(build(), "overwrite").parquet(path)
    with _LOCK:
        _BUILT[key] = path
    return spark.read.parquet(path)
