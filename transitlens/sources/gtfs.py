"""Reading the CSV members of a GTFS timetable, stored as a folder or as zip archives.

In a folder a member is ``<name>.txt`` (a file, or a folder of part files as
Spark writes it) or a folder ``<name>``. In a zip archive, which cannot be
split, one task per archive streams each wanted member's lines out in Arrow
batches; Spark then parses the lines in parallel against the member's header.
Columns are matched by header name and cast to their types, so column order
does not matter and absent optional columns come back as NULL. Text is read
as written, spaces kept.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators.timetable import typed_stop_times, typed_stops
from transitlens.session import ensure_checkpoint_dir
from transitlens.sources.sinks import path_exists

# Executors unpack archives with this module's functions; sending them by value means an executor
# needs only pyspark and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

READERS = {"stops": typed_stops, "stop_times": typed_stop_times}

CSV_READ_OPTIONS = {"header": "true", "inferSchema": "false", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "escape": '"', "multiLine": "true"}


def member_path(spark: SparkSession, folder: str, name: str) -> str | None:
    for candidate in (f"{folder}/{name}.txt", f"{folder}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def read_timetable(spark: SparkSession, folder: str, members: tuple[str, ...] = ("stops", "stop_times")
                   ) -> dict[str, DataFrame]:
    """The typed members of the timetable in ``folder``.

    Fails naming every missing member at once. The CSV files are scanned in
    parallel splits; nothing is read on the driver.
    """
    folder = folder.rstrip("/")
    paths = {name: member_path(spark, folder, name) for name in members}
    missing = sorted(name for name, p in paths.items() if p is None)
    if missing:
        raise FileNotFoundError(f"timetable {folder} lacks members: {', '.join(missing)}")
    out = {}
    for name, p in paths.items():
        raw = spark.read.options(**CSV_READ_OPTIONS).csv(p)
        out[name] = READERS[name](raw) if name in READERS else raw
    return out


ARCHIVE_LINES_SCHEMA = "archive string, member string, line_number long, line string"
LINES_PER_BATCH = 50_000


def archive_lines(archives: DataFrame, members: tuple[str, ...]) -> DataFrame:
    """(archive, member, line_number, line) for every record of the wanted members of each zip.

    A record is a line, or several when a quoted value holds line breaks.

    ``archives`` has Spark's ``binaryFile`` columns ``path`` and ``content``.
    Lines are emitted in batches, so a large member is never held whole as
    rows; the archive bytes themselves stay in the one task that reads them.
    """
    from pyspark.sql.types import _parse_datatype_string

    wanted = {f"{m}.txt" for m in members}
    schema = _parse_datatype_string(ARCHIVE_LINES_SCHEMA)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import io
        import zipfile

        for batch in batches:
            cols = batch.to_pydict()
            for path, content in zip(cols["path"], cols["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for info in zf.infolist():
                        name = info.filename.rsplit("/", 1)[-1]
                        if name not in wanted:
                            continue
                        member = name[:-4]
                        rows = {"archive": [], "member": [], "line_number": [], "line": []}
                        record = ""
                        with zf.open(info) as fh:
                            for n, raw in enumerate(io.TextIOWrapper(fh, encoding="utf-8-sig", newline=""), 1):
                                record += raw
                                if record.count('"') % 2:  # a quoted value goes on in the next line
                                    continue
                                rows["archive"].append(path)
                                rows["member"].append(member)
                                rows["line_number"].append(n)
                                rows["line"].append(record.rstrip("\r\n"))
                                record = ""
                                if len(rows["line"]) >= LINES_PER_BATCH:
                                    yield pa.RecordBatch.from_pydict(rows)
                                    rows = {k: [] for k in rows}
                        if rows["line"]:
                            yield pa.RecordBatch.from_pydict(rows)

    return archives.select("path", "content").mapInArrow(unpack, schema)


def read_timetable_archives(spark: SparkSession, path: str, members: tuple[str, ...] = ("stops", "stop_times")
                            ) -> dict[str, DataFrame]:
    """The typed members of every zipped timetable under ``path``, with an ``archive`` column.

    Fails naming every wanted member that some archive lacks. Archives whose
    member has the same header line are parsed together with ``from_csv``, so the plan
    grows with the number of different headers, not with that of archives.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    # Unpacked once, spread round-robin so parsing runs in parallel, and kept for the header read and the parse.
    ensure_checkpoint_dir(spark)
    lines = (archive_lines(archives, members).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
             .checkpoint(eager=True))
    headers = lines.filter("line_number = 1").select("archive", "member", F.ltrim("line", F.lit("\ufeff")).alias("header"))
    wanted = archives.select(F.col("path").alias("archive"), F.explode(F.array(*map(F.lit, members))).alias("member"))
    lacking = wanted.join(headers, ["archive", "member"], "left_anti").select("member").distinct().collect()
    if lacking:
        raise FileNotFoundError(f"timetable archives under {path} lack members: {', '.join(sorted(r.member for r in lacking))}")
    layouts: dict[str, list[str]] = {member: [] for member in members}
    for found in headers.select("member", "header").distinct().orderBy("header").collect():
        layouts[found.member].append(found.header)
    records = lines.filter("line_number > 1").join(headers, ["archive", "member"])
    out = {}
    for member, found in layouts.items():
        if not found:
            raise FileNotFoundError(f"no timetable archives under {path}")
        parts = [_parsed(records.filter((F.col("member") == member) & (F.col("header") == header)), header)
                 for header in found]
        typed = [READERS[member](rows, "archive") if member in READERS else rows for rows in parts]
        out[member] = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)
    return out


def _parsed(records: DataFrame, header: str) -> DataFrame:
    """The values of records that share a header line, by its column names, and their archive."""
    columns = [c.strip().strip('"') for c in header.split(",")]
    values = F.from_csv("line", ", ".join(f"`{c}` string" for c in columns),
                        {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"',
                         "multiLine": "true"})
    return records.select(values.alias("values"), "archive").select("values.*", "archive")
