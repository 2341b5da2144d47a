"""Spark-native analytics for bus operations data.

The package turns published timetables and archives or streams of vehicle
locations (GTFS Realtime and SIRI) into measured delays and observed
timetables, plus area extracts and feed-quality reports. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs on a laptop and on a cluster.

Layout:

* ``functions`` -- column expressions (projection, clocks, enums, hashing).
* ``sources``   -- typed readers and writers (tables, GTFS, SIRI, logs, sinks).
* ``operators`` -- the relational steps (dedupe, speeds, delays, reports).
* ``plans``     -- composed jobs that read a folder of tables and run a step
  end to end, including their writes.
* ``streaming`` -- the same ingest as Structured Streaming queries.
"""

__version__ = "0.1.0"
