"""Folder-level jobs for polls, the feed-quality report and collector logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import polls as PL
from transitlens.operators import quality as Q
from transitlens.plans.observed import stored
from transitlens.sources.logs import log_lines as parse_log_lines
from transitlens.sources.tables import DataSet


def validate_polls(spark: SparkSession, folder: str) -> DataFrame:
    return PL.validate_polls(DataSet(spark, folder).polls)


def number_polls(spark: SparkSession, folder: str) -> DataFrame:
    return PL.number_polls(DataSet(spark, folder).polls)


def poll_range(spark: SparkSession, folder: str, first: int = 0, last: int | None = None) -> DataFrame:
    """Pings of the polls numbered ``first`` to ``last``; of all polls by default."""
    ds = DataSet(spark, folder)
    return PL.poll_range(ds.polls, ds.positions, first, last)


def poll_age_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.poll_age_counts(stored(spark, folder), DataSet(spark, folder).polls)


def poll_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    return Q.poll_age_bands(poll_age_counts(spark, folder))


def poll_totals(spark: SparkSession, folder: str) -> DataFrame:
    return Q.poll_totals(poll_age_bands(spark, folder))


def rolling_poll_counts(spark: SparkSession, folder: str) -> DataFrame:
    bands = poll_age_bands(spark, folder)
    return Q.rolling_poll_counts(Q.poll_totals(bands), bands)


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return Q.age_histogram(stored(spark, folder))


def profile_positions(spark: SparkSession, folder: str) -> DataFrame:
    return Q.profile_positions(stored(spark, folder))


def approx_profile_positions(spark: SparkSession, folder: str) -> DataFrame:
    return Q.profile_positions(stored(spark, folder), approximate=True)


def profile_polls(spark: SparkSession, folder: str) -> DataFrame:
    return Q.profile(DataSet(spark, folder).polls, {"all": F.lit(True)})


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_log_lines(DataSet(spark, folder).collector_logs)


def ingest_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return Q.ingest_cycles(log_lines(spark, folder))


def cumulative_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.cumulative_rows(ingest_cycles(spark, folder))


def flag_slow_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return Q.flag_slow_cycles(ingest_cycles(spark, folder))


def cycle_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Q.cycle_time_stats(ingest_cycles(spark, folder))


def rolling_cycle_mean(spark: SparkSession, folder: str) -> DataFrame:
    return Q.rolling_cycle_mean(ingest_cycles(spark, folder))
