"""Column expressions: clocks, durations, units, enums and the grid projection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transitlens.functions.clocks import clock_to_seconds, seconds_to_clock
from transitlens.functions.enums import enum_name
from transitlens.functions.geo import project_to_grid, tm_columns
from transitlens.functions.text import blank_to_null, duration_to_seconds
from transitlens.functions.units import in_units


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


def test_clock_to_seconds(spark):
    assert _one(spark, clock_to_seconds, "25:10:00", "string") == 90600
    assert _one(spark, clock_to_seconds, " 7:5:3 ", "string") == 25503
    assert _one(spark, clock_to_seconds, "\t08:00:00", "string") == 28800
    assert _one(spark, lambda c: clock_to_seconds(c, strict=False), "100:00:00", "string") is None
    with pytest.raises(Exception, match="unparseable service clock"):
        _one(spark, clock_to_seconds, "100:00:00", "string")
    with pytest.raises(Exception, match="unparseable service clock"):
        _one(spark, clock_to_seconds, "", "string")


@pytest.mark.parametrize("secs, clock", [(90600.0, "25:10:00"), (59.6, "00:01:00"), (2.5, "00:00:02"),
                                         (-30.0, "00:00:00"), (360000.0, "100:00:00"), (None, None)])
def test_seconds_to_clock(spark, secs, clock):
    assert _one(spark, seconds_to_clock, secs, "double") == clock


def test_clock_round_trip(spark):
    clocks = [f"{h:02d}:{m:02d}:{s:02d}" for h in (0, 5, 23, 24, 27) for m in (0, 7, 59) for s in (0, 30, 59)]
    df = spark.createDataFrame([(c,) for c in clocks], "c string")
    back = [r.b for r in df.select(seconds_to_clock(clock_to_seconds("c")).alias("b")).collect()]
    assert back == clocks


def test_duration_to_seconds(spark):
    assert _one(spark, duration_to_seconds, "1 hrs, 2 mins, 5 secs", "string") == 3725
    assert _one(spark, duration_to_seconds, "3 MINS, 1 Secs", "string") == 181
    assert _one(spark, duration_to_seconds, "", "string") == 0
    assert _one(spark, duration_to_seconds, None, "string") is None


def test_in_units_rounds_halves_away_from_zero(spark):
    assert _one(spark, lambda c: in_units(c, 60, 1), 33.0, "double") == 0.6  # 0.55
    assert _one(spark, lambda c: in_units(c, 60), -90.0, "double") == -2.0
    assert str(_one(spark, lambda c: in_units(c, 60), -12.0, "double")) == "0.0"


def test_blank_to_null(spark):
    assert _one(spark, blank_to_null, "  T1 \t", "string") == "T1"
    assert _one(spark, blank_to_null, "   ", "string") is None


def test_enum_names_and_defaults(spark):
    def status(c):
        return enum_name(c, "vehicle_stop_status")

    assert _one(spark, status, None, "int") == "IN_TRANSIT_TO"
    assert _one(spark, status, 1, "int") == "STOPPED_AT"
    assert _one(spark, status, 9, "int") is None
    assert _one(spark, lambda c: enum_name(c, "congestion_level"), None, "int") is None


def test_transverse_mercator_check_point(spark):
    # OSGB36 52°39'27.2531"N, 1°43'4.5177"E -> 651409.903, 313177.270.
    lat = 52 + 39 / 60 + 27.2531 / 3600
    lon = 1 + 43 / 60 + 4.5177 / 3600
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double").select(
        F.radians("lat").alias("phi"), F.radians("lon").alias("lam"))
    r = tm_columns(df, "phi", "lam", "e", "n").first()
    assert r.e == pytest.approx(651409.903, abs=0.01)
    assert r.n == pytest.approx(313177.270, abs=0.01)


def test_wgs84_to_grid_within_five_metres(spark):
    lat = 52 + 39 / 60 + 28.8282 / 3600
    lon = 1 + 42 / 60 + 57.8663 / 3600
    df = spark.createDataFrame([(lat, lon), (None, 1.0), (float("nan"), 1.0)], "lat double, lon double")
    rows = project_to_grid(df, "lat", "lon").collect()
    assert rows[0].easting == pytest.approx(651409.8, abs=5)
    assert rows[0].northing == pytest.approx(313177.4, abs=5)
    assert rows[1].easting is None and rows[2].northing is None
