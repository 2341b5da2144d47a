"""The delay chain over a real data set against a straightforward pandas version.

The pandas version takes the same stored pings and prepared schedule and
follows the rules step by step: previous ping per trip and UTC day, speed,
latest ping per trip, stop and day, schedule match, bad-GPS rules, removal,
a second pass, the midnight and stopped-at rules, statistics and the
row-position interpolation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from transitlens.plans import observed


def _speeds(pings: pd.DataFrame) -> pd.DataFrame:
    p = pings[pings["trip_id"].notna() & pings["timestamp"].notna()].copy()
    p["secs"] = p["timestamp"].astype("int64") // 10**9 if p["timestamp"].dtype.kind == "M" else p["timestamp"]
    p["day"] = p["secs"] // 86400
    p = p.sort_values(["trip_id", "day", "secs", "id"])
    g = p.groupby(["trip_id", "day"], sort=False)
    p["prev_e"], p["prev_n"], p["prev_s"] = g["easting"].shift(1), g["northing"].shift(1), g["secs"].shift(1)
    p["dist"] = np.sqrt((p["easting"] - p["prev_e"]) ** 2 + (p["northing"] - p["prev_n"]) ** 2)
    p["dt"] = p["secs"] - p["prev_s"]
    p["speed"] = np.where(p["dt"] != 0, p["dist"] / p["dt"].replace(0, np.nan), np.nan)
    p = p[p["current_stop_sequence"].notna()]
    p = p.sort_values(["secs", "id"], ascending=False)
    return p.drop_duplicates(["trip_id", "current_stop_sequence", "day"], keep="first")


def _match(speeds: pd.DataFrame, sched: pd.DataFrame) -> pd.DataFrame:
    s = sched.rename(columns={"stop_sequence": "current_stop_sequence"})
    m = speeds.merge(s[["trip_id", "current_stop_sequence", "stop_east", "stop_north", "arrival_secs",
                        "stop_distance_metres"]], on=["trip_id", "current_stop_sequence"], how="inner")
    m["stop_dist"] = np.sqrt((m["easting"] - m["stop_east"]) ** 2 + (m["northing"] - m["stop_north"]) ** 2)
    ratio = m["stop_dist"] / m["speed"].where(m["speed"] != 0)
    travel = np.sign(ratio) * np.floor(np.abs(ratio) + 0.5)
    m["arrival"] = m["secs"] % 86400 + travel
    m["delay"] = m["arrival"] - m["arrival_secs"]
    return m


def _chain(pings: pd.DataFrame, sched: pd.DataFrame) -> pd.DataFrame:
    first = _match(_speeds(pings), sched)
    bad = (((first["speed"] > 35) & (first["stop_dist"] > 1000)) | (first["delay"].abs() > 7200)
           | (first["stop_dist"] > 10 * first["stop_distance_metres"]))
    rejected = set(first.loc[bad.fillna(False), "id"])
    second = _match(_speeds(pings[~pings["id"].isin(rejected)]), sched)
    wrapped = second["arrival"] - second["arrival_secs"] % 86400
    second["delay"] = np.where(wrapped.abs() < second["delay"].abs(), wrapped, second["delay"])
    stopped = second["current_status"] == "STOPPED_AT"
    second.loc[stopped, "delay"] = second.loc[stopped, "secs"] % 86400 - second.loc[stopped, "arrival_secs"]
    return second


@pytest.fixture(scope="module")
def tables(spark, medium):
    pings = observed.stored(spark, medium).toPandas()
    pings["timestamp"] = pd.to_datetime(pings["timestamp"]).astype("int64") // 10**9
    pings.loc[observed.stored(spark, medium).toPandas()["timestamp"].isna().to_numpy(), "timestamp"] = np.nan
    sched = observed.prepared(spark, medium).toPandas()
    return pings, sched, _chain(pings, sched)


def test_stop_delays_match(spark, medium, tables):
    _, _, want = tables
    got = observed.stop_delays(spark, medium).toPandas()
    assert set(got["position_id"]) == set(want["id"])
    w = want.set_index("id")["delay"]
    g = got.set_index("position_id")["estimated_delay_secs"]
    both = pd.concat([g, w.reindex(g.index)], axis=1, keys=["got", "want"])
    assert ((both["got"] - both["want"]).abs().fillna(0) < 1e-6).all()
    assert (both["got"].isna() == both["want"].isna()).all()


def test_statistics_and_filled_timetable_match(spark, medium, tables):
    _, sched, want = tables
    stats = want.groupby(["trip_id", "current_stop_sequence"])["delay"].agg(["mean", "min", "max", "count"])
    got = observed.delay_stats(spark, medium).toPandas().set_index(["trip_id", "current_stop_sequence"])
    assert len(got) == len(stats)
    assert np.allclose(got["mean_estimated_delay_secs"].astype(float), stats.loc[got.index, "mean"].astype(float),
                       equal_nan=True)
    assert (got["sample_size"] == stats.loc[got.index, "count"]).all()
    # Fill along each trip by row position: linear inside, last value carried, leading NULLs kept.
    s = sched[["trip_id", "stop_sequence"]].merge(
        stats["mean"].rename("m").reset_index().rename(columns={"current_stop_sequence": "stop_sequence"}),
        on=["trip_id", "stop_sequence"], how="outer").sort_values(["trip_id", "stop_sequence"])
    s["filled"] = s.groupby("trip_id")["m"].transform(lambda x: x.interpolate(limit_area=None)
                                                       .where(x.ffill().notna()))
    filled = observed.interpolate_delays(spark, medium).toPandas().set_index(["trip_id", "stop_sequence"])
    s = s.set_index(["trip_id", "stop_sequence"])
    assert np.allclose(filled.loc[s.index, "mean_delay"].astype(float), s["filled"].astype(float), equal_nan=True)
