"""Column profiles against pandas over the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import NumericType
from transitlens.plans import observed, reports


def _check(got, sub: pd.DataFrame, numeric: set[str]):
    for c in sub.columns:
        r = got[c]
        values = sub[c].dropna()
        assert r["count"] == len(values), c
        assert r["fill_rate"] == (pytest.approx(len(values) / len(sub)) if len(sub) else None), c
        assert r["distinct"] == values.nunique(), c
        if len(values):
            assert r["top_freq"] == values.value_counts().max(), c
        if c in numeric and len(values):
            x = pd.to_numeric(values).astype("float64")
            assert r["mean"] == pytest.approx(x.mean()), c
            assert r["min"] == pytest.approx(x.min()) and r["max"] == pytest.approx(x.max()), c
            assert r["median"] == pytest.approx(float(np.median(x))), c
            if len(x) > 1:
                assert r["std"] == pytest.approx(x.std(ddof=1)), c
        elif c not in numeric:
            assert r["mean"] is None and r["median"] is None, c


def test_position_profiles_match_pandas(spark, odd):
    stored = observed.stored(spark, odd)
    numeric = {f.name for f in stored.schema.fields if isinstance(f.dataType, NumericType)}
    pdf = stored.toPandas()
    rows = reports.profile_positions(spark, odd).collect()
    assert len(rows) == 2 * len(pdf.columns)
    for scope, sub in (("all", pdf), ("on_trip", pdf[pdf["trip_id"].notna()])):
        got = {r["column"]: r.asDict() for r in rows if r["scope"] == scope}
        _check(got, sub, numeric)


def test_poll_profile_matches_pandas(spark, odd):
    polls = spark.read.parquet(f"{odd}/feed_polls.parquet")
    numeric = {f.name for f in polls.schema.fields if isinstance(f.dataType, NumericType)}
    got = {r["column"]: r.asDict() for r in reports.profile_polls(spark, odd).collect()}
    _check(got, polls.toPandas(), numeric)


def test_approximate_profile_is_close(spark, odd):
    exact = {(r["scope"], r["column"]): r for r in reports.profile_positions(spark, odd).collect()}
    approx = {(r["scope"], r["column"]): r for r in reports.approx_profile_positions(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a["count"], a["top_freq"], a["distinct"]) == (e["count"], e["top_freq"], e["distinct"])
        assert a["mean"] == pytest.approx(e["mean"]) if e["mean"] is not None else a["mean"] is None
