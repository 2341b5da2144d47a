"""The distributed exact quantile search against NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pytest

from transitlens.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("final_limit", [5, 50_000])
def test_matches_numpy_with_skew_and_nulls(spark, final_limit):
    rng = np.random.default_rng(7)
    a = rng.lognormal(3, 2, 3000)
    b = np.concatenate([np.full(1500, 42.0), rng.normal(0, 1, 3000), [1e12, -1e12]])  # one value is a third
    c = np.array([5.0])
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("c", float(x)) for x in c]
    rows += [("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, "g", "v", probs, bins=16,
                                                           final_limit=final_limit).collect()}
    for name, arr in (("a", a), ("b", b), ("c", c)):
        for p in probs:
            assert got[(name, p)] == pytest.approx(float(np.quantile(arr, p)), rel=1e-12, abs=1e-9)
    assert not any(g == "d" for g, _ in got)


def test_values_of_all_magnitudes_converge(spark):
    values = np.concatenate([10.0 ** np.linspace(-300, 300, 4001), -(10.0 ** np.linspace(-300, 300, 1000)), [0.0]])
    df = spark.createDataFrame([("a", float(x), 1 + i % 3) for i, x in enumerate(values)], "g string, v double, n int")
    repeated = np.repeat(values, [1 + i % 3 for i in range(len(values))])
    found = exact_quantiles(df, "g", "v", [0.1, 0.5], bins=128, final_limit=20, weight="n").collect()
    assert {r.p for r in found} == {0.1, 0.5}
    for r in found:
        assert r.quantile == pytest.approx(float(np.quantile(repeated, r.p)), rel=1e-9)
