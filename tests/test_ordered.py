"""Skew-safe ordered helpers give the same answers as plain windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from transitlens.operators.ordered import lag_by_key, previous_values, row_numbers, running_sum


def _data(spark):
    rnd = random.Random(3)
    rows = [("hot", i, rnd.choice([None, 1, 2, 5])) for i in range(3000)]  # one key holds most rows
    rows += [(k, i, rnd.choice([None, 3])) for k in ("a", "b", "c") for i in range(rnd.randint(1, 40))]
    return spark.createDataFrame(rows, "k string, t long, v long")


def test_running_sum_and_numbers_match_windows(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.t): (r.s, r.n) for r in df.select(
        "k", "t", F.sum(F.coalesce("v", F.lit(0))).over(w).alias("s"),
        (F.row_number().over(Window.partitionBy("k").orderBy("t")) - 1).alias("n")).collect()}
    got_s = {(r.k, r.t): r.s for r in running_sum(df, ["k"], ["t"], "v", "s").collect()}
    got_n = {(r.k, r.t): r.n for r in row_numbers(df, ["k"], ["t"], "n").collect()}
    assert got_s == {key: s for key, (s, _) in want.items()}
    assert got_n == {key: n for key, (_, n) in want.items()}


def test_global_numbering(spark):
    df = _data(spark)
    got = sorted((r.k, r.t, r.n) for r in row_numbers(df, [], ["k", "t"], "n").collect())
    assert [n for _, _, n in got] == list(range(len(got)))


def test_previous_values_match_lag(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("t")
    want = {(r.k, r.t): (r.pv, r.pt) for r in df.select(
        "k", "t", F.lag("v").over(w).alias("pv"), F.lag("t").over(w).alias("pt")).collect()}
    out = previous_values(df, ["k"], ["t"], {"pv": "v", "pt": "t"})
    assert out.columns == ["k", "t", "v", "pv", "pt"]
    got = {(r.k, r.t): (r.pv, r.pt) for r in out.collect()}
    assert got == want


def test_lag_by_key_matches_a_plain_window(spark):
    """One key holds a third of all rows; parts are empty, single or long."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [("hot" if i % 3 == 0 else f"k{i % 40}", None if i % 11 == 0 else (i * 37) % 5000, i, i * 2)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v long")
    found = lag_by_key(df, ["k"], F.coalesce(F.floor(F.col("t") / 60), F.lit(-1)), ["t", "id"], {"pv": "v", "pt": "t"})
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = df.withColumns({"pv": F.lag("v").over(w), "pt": F.lag("t").over(w)})
    assert found.columns == plain.columns and sorted(found.collect(), key=str) == sorted(plain.collect(), key=str)

