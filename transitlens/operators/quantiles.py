"""Exact quantiles of large columns without gathering a column into one task.

``percentile`` merges every distinct value of a group into one buffer in the
final aggregation task, which does not hold for a column of billions of
values. Instead the values are first reduced to per-value counts (partially
aggregated before the shuffle, so a value repeated a billion times is one
row), and a bracket around the wanted order statistics is narrowed:

1. Each round splits every group's bracket ``[lo, hi]`` into ``bins`` bins,
   by order of magnitude in the first round and of equal width after it, and sums the counts per bin: one aggregate whose output
   has at most ``bins`` rows per group, small enough for the Spark driver.
2. The Spark driver keeps the bins holding the wanted ranks; the bracket becomes
   the smallest and largest value actually seen in them, and the counts of
   the bins below are added to the rank offset.
3. When a bracket holds at most ``final_limit`` distinct values, a window
   over those values (partitioned by group) gives the exact order
   statistics, and quantiles interpolate linearly between them at position
   ``p * (n - 1)`` from 0.

Each round shrinks a bracket's width by about ``bins``, so a handful of
rounds suffice even for skewed data; the only per-round state on the driver
is one small table per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.session import ensure_checkpoint_dir


def _magnitude(x: str) -> Column:
    """Grows with ``x``, evenly over its orders of magnitude on both sides of zero."""
    return F.signum(x) * (F.coalesce(F.ln(F.least(F.abs(x), F.lit(1.7e308))), F.lit(0.0)) + 746)


def exact_quantiles(values: DataFrame, group: str, value: str, probs: list[float], bins: int = 1024,
                    final_limit: int = 50_000, weight: str | None = None) -> DataFrame:
    """Exact quantiles per group: columns ``group``, ``p``, ``quantile``.

    ``values`` has one row per observation, or per ``weight`` equal observations; NULL and NaN values are ignored.
    Groups without values give no row. Every wanted rank has its own bracket,
    so ranks far apart (the minimum and the maximum) narrow independently.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    counts = (values.select(F.col(group).cast("string").alias("g"), F.col(value).cast("double").alias("x"),
                            (F.lit(1) if weight is None else F.col(weight)).alias("n"))
              .filter(F.col("x").isNotNull() & ~F.isnan("x"))
              .groupBy("g", "x").agg(F.sum("n").alias("freq"))).cache()
    try:
        sizes = {r.g: (int(r.n), r.lo, r.hi) for r in
                 counts.groupBy("g").agg(F.sum("freq").alias("n"), F.min("x").alias("lo"),
                                         F.max("x").alias("hi")).collect()}
        # Bracket per wanted 0-based rank: (lo, hi, number of values below lo).
        state: dict[tuple[str, int], tuple[float, float, int]] = {}
        for g, (n, lo, hi) in sizes.items():
            for p in probs:
                for k in (math.floor(p * (n - 1)), math.ceil(p * (n - 1))):
                    state[(g, k)] = (lo, hi, 0)
        done: set = set()
        schema = "g string, k long, lo double, hi double, below long"
        scale = _magnitude
        while open_keys := [key for key in state if key not in done]:
            brackets = spark.createDataFrame([(*key, *state[key]) for key in open_keys], schema)
            inside = counts.join(F.broadcast(brackets), "g").filter(F.col("x").between(F.col("lo"), F.col("hi")))
            width = scale("hi") - scale("lo")
            b = F.when(width > 0, F.least(F.floor((scale("x") - scale("lo")) / width * bins),
                                          F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
            per_bin = (inside.groupBy("g", "k", b.alias("bin"))
                       .agg(F.sum("freq").alias("freq"), F.count(F.lit(1)).alias("distinct"),
                            F.min("x").alias("lo"), F.max("x").alias("hi")).collect())
            table: dict = {}
            for r in per_bin:
                table.setdefault((r.g, r.k), []).append((r.bin, int(r.freq), int(r.distinct), r.lo, r.hi))
            for key in open_keys:
                rows = sorted(table.get(key, []))
                if sum(d for _, _, d, _, _ in rows) <= final_limit:
                    done.add(key)
                    continue
                start = state[key][2]
                for _, freq, _, lo, hi in rows:
                    if start <= key[1] < start + freq:
                        if scale is F.col and state[key][:2] == (lo, hi):  # as narrow as it gets
                            done.add(key)
                        state[key] = (lo, hi, start)
                        break
                    start += freq
            scale = F.col
        brackets = spark.createDataFrame([(*key, *state[key]) for key in state], schema)
        cand = counts.join(F.broadcast(brackets), "g").filter(F.col("x").between(F.col("lo"), F.col("hi")))
        w = Window.partitionBy("g", "k").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
        cand = cand.withColumn("__end", F.col("below") + F.sum("freq").over(w))
        ranked = (cand.filter((F.col("__end") - F.col("freq") <= F.col("k")) & (F.col("k") < F.col("__end")))
                  .select("g", "k", "x").checkpoint(eager=True))
        targets = spark.createDataFrame(
            [(g, float(p), p * (n - 1)) for g, (n, _, _) in sizes.items() for p in probs],
            "g string, p double, pos double")
        targets = targets.withColumns({"k0": F.floor("pos").cast("long"), "k1": F.ceil("pos").cast("long")})
        low = ranked.select("g", F.col("k").alias("k0"), F.col("x").alias("x0"))
        high = ranked.select("g", F.col("k").alias("k1"), F.col("x").alias("x1"))
        joined = targets.join(low, ["g", "k0"]).join(high, ["g", "k1"])
        frac = F.col("pos") - F.col("k0")
        return joined.select(F.col("g").alias(group), "p",
                             (F.col("x0") + frac * (F.col("x1") - F.col("x0"))).alias("quantile"))
    finally:
        counts.unpersist()
