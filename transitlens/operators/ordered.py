"""Ordered computations that stay spread out when one group is huge.

A window partitioned by a key sends every row of that key to one task. For
per-key running sums, previous-row lookups and row numbers this module
instead range-partitions the rows by (key, order): a key holding a third of
all rows spans many partitions, each sorted in one task. Each partition
holds one *piece* of a key's ordered run; the per-row work happens inside
pieces, and a small table with one row per piece (its count, sum or last
row) carries the state across piece boundaries. That table has at most one
row per (partition, key) pair, so it grows with the number of partitions and
keys, not with the rows of a hot key.

The ranged and tagged rows are checkpointed to the shared checkpoint folder,
so every later use sees the same pieces even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(names) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def ranged_pieces(df: DataFrame, keys: list[str], order: list, partitions: int | None = None) -> DataFrame:
    """``df`` with ``__piece`` (range partition) and ``__seq`` (position in it) in (keys, order) order.

    ``order`` must make the order within each key total (end with a unique
    column) for results to be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*_cols(keys), *_cols(order)]
    tagged = (df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("__mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumns({
        "__piece": F.shiftright("__mid", _LOCAL_BITS),
        "__seq": F.col("__mid").bitwiseAND((1 << _LOCAL_BITS) - 1),
    }).drop("__mid")
    return tagged.checkpoint(eager=True)


def running_sum(df: DataFrame, keys: list[str], order: list, value: Column | str, out: str,
                exclusive: bool = False) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per key in ``order`` (NULLs add 0).

    With ``exclusive`` the current row is left out (sum of earlier rows).
    """
    v = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0)).cast("long")
    pieces = ranged_pieces(df.withColumn("__v", v), keys, order)
    totals = pieces.groupBy(*keys, "__piece").agg(F.sum("__v").alias("__piece_sum"))
    before = Window.partitionBy(*keys).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__piece_sum").over(before), F.lit(0))) \
        .drop("__piece_sum")
    within = Window.partitionBy(*keys, "__piece").orderBy("__seq").rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0)
    joined = pieces.join(offsets, [*keys, "__piece"], "left")
    return (joined.withColumn(out, (F.col("__offset") + F.coalesce(F.sum("__v").over(within), F.lit(0)))
                              .cast("long"))
            .drop("__v", "__offset", "__piece", "__seq"))


def row_numbers(df: DataFrame, keys: list[str], order: list, out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2 ... per key in ``order`` (an exclusive running count)."""
    return running_sum(df, keys, order, F.lit(1), out, exclusive=True)


def previous_values(df: DataFrame, keys: list[str], order: list, columns: dict[str, str]) -> DataFrame:
    """Add, per key in ``order``, each source column's value on the previous row.

    ``columns`` maps output names to source columns. The first row of a key
    gets NULLs. The first row of each later piece takes the last row of the
    nearest earlier non-empty piece of the same key.
    """
    pieces = ranged_pieces(df, keys, order)
    within = Window.partitionBy(*keys, "__piece").orderBy("__seq")
    lagged = pieces.withColumns({name: F.lag(src).over(within) for name, src in columns.items()})
    lagged = lagged.withColumn("__first", F.row_number().over(within) == 1)
    last = (pieces.groupBy(*keys, "__piece")
            .agg(F.max_by(F.struct(*[F.col(src).alias(name) for name, src in columns.items()]), "__seq")
                 .alias("__last")))
    prev_piece = Window.partitionBy(*keys).orderBy("__piece")
    carry = last.withColumn("__carry", F.lag("__last").over(prev_piece)).select(*keys, "__piece", "__carry")
    joined = lagged.join(carry, [*keys, "__piece"], "left")
    return (joined.withColumns({name: F.when(F.col("__first"), F.col(f"__carry.{name}")).otherwise(F.col(name))
                                for name in columns})
            .drop("__carry", "__first", "__piece", "__seq"))


def lag_by_key(df: DataFrame, keys: list[str], part: Column, order: list, columns: dict[str, str]) -> DataFrame:
    """Previous-row values per key, looking back within parts of a key.

    ``part`` cuts each key's run into consecutive parts: it must never decrease
    in ``order``, e.g. the hour of a time; ``order`` is ascending with NULLs
    first. Windows hold one part each, so a key with a large share of all rows is
    the work of many tasks. The first row of a part takes the last row of the
    key's nearest earlier part, from a small table with one row per part. Keys
    and ``part`` must not be NULL.
    """
    rows = df.withColumn("__part", part)
    within = Window.partitionBy(*keys, "__part").orderBy(*_cols(order))
    last = rows.groupBy(*keys, "__part").agg(
        F.max_by(F.struct(*[F.col(src).alias(name) for name, src in columns.items()]), F.struct(*_cols(order)))
        .alias("__last"))
    carry = last.withColumn("__carry", F.lag("__last").over(Window.partitionBy(*keys).orderBy("__part"))).drop("__last")
    lagged = rows.withColumns({name: F.lag(src).over(within) for name, src in columns.items()}
                              | {"__first": F.row_number().over(within) == 1})
    joined = lagged.join(carry, [*keys, "__part"], "left")
    return joined.select(*[c for c in rows.columns if c != "__part"],
                         *[F.when(F.col("__first"), F.col("__carry")[name]).otherwise(F.col(name)).alias(name)
                           for name in columns])
