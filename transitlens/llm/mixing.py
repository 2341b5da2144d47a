"""Mix sources to target weights by hash thresholds, without sorting documents.

A document's hash puts it at a fixed position in its source. Words are summed by
source and coarse hash bucket; a running sum over the buckets shows where a
source's budget is reached, and only the bucket that holds this boundary is
summed again at a finer grain. Documents below the threshold are in the mix.
Budgets are nested: a larger one keeps every document that a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.common import stored

_WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the hash that name a coarse bucket, and further bits that split the boundary bucket.
COARSE_BITS, FINE_BITS = 14, 16


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _position(key: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key), 64 - COARSE_BITS - FINE_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5,
                   most_copies: int = 2) -> DataFrame:
    """(source, source_size, target) from one row of summed ``size`` per source.

    Sources in code-point order, NULL last, take the weights in turn. They share
    ``total_share`` times all words by weight, but none gets more than
    ``most_copies`` times its own size: what is over goes to the others by
    weight, until nobody is above. That fixed point is one common level of words
    per unit of weight, found from running sums over the sources ordered by the
    level at which each is full.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(most_copies)
    by_level = Window.orderBy("full_at", "turn")
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (sizes.withColumnRenamed("size", "source_size").withColumn("turn", turn).withColumn("weight", weight)
              .withColumn("full_at", full / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) * total_share
                                    - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
                          / F.sum("weight").over(rest)))
    shared = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least(full, F.coalesce(shared, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def mix_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``whole`` copies for every document and a ``threshold`` below which one more is due.

    ``sized`` has (source, size, position). The threshold is the position at
    which the source's taken words come nearest to what the whole copies leave
    of its target.
    """
    def boundary(sums: DataFrame, spent: Column) -> DataFrame:
        """Per source, the bucket in which the running sum passes the budget, and the sum before it."""
        running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        past = sums.withColumn("before", spent + F.coalesce(F.sum("size").over(running), F.lit(0)))
        return past.where(F.col("before") + F.col("size") > F.col("budget"))

    budgets = stored(targets.withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
                     .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")), "mix-budgets")
    same = F.col("source").eqNullSafe(F.col("in_source"))
    named = budgets.select(F.col("source").alias("in_source"), "budget")
    coarse = (sized.groupBy("source", F.shiftright("position", FINE_BITS).alias("bucket")).agg(F.sum("size").alias("size"))
              .join(named, same).drop("in_source"))
    crossed = (boundary(coarse, F.lit(0)).groupBy("source")
               .agg(F.min_by(F.struct("bucket", "before", "budget"), "bucket").alias("at"))
               .select(F.col("source").alias("in_source"), "at.*"))
    crossed = stored(crossed, "mix-boundaries")
    fine = (sized.join(crossed, same & (F.shiftright("position", FINE_BITS) == F.col("bucket")))
            .groupBy("source", "before", "budget", "position").agg(F.sum("size").alias("size"))
            .select("source", F.col("before").alias("spent"), "budget", F.col("position").alias("bucket"), "size"))
    cut = F.col("bucket") + (F.col("before") + F.col("size") / 2 < F.col("budget")).cast("long")
    threshold = (boundary(fine, F.col("spent")).groupBy("source").agg(F.min_by(cut, "bucket").alias("threshold"))
                 .withColumnRenamed("source", "in_source"))
    return (budgets.join(threshold, same, "left").drop("in_source", "budget")
            .withColumn("threshold", F.coalesce("threshold", F.lit(0))))


def copies_in_mix(key: Column | str) -> Column:
    """How many times the mix takes a document, from its source's ``whole`` and ``threshold``."""
    return F.col("whole") + (_position(key) < F.col("threshold")).cast("long")


def _plan(docs: DataFrame, key: str, text: str, source: str, options: dict) -> tuple[DataFrame, DataFrame]:
    sized = stored(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(text).alias("size"),
                               _position(key).alias("position")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"))
    return sized, stored(mix_thresholds(sized, source_targets(totals, **options)), "mix-thresholds")


def mix_report(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
               **options) -> DataFrame:
    """(key, size, source_size, target, taken) for every row of ``docs``.

    ``size`` counts words and ``taken`` the words that the mix takes from the
    row, repeats counted: 0, 1 or 2 times its size. A row without text has size
    0; rows without a source are one source of their own; rows with the same key
    share their fate. ``options`` are those of ``source_targets``.
    """
    sized, chosen = _plan(docs, key, text, source, options)
    chosen = chosen.withColumnRenamed("source", "in_source")
    return (sized.join(chosen, F.col("source").eqNullSafe(F.col("in_source")))
            .select(F.col("id").alias(key), "size", "source_size", "target",
                    (F.col("size") * copies_in_mix("id")).alias("taken")))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                  **options) -> DataFrame:
    """The rows of the mix with the columns of ``docs``; a row taken twice stands there twice."""
    chosen = _plan(docs, key, text, source, options)[1].select(
        F.struct("whole", "threshold").alias("mix_plan"), F.col("source").alias("mix_source"))
    plan = chosen["mix_plan"]
    taken = plan["whole"] + (_position(docs[key]) < plan["threshold"]).cast("long")
    return (docs.join(chosen, docs[source].eqNullSafe(chosen["mix_source"]))
            .select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(1), taken.cast("int"))))
            .toDF(*docs.columns, "mix_copy").drop("mix_copy"))
