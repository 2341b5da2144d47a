"""Balanced shards by a minimax contiguous partition of atomic groups.

Equal texts form a group that stays together. Groups stand in the order of
their digests, which mixes topics and sources, and are cut into contiguous
shards. The cuts make the largest shard as small as any contiguous cut can: a
search finds the smallest capacity with which greedy filling needs no more
shards than there are.
"""

from __future__ import annotations

import json
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.common import stored

#: Hexadecimal digits of a digest that name its slice: running sums are taken within slices.
SLICE_DIGITS = 3
#: Parts into which one hot group's rows are dealt for numbering.
SALTS = 256
#: Capacities that each step of the search tries at once.
TRIALS = 64


def _content(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Digest that names the group of a text; NULL counts as empty."""
    return F.sha2(_content(text), 256)


def text_size(text: Column | str) -> Column:
    """UTF-8 bytes of a text plus one, so that rows without text weigh something too."""
    return F.octet_length(_content(text)).cast("long") + 1


def ordered_groups(rows: DataFrame) -> DataFrame:
    """One row per digest with the bytes and rows before it and the bytes up to its end.

    Slices of the digest space hold about equally many groups. Running sums run
    within slices; the slices' own totals, a fixed number, give the offsets.
    """
    groups = (rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
              .withColumn("slice", F.substring("digest", 1, SLICE_DIGITS)))
    groups = stored(groups, "shard-groups")
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (groups.groupBy("slice").agg(F.sum("bytes").alias("b"), F.sum("n").alias("r"))
               .select("slice", F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("bytes_offset"),
                       F.coalesce(F.sum("r").over(earlier), F.lit(0)).alias("rows_offset")))
    within = Window.partitionBy("slice").orderBy("digest").rowsBetween(Window.unboundedPreceding, -1)
    return (groups.join(offsets, "slice")
            .withColumn("start", F.col("bytes_offset") + F.coalesce(F.sum("bytes").over(within), F.lit(0)))
            .withColumn("first_row", F.col("rows_offset") + F.coalesce(F.sum("n").over(within), F.lit(0)))
            .select("digest", "start", (F.col("start") + F.col("bytes")).alias("end"), "first_row", "n", "slice"))


def _fill(groups: DataFrame, slices: list[tuple[str, int]], capacities: list[int], shards: int) -> list[list[int]]:
    """For each capacity, the ends of greedily filled shards: each takes all groups that still fit.

    ``slices`` holds the name and end of every slice, in order. They tell in which
    slice a shard ends, so only the groups of these slices are looked at. One
    aggregation per shard serves all capacities.
    """
    names, last = [name for name, _ in slices], [end for _, end in slices]
    ends: list[list[int]] = [[0] for _ in capacities]
    for _ in range(shards):
        limits = []
        for trial, (filled, capacity) in enumerate(zip(ends, capacities)):
            most = filled[-1] + capacity
            whole = bisect_right(last, most)  # slices that fit as a whole
            if whole < len(last):
                limits.append({"trial": trial, "at": names[whole], "most": most})
            filled.append(last[whole - 1] if whole else 0)
        if limits:
            each = F.from_json(F.lit(json.dumps(limits)), "array<struct<trial:int,at:string,most:long>>")
            fits = (groups.where(F.col("slice").isin(sorted({limit["at"] for limit in limits})))
                    .select("slice", "end", F.inline(each)).where("slice = at and end <= most")
                    .groupBy("trial").agg(F.max("end")).collect())
            for trial, end in fits:
                ends[trial][-1] = end
    return [e[1:] for e in ends]


def smallest_capacity_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Ends, in bytes, of at most ``shards`` shards whose largest is as small as possible."""
    total, largest = groups.agg(F.max("end"), F.max(F.col("end") - F.col("start"))).first()
    if not total:
        return []
    slices = [tuple(row) for row in groups.groupBy("slice").agg(F.max("end")).orderBy("slice").collect()]
    low = max(largest, -(-total // shards)) - 1  # too small, or one below the least conceivable
    high, cuts = low + largest + 1, None
    while cuts is None or high - low > 1:
        step = max(1, -(-(high - low) // TRIALS))
        trials = [*range(low + step, high, step), high]
        for capacity, ends in zip(trials, _fill(groups, slices, trials, shards)):
            if ends and ends[-1] == total:
                high, cuts = capacity, ends
                break
            low = capacity
    return sorted(set(cuts))


def _shard(start: Column, cuts: list[int]) -> Column:
    """Number of shards that end at or before ``start``."""
    return sum((start >= end).cast("int") for end in cuts[:-1]) if len(cuts) > 1 else F.lit(0)


def shard_report(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 8) -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row of ``docs``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Rows with equal
    texts share a shard; NULL counts as the empty text. A single group larger
    than an even share fills a shard alone, and shards may then stay empty. Rows
    of one group are numbered in salted parts, so a text that a third of all rows
    share is no single task's work.
    """
    rows = stored(docs.select(F.col(key).alias("id"), text_size(text).alias("size"),
                              F.crc32(_content(text)).alias("text_crc32"), text_digest(text).alias("digest"),
                              F.pmod(F.xxhash64(key), F.lit(SALTS)).alias("salt")), "shard-rows")
    groups = stored(ordered_groups(rows), "shard-order")
    cuts = smallest_capacity_cuts(groups, shards)
    placed = groups.withColumn("shard", _shard(F.col("start"), cuts).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("first_row").alias("shard_row"))
    placed = placed.join(F.broadcast(firsts), "shard")  # one row per shard
    parts = Window.partitionBy("digest").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (rows.groupBy("digest", "salt").agg(F.count("*").alias("part"))
                .withColumn("part_row", F.coalesce(F.sum("part").over(parts), F.lit(0)))
                .join(placed, "digest")
                .select("digest", "salt", "shard", (F.col("first_row") - F.col("shard_row") + F.col("part_row")).alias("base")))
    order = F.row_number().over(Window.partitionBy("digest", "salt").orderBy("id")) - 1
    return (rows.withColumn("place", order).join(numbered, ["digest", "salt"])
            .select(F.col("id").alias(key), "size", "text_crc32", "shard",
                    (F.col("base") + F.col("place")).cast("long").alias("slot")))


def shard_documents(docs: DataFrame, text: str = "text", shards: int = 8, shard: str = "shard") -> DataFrame:
    """``docs`` with an integer column ``shard`` (replaced if there is one); every row is kept once."""
    rows = docs.select(text_digest(text).alias("digest"), text_size(text).alias("size"))
    groups = stored(ordered_groups(rows), "shard-order")
    cuts = smallest_capacity_cuts(groups, shards)
    placed = groups.select(F.col("digest").alias("group_digest"), _shard(F.col("start"), cuts).cast("int").alias("its_shard"))
    kept = [docs[c] for c in docs.columns if c.lower() != shard.lower()]
    return (docs.join(placed, text_digest(docs[text]) == placed["group_digest"])
            .select(*kept, placed["its_shard"].alias(shard)))
