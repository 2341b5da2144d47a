"""A prefix trie over sequences, such as conversations, built by halving their depth.

The recursion is that of a van Emde Boas layout. Sequences are cut at half
depth and every cut prefix gets a name; the trie above the cut and the forests
below it are then independent and are cut at half their own depth in turn. All
parts of one size are handled together, so a trie of depth d takes about log d
rounds, and the rounds shrink by half. Totals go back up the same way: those of a lower
forest are grafted onto the trie above the cut. No step holds a whole sequence or a
whole node's members.

A step at depth d belongs to level j, the number of zero bits at the end of d.
Its ``top``, the cut above it, is 2^j steps higher.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.common import stored, weighted_lookup

_EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
_IDS_PER_PIECE = 512
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in 33 bits


def _root() -> Column:
    """The name of the empty prefix."""
    return F.lit("").cast("binary")


def _digest(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def conversation_steps(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """(key, depth, item, words) for every turn: its place from 1, a digest of role and text, its words.

    Turns go by number, NULL first, then by role and text. NULL roles and texts
    count as empty, repeated turns as turns of their own. Words are parted by
    ASCII white space. Rows are sorted by ranges of key and turn, so one
    conversation may span many tasks.
    """
    rows = turns.select(F.col(key).alias("seq"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = [F.col("seq"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    item = _digest(F.length("role").cast("string").cast("binary"), F.lit(":").cast("binary"), F.encode("role", "UTF-8"),
                   F.encode("text", "UTF-8"))
    placed = stored(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).select(
        "seq", item.alias("item"), words.cast("long").alias("words"), F.monotonically_increasing_id().alias("at")),
        "ordered-turns").withColumn("part", F.shiftright("at", _LOCAL_BITS))
    # One row per conversation and range tells how many of its turns lie in earlier ranges.
    parts = placed.groupBy("seq", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = parts.select("seq", "part", "first", F.expr(
        "coalesce(sum(n) over (partition by seq order by part rows between unbounded preceding and 1 preceding), 0)")
        .alias("earlier"))
    return placed.join(earlier, ["seq", "part"]).select(
        F.col("seq").alias(key), (F.col("at") - F.col("first") + F.col("earlier") + 1).alias("depth"), "item", "words")


def _named_prefixes(steps: DataFrame, levels: int) -> list[DataFrame]:
    """(seq, depth, name, top) of every step, one table per level, from level 0.

    Going up, neighbouring blocks of 2^j steps are joined into the digests of
    blocks twice as long. Going down, the prefix at a cut is named by the cut above it
    and the digest of the block between them.
    """
    blocks = [steps.select("seq", "depth", "item")]
    for level in range(1, levels):
        end = F.ceil(F.col("depth") / (1 << level)) * (1 << level)
        pairs = (blocks[-1].withColumn("end", end).groupBy("seq", "end")
                 .agg(F.max(F.when(F.col("depth") < F.col("end"), F.col("item"))).alias("upper"),
                      F.max(F.when(F.col("depth") == F.col("end"), F.col("item"))).alias("lower")))
        blocks.append(stored(pairs.where("lower is not null").select(
            "seq", F.col("end").alias("depth"), _digest(F.col("upper"), F.col("lower")).alias("item")), "trie-blocks"))
    named: list[DataFrame] = []
    for level in reversed(range(levels)):
        cuts = (blocks[level].where(F.shiftright("depth", level).bitwiseAND(1) == 1)
                .withColumn("above", F.col("depth") - (1 << level)))
        if named:
            tops = _union(named).select("seq", F.col("depth").alias("above"), F.col("name").alias("top"))
            cuts = cuts.join(tops, ["seq", "above"], "left").withColumn("top", F.coalesce("top", _root()))
        else:
            cuts = cuts.withColumn("top", _root())
        named.append(stored(cuts.select("seq", "depth", _digest(F.col("top"), F.col("item")).alias("name"), "top"),
                            "trie-names"))
    return named[::-1]


def _ends_digests(ends: DataFrame) -> DataFrame:
    """(name, ends_sha256) for every node where sequences end: SHA-256 of their ascending comma-joined keys.

    SHA-256 must read a node's keys in order, so one task streams each node.
    Sorting and joining the keys into pieces of bounded length is spread out before that.
    """
    ranges = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = (ends.repartitionByRange(ranges, "name", "seq").sortWithinPartitions("name", "seq")
              .withColumn("at", F.monotonically_increasing_id())
              .groupBy("name", F.floor(F.col("at") / _IDS_PER_PIECE).alias("piece"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("seq")), lambda s: s.cast("string")), ",")
                   .alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
                if node == name:
                    digest.update(b",")
                else:
                    if name is not None:
                        done.append((name, digest.hexdigest()))
                    name, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()),
                                              pa.array([d for _, d in done], pa.string())], ["name", "ends_sha256"])
        if name is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([digest.hexdigest()])],
                                             ["name", "ends_sha256"])

    return (pieces.repartition("name").sortWithinPartitions("name", "piece").select("name", "ids")
            .mapInArrow(digests, "name binary, ends_sha256 string"))


def _subtree_totals(nodes: DataFrame, grafts: DataFrame, levels: int) -> DataFrame:
    """(name, n_leaves, saved) over the whole subtree of every node but the root.

    Upwards, each node sums its own part, down to the next cut of its level's
    size. Downwards from the largest parts, the subtrees that start where a
    node's part ends are grafted onto it.
    """
    sums = [F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")]
    grown = [(F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
             (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")]
    parts: list[DataFrame] = []
    for level in range(levels):
        part = nodes.where(F.col("level") == level).select("name", "top", "n_leaves", "saved")
        if parts:
            below = _union(parts).groupBy(F.col("top").alias("name")).agg(*sums)
            part = stored(part.join(below, "name", "left").select("name", "top", *grown), "trie-parts")
        parts.append(part)
    whole = [parts[-1].select("name", "n_leaves", "saved")]
    for level in reversed(range(levels - 1)):
        lower = (grafts.where(F.col("level") == level).join(_union(whole), "name")
                 .groupBy(F.col("onto").alias("name")).agg(*sums))
        whole.append(stored(parts[level].join(lower, "name", "left").select("name", *grown), "trie-totals"))
    return _union(whole)


def prefix_trie(steps: DataFrame, sequences: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per distinct prefix of the sequences, the empty one included.

    ``steps`` has (key, depth, item, words): the items of each sequence at depths
    1, 2, ... without gaps, equal where the binary ``item`` is equal. ``sequences`` has
    every key once, also those without steps. Keys are not NULL.

    Returns key (the smallest sequence with that prefix), depth, parent_<key> (NULL for the
    root), n_sequences with the prefix, n_children, n_leaves below or at it,
    saved_words (words of repeated items in its subtree, which a shared prefix stores once)
    and ends_sha256 over the keys that end there. Without sequences there are no rows.
    """
    steps = stored(steps.select(F.col(key).alias("seq"), F.col("depth").cast("long").alias("depth"), "item", "words"),
                   "trie-steps")
    keys = sequences.select(F.col(key).alias("seq"))
    depth = steps.agg(F.max("depth")).first()[0] or 0
    lengths = keys.join(steps.groupBy("seq").agg(F.max("depth").alias("depth")), "seq", "left")
    root = keys.agg(F.min("seq").alias("seq"), F.count("*").alias("n")).where("n > 0").withColumn("name", _root())
    rootless = {"depth": F.lit(0).cast("long"), "parent": F.lit(None).cast(keys.schema["seq"].dataType)}
    columns = [F.col("seq").alias(key), "depth", F.col("parent").alias(f"parent_{key}"), F.col("n").alias("n_sequences"),
               "n_children", "n_leaves", F.col("saved").alias("saved_words"),
               F.coalesce("ends_sha256", F.lit(_EMPTY_SHA256)).alias("ends_sha256")]
    if depth == 0:
        ended = _ends_digests(lengths.select(_root().alias("name"), "seq"))
        return (root.withColumns(rootless | {"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(1).cast("long"),
                                             "saved": F.lit(0).cast("long")})
                .join(ended, "name", "left").select(*columns))

    levels = depth.bit_length()
    named = _named_prefixes(steps, levels)
    prefixes = _union([t.withColumn("level", F.lit(level)) for level, t in enumerate(named)])
    groups = stored(prefixes.groupBy("name").agg(
        F.min("seq").alias("seq"), F.count("*").alias("n"), F.min("depth").alias("depth"), F.min("top").alias("top"),
        F.min("level").alias("level")), "trie-groups")
    # Where a part of level j ends, the next subtree hangs from the node 2^j steps above it.
    hangs = (groups.where("level > 0").select("name", "seq", F.explode(F.expr("sequence(0, level - 1)")).alias("level"), "depth")
             .withColumn("depth", F.expr("depth - shiftleft(1L, level)")))
    grafts = stored(hangs.join(prefixes.select("seq", "depth", F.col("name").alias("onto")), ["seq", "depth"])
                    .select("name", "level", "onto"), "trie-grafts")
    parents = (groups.where("level = 0").select("name", F.col("top").alias("parent_name"))
               .unionByName(grafts.where("level = 0").select("name", F.col("onto").alias("parent_name"))))
    children = parents.groupBy(F.col("parent_name").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = stored(groups.join(parents, "name").join(children, "name", "left")
                   .join(steps.select("seq", "depth", "words"), ["seq", "depth"])
                   .select("name", "seq", "depth", "top", "level", "n", "parent_name",
                           F.coalesce("n_children", F.lit(0)).alias("n_children"),
                           F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
                           ((F.col("n") - 1) * F.col("words")).alias("saved")), "trie-nodes")
    totals = _subtree_totals(nodes, grafts, levels)
    at_root = nodes.agg(F.count(F.when(F.col("parent_name") == _root(), 1)).alias("n_children"),
                        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    top = root.join(F.broadcast(at_root), F.lit(True)).withColumns(rootless)
    below = nodes.drop("n_leaves", "saved").join(totals, "name")
    known = (nodes.select(F.col("name").alias("parent_name"), F.col("seq").alias("parent"), "n_children").where("n_children > 0")
             .unionByName(top.select(F.col("name").alias("parent_name"), F.col("seq").alias("parent"), "n_children")))
    below = weighted_lookup(stored(below, "trie-below"), known.withColumnRenamed("n_children", "rows"), "parent_name", "rows")
    ended = _ends_digests(lengths.where("depth is null").select(_root().alias("name"), "seq").unionByName(
        lengths.join(prefixes.select("seq", "depth", "name"), ["seq", "depth"]).select("name", "seq")))
    shown = ["name", "seq", "depth", "parent", "n", "n_children", "n_leaves", "saved"]
    return below.select(*shown).unionByName(top.select(*shown)).join(ended, "name", "left").select(*columns)
