"""Connected components of a link table, computed without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.session import ensure_checkpoint_dir


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; component is its smallest reachable node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Trees flatten
    into stars in a logarithmic number of rounds. Nodes with very many links are
    no problem: smallest neighbours are aggregated before the shuffle, and the
    join back to the links can be split by adaptive execution. No join broadcasts, so the
    driver holds no nodes. Each round is checkpointed to the shared folder. Links from a node to itself and links
    with a NULL end are ignored; repeated links count once.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"),
                          (F.col(a).isNotNull() & F.col(b).isNotNull()).alias("whole"))
             .where("whole and u > v").select("u", "v").distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = (both.join(_smallest(both).hint("merge"), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = _smallest(edges)
        edges = (edges.join(least.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct().checkpoint())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("v").distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.select(F.col("v").alias("node"), F.col("v").alias("component"))))
