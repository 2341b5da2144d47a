"""Near-duplicate embeddings by an exact metric range join.

Unit vectors with cosine c lie sqrt(2 - 2c) apart, so a least cosine is a
largest distance. Pivots partition the vectors of a label into cells: a vector
is at home with its nearest pivot. Links that cross a boundary are kept by
replication: the triangle inequality tells which other cells may hold a vector
within that distance, and the vector visits them. Every cell is then joined on
its own, its home vectors against all its vectors, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.common import spread, stored
from transitlens.llm.components import connected_components

#: Home rows compared at a time within a block.
SLICE = 256
_KIND = ["label", "dims"]


def _usable(vector: str) -> F.Column:
    """Neither NULL nor zero, every component finite."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def _unit(rows) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in rows])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def choose_pivots(vectors: DataFrame, rows_per_cell: int, most: int) -> dict[tuple, np.ndarray]:
    """Pivots by (label, dims), hash-chosen: about sqrt(n) / 32 for kinds with more rows than a cell.

    ``most`` bounds how many are collected and sent to the executors. The choice
    affects only speed, never which links are found.
    """
    kinds = vectors.groupBy(*_KIND).agg(F.count("*").alias("n")).where(F.col("n") > rows_per_cell)
    kinds = kinds.withColumn("wanted", F.ceil(F.sqrt("n") / 32))
    total = kinds.agg(F.sum("wanted")).first()[0]
    if not total:
        return {}
    share = F.col("wanted") * min(1.0, most / total) / F.col("n")
    chosen = (vectors.join(kinds, _KIND).where(spread("rep") < share * (1 << 30))
              .select(*_KIND, "rep", "vector").toPandas().sort_values("rep"))
    return {kind: _unit(rows["vector"]) for kind, rows in chosen.groupby(_KIND)}


def cells_of(x: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's home cell, and a mask of all cells that it is a member of.

    If y lies within ``reach`` of some x at home with pivot p, the triangle
    inequality bounds d(y, p) - d(y, home) by twice the reach, and y lies no
    farther than the reach beyond the plane midway between p and its own pivot.
    """
    distance = np.sqrt(np.maximum(0.0, 2 - 2 * x @ pivots.T))
    home = distance.argmin(axis=1)
    nearest = distance[np.arange(len(x)), home][:, None]
    apart = np.sqrt(np.maximum(0.0, 2 - 2 * pivots @ pivots.T))[home]
    slack = 1e-9
    member = ((distance - nearest <= 2 * reach + slack)
              & (distance ** 2 - nearest ** 2 <= 2 * apart * reach + slack))
    member[np.arange(len(x)), home] = True
    return home, member


def compare_block(home: pd.DataFrame, members: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Link counts of the home rows and links that connect what is connected in this block.

    Counts weigh every linked vector by its number of copies. Of the links, only
    those that join two groups not yet joined are returned: fewer than there are
    rows, however many links there are.
    """
    x, y = _unit(home["vector"]), _unit(members["vector"])
    own, other, copies = home["rep"].to_numpy(), members["rep"].to_numpy(), members["copies"].to_numpy()
    everyone, place = np.unique(np.concatenate([own, other]), return_inverse=True)
    own_at, other_at = place[:len(own)], place[len(own):]
    group = np.arange(len(everyone))
    counts, links = np.zeros(len(own), dtype=np.int64), []
    for start in range(0, len(own), SLICE):
        near = x[start:start + SLICE] @ y.T >= min_cosine
        near &= own[start:start + SLICE, None] != other[None, :]
        counts[start:start + SLICE] = near @ copies
        for row in np.flatnonzero(near.any(axis=1)):
            i = start + row
            joined = np.unique(group[np.append(other_at[near[row]], own_at[i])])
            if len(joined) > 1:
                links += [(everyone[joined[0]], 0, everyone[g]) for g in joined[1:]]
                group[np.isin(group, joined[1:])] = joined[0]
    counted = pd.DataFrame({"a": own, "links": counts, "b": None})[counts > 0]
    return pd.concat([counted, pd.DataFrame(links, columns=["a", "links", "b"])]).astype({"a": "int64", "links": "int64",
                                                                                           "b": "Int64"})


def link_embeddings(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    min_cosine: float = 0.98, rows_per_cell: int = 2048, block_rows: int = 4096,
                    max_pivots: int = 20_000) -> DataFrame:
    """(key, n_links, component_id) for every row of ``vectors``.

    Two vectors are linked when their labels are equal and not NULL, they have
    the same length, and their cosine in double precision is at least
    ``min_cosine``. ``n_links`` counts the other rows linked to a row and
    ``component_id`` is the smallest key reachable over links, its own included.
    Vectors that are NULL, zero or hold NULL or non-finite components are linked
    with nothing. Equal vectors are compared once and counted with their number
    of copies. A cell of any size is compared completely, in block pairs of about
    ``block_rows`` rows each, so one crowded cell is the work of many tasks.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & _usable("vector"))
    distinct = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
                      .withColumn("dims", F.size("vector")), "distinct-vectors")
    pivots = distinct.sparkSession.sparkContext.broadcast(choose_pivots(distinct, rows_per_cell, max_pivots))
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, part in batch.groupby(_KIND):
                if kind not in pivots.value:
                    yield part.assign(cell=0, home=True)
                    continue
                home, member = cells_of(_unit(part["vector"]), pivots.value[kind], reach)
                for cell in np.flatnonzero(member.any(axis=0)):
                    inside = member[:, cell]
                    yield part[inside].assign(cell=cell, home=home[inside] == cell)

    kind_type = dict(distinct.dtypes)
    schema = ", ".join(f"{c} {kind_type[c]}" for c in ("label", "vector", "rep", "copies", "dims"))
    placed = stored(distinct.mapInPandas(place, f"{schema}, cell int, home boolean"), "cells")

    cell = [*_KIND, "cell"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count_if("home") / block_rows).alias("home_blocks"),
                                      F.ceil(F.count("*") / block_rows).alias("member_blocks"))
    dealt = placed.join(sizes.where("home_blocks > 0"), cell)
    homes = (dealt.where("home").withColumn("home_block", F.pmod(F.xxhash64("rep"), "home_blocks"))
             .withColumn("member_block", F.explode(F.sequence(F.lit(0), F.col("member_blocks") - 1))))
    members = (dealt.withColumn("member_block", F.pmod(F.xxhash64("rep"), "member_blocks"))
               .withColumn("home_block", F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1))))
    block = [*cell, "home_block", "member_block"]

    def compare(home: pd.DataFrame, inside: pd.DataFrame) -> pd.DataFrame:
        if home.empty or inside.empty:
            return pd.DataFrame({"a": [], "links": [], "b": []})
        return compare_block(home, inside, min_cosine)

    # Aliases give the second side columns of its own: both sides come from one table.
    inside = members.select(*[F.col(c).alias(c) for c in (*block, "rep", "vector", "copies")])
    found = stored(homes.select(*block, "rep", "vector").groupBy(*block).cogroup(inside.groupBy(*block))
                   .applyInPandas(compare, "a long, links long, b long"), "vector-links")
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b is not null"), "a", "b")
    named = (distinct.join(counts, distinct["rep"] == counts["a"], "left")
             .join(groups, distinct["rep"] == groups["node"], "left")
             .select(F.col("label").alias("its_label"), F.col("vector").alias("its_vector"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    return (rows.join(named, (F.col("label") == F.col("its_label")) & (F.col("vector") == F.col("its_vector")), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
