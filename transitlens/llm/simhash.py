"""Near-duplicate texts by SimHash fingerprints and a covering code of anchors.

Two fingerprints that differ in few bits are brought together by *anchors*.
The 64 bits are cut into parts so that linked fingerprints differ in at most
one bit of some part. The codewords of a Hamming code are the anchors of a
part: each value lies within one bit of exactly one of them (the code covers
the space with radius one), so a value within one more bit of it lies within
two bits of the same anchor. Every fingerprint is therefore replicated to all
anchors within radius plus threshold, two bits, and compared there with the
fingerprints that the anchor covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.common import stored
from transitlens.llm.components import connected_components

HASH_SEED = 42
BLOCK = 1 << 16


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set.

    Adds eight bits at a time, each in a byte of its own, 255 hashes at most
    before the bytes are read out.
    """
    lanes = np.uint64(0x0101010101010101)
    hashes = np.concatenate([hashes, np.zeros(-len(hashes) % 255, dtype=np.uint64)]).reshape(-1, 255)
    counts = np.empty((8, 8), dtype=np.int64)
    for bit in range(8):
        sums = ((hashes >> np.uint64(bit)) & lanes).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a whole text, as a signed long; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n, BLOCK):
        part = words[start:min(start + BLOCK, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
        size = min(BLOCK, n - start)
        counts += _bit_counts(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
                                          dtype=np.uint64, count=size))
    bits = np.packbits((2 * counts > n).astype(np.uint8), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Column of SimHash fingerprints over word shingles, repeats included.

    ASCII letters are lower-cased and words are split at ASCII white space. A
    text with fewer words than a shingle counts as one shingle; NULL, empty and
    blank texts get fingerprint 0.
    """
    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return simhash(text)


def _anchor_flips(check_bits: int) -> str:
    """For each syndrome, the bit flips that lead from a value to its anchors within two bits.

    The nearest anchor comes first. As text that Spark folds into a constant.
    """
    n = (1 << check_bits) - 1
    bit = {position: 1 << (position - 1) for position in range(1, n + 1)}
    rows = [[0]]
    for syndrome in range(1, n + 1):
        pairs = [bit[i] | bit[i ^ syndrome] for i in range(1, n + 1) if i < i ^ syndrome]
        rows.append([bit[syndrome], *pairs])
    return ";".join(",".join(map(str, row)) for row in rows)


def _anchors(code: Column, max_distance: int) -> Column:
    """Array of (anchor key, is nearest) structs over all parts of a fingerprint."""
    parts = (max_distance + 2) // 2
    width = 64 // parts
    check_bits = (width + 1).bit_length() - 1
    n = (1 << check_bits) - 1
    flips = F.transform(F.split(F.lit(_anchor_flips(check_bits)), ";"),
                        lambda row: F.split(row, ",").cast("array<long>"))

    def at_anchor(part: int, value: Column):
        return lambda flip, i: F.struct(F.lit(part).alias("part"), value.bitwiseXOR(flip).alias("anchor"),
                                        (i == 0).alias("nearest"))

    found = []
    for part in range(parts):
        value = F.shiftrightunsigned(code, part * width).bitwiseAND(F.lit((1 << n) - 1))
        syndrome = F.lit(0)
        for check in range(check_bits):
            covered = sum(1 << (i - 1) for i in range(1, n + 1) if i >> check & 1)
            odd = F.bit_count(value.bitwiseAND(F.lit(covered))).bitwiseAND(F.lit(1))
            syndrome = syndrome + odd * (1 << check)
        near = F.element_at(flips, syndrome + 1)
        found.append(F.transform(near, at_anchor(part, value)))
    return F.concat(*found)


def linked_fingerprints(codes: DataFrame, max_distance: int = 3) -> DataFrame:
    """(a, b) for all pairs of different fingerprints within ``max_distance`` bits.

    ``codes`` has one row per distinct fingerprint: ``code`` and ``first_id``;
    a and b are first ids. The number of pairs per fingerprint is bounded by the
    number of values within that distance, whatever the size of a group of copies.
    The anchors are joined by sorting: Spark's size estimate leaves out that every
    fingerprint has dozens of them, and would send them all through the driver.
    """
    placed = codes.select("code", "first_id", F.explode(_anchors(F.col("code"), max_distance)).alias("at"))
    covered = placed.where("at.nearest").select("at.part", "at.anchor", F.col("code").alias("x"),
                                                F.col("first_id").alias("a"))
    reached = placed.select("at.part", "at.anchor", F.col("code").alias("y"), F.col("first_id").alias("b"))
    close = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= max_distance
    return covered.join(reached.hint("merge"), ["part", "anchor"]).where((F.col("x") < F.col("y")) & close).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """(key, code, component_id) for every row: its fingerprint and its group of near-duplicates.

    ``component_id`` is the smallest key reachable over links of at most
    ``max_distance`` differing bits, the row's own key included. Equal
    fingerprints are collapsed first, so a text copied millions of times is
    compared once. Rows are never dropped: NULL and empty texts share
    fingerprint 0 and form a group of their own; a repeated key keeps its rows.
    Tables of fingerprints are joined by sorting: a few MB of them as files are small
    enough for Spark to broadcast, but take many times that in the driver's memory.
    """
    rows = stored(docs.select(F.col(key).alias("id"), fingerprint(text, shingle_words).alias("code")),
                  "fingerprints")
    codes = stored(rows.groupBy("code").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(codes, max_distance), "a", "b")
    named = (codes.join(groups.hint("merge"), codes["first_id"] == groups["node"], "left")
             .select("code", F.coalesce("component", "first_id").alias("component_id")))
    return rows.join(named.hint("merge"), "code").select(F.col("id").alias(key), "code", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         max_distance: int = 3) -> DataFrame:
    """``docs`` with one row group kept per near-duplicate group: the one with the smallest key."""
    found = near_duplicates(docs, key, text, shingle_words, max_distance)
    copies = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("copy_id")).distinct()
    copies = stored(copies, "copies")
    return docs.join(copies, docs[key] == copies["copy_id"], "left_anti")
