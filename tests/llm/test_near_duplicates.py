"""SimHash groups, embedding links and components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from transitlens.llm.components import connected_components
from transitlens.llm.embeddings import link_embeddings
from transitlens.llm.queries import fingerprint_documents
from transitlens.llm.queries import link_embeddings as link_table
from transitlens.llm.simhash import drop_near_duplicates, linked_fingerprints, near_duplicates


def groups_of(nodes, links) -> dict:
    """Smallest reachable node of each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def plain_fingerprint(text) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check_fingerprints(found, texts: dict) -> None:
    codes = {k: plain_fingerprint(t) for k, t in texts.items()}
    first = {}
    for k in sorted(codes):
        first.setdefault(codes[k], k)
    links = [(first[a], first[b]) for a, b in combinations(first, 2) if (a ^ b).bit_count() <= 3]
    groups = groups_of(first.values(), links)
    assert {r[0]: (int(r[1], 16), r[2]) for r in found} == {k: (c, groups[first[c]]) for k, c in codes.items()}


def test_fingerprints_of_a_table_match_brute_force(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    check_fingerprints(fingerprint_documents(spark, small).collect(), texts)


def test_odd_texts_have_fingerprints(spark):
    base = [f"word{i}" for i in range(400)]
    near = [*base[:200], "other", *base[201:]]
    texts = {1: None, 2: "", 3: " \t\n", 4: "One", 5: "one", 6: "one two", 7: "ÉCOLE École x y z w q",
             8: " ".join(base), 9: "\n".join(near), 10: "one one one one one", 11: "a b c " * 70_000}
    docs = spark.createDataFrame([(k, t, 0, 0) for k, t in texts.items()],
                                 "doc_id long, text string, code int, component_id int")
    found = near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0"), "component_id").collect()
    check_fingerprints(found, texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found})
    assert near_duplicates(docs.limit(0)).count() == 0


def test_anchors_lose_no_link(spark):
    rng = random.Random(5)
    codes = set()
    while len(codes) < 600:
        code = rng.getrandbits(64)
        codes.add(code)
        codes.add(code ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = {i: c - (1 << 64) if c >> 63 else c for i, c in enumerate(codes)}
    table = spark.createDataFrame([(c, i) for i, c in signed.items()], "code long, first_id long")
    for most in (1, 3, 5):
        found = {frozenset(r) for r in linked_fingerprints(table, most).distinct().collect()}
        codes_at = dict(enumerate(codes))
        assert found == {frozenset((a, b)) for a, b in combinations(codes_at, 2)
                         if (codes_at[a] ^ codes_at[b]).bit_count() <= most}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5), (300, 301), (301, 300)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"), "a", "b").collect()
    linked = [(a, b) for a, b in links if a != b]
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == groups_of({n for pair in linked for n in pair}, linked)


def check_vectors(found, rows, least=0.98) -> None:
    good = {}
    for key, vector, label in rows:
        if label is not None and vector is not None and all(v is not None and np.isfinite(v) for v in vector) and any(vector):
            x = np.array(vector, dtype=float)
            good[key] = (x / np.linalg.norm(x), label)
    links = [(a, b) for a, b in combinations(good, 2)
             if good[a][1] == good[b][1] and len(good[a][0]) == len(good[b][0]) and good[a][0] @ good[b][0] >= least]
    groups = groups_of([r[0] for r in rows], links)
    counts = {r[0]: 0 for r in rows}
    for pair in links:
        for key in pair:
            counts[key] += 1
    assert {r[0]: (r[1], r[2]) for r in found} == {k: (counts[k], groups[k]) for k in groups}


def test_embedding_links_of_a_table_match_brute_force(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    check_vectors(link_table(spark, small).collect(), rows)


def test_cells_and_blocks_lose_no_link(spark):
    """Small cells and blocks, so that links cross both; odd vectors stand alone."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.12).tolist(), i % 2) for i in range(500)]
    rows += [(600 + i, rows[3][1], 1) for i in range(40)]
    rows += [(700, None, 1), (701, [0.0] * 8, 1), (702, [float("nan")] * 8, 1), (703, [float("inf")] + [1.0] * 7, 1),
             (704, rows[0][1], None), (705, [1.0, None], 1), (706, [], 1), (707, [1.0, 2.0], 1), (708, [2.0, 4.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = link_embeddings(table, rows_per_cell=20, block_rows=30)
    check_vectors(found.collect(), rows)
    assert link_embeddings(table.limit(0)).count() == 0


def test_anchors_are_never_broadcast(spark, capsys):
    """Each fingerprint has dozens of anchors, which a small table's size does not tell."""
    codes = spark.range(1000).select(F.xxhash64("id").alias("code"), F.col("id").alias("first_id"))
    linked_fingerprints(codes).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_of_fingerprints_are_never_broadcast(spark, capsys):
    """Not even while they are small, as here."""
    docs = spark.createDataFrame([(i, f"text number {i % 7}") for i in range(50)], "doc_id long, text string")
    near_duplicates(docs).explain()
    connected_components(docs.select("doc_id", F.lit(0).alias("first")), "doc_id", "first").explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
