"""Source mixing and sharding against brute force, and the whole pipeline."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import corpus_pipeline
import pytest

from transitlens.llm import queries
from transitlens.llm.mixing import mix_documents, mix_report
from transitlens.llm.shards import shard_documents, shard_report


def shared_targets(sizes: dict) -> dict:
    """Hand out by weight; what is above twice a source's size goes to the others, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2.0 * sizes[s] for s in full)
        open_ -= full
    return target


def check_mix(found, docs) -> None:
    sizes = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t, _ in docs}
    source = {k: s for k, _, s in docs}
    totals, taken, largest = Counter(), Counter(), Counter()
    for k, s in source.items():
        totals[s] += sizes[k]
        largest[s] = max(largest[s], sizes[k])
    targets = shared_targets(totals)
    for r in found:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], totals[s]) and r.target == pytest.approx(targets[s])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[s] += r.taken
    assert len(found) == len(docs) and all(abs(taken[s] - targets[s]) <= largest[s] for s in totals)


def test_mix_of_a_table_comes_near_its_targets(spark, medium):
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{medium}/documents.parquet").collect()]
    found = queries.mix_sources(spark, medium)
    check_mix(found.collect(), docs)
    assert sorted(found.collect()) == sorted(queries.mix_sources(spark, medium).collect())


def test_odd_sources(spark):
    rng = random.Random(4)
    docs = [(i, "w x \t" * rng.randint(0, 30), rng.choice([None, "", "a", "a", "a", "b", "é", "Z"])) for i in range(400)]
    docs += [(1000, None, "empty"), (1001, " ", "empty"), (1002, None, None)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, whole int")
    found = mix_report(table).collect()
    check_mix(found, docs)
    mixed = mix_documents(table)
    assert mixed.columns == table.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in found)
    assert mix_report(table.limit(0)).count() == mix_documents(table.limit(0)).count() == 0


def least_capacity(sizes: list[int], shards: int) -> int:
    """Smallest largest part over all contiguous cuts, by dynamic programming."""
    ends = [0]
    for size in sizes:
        ends.append(ends[-1] + size)
    best = ends[:]
    for _ in range(shards - 1):
        best = [min(max(best[j], ends[i] - ends[j]) for j in range(i + 1)) for i in range(len(ends))]
    return best[-1]


def check_shards(found, texts: list, shards: int) -> None:
    import hashlib

    assert len(found) == len(texts)
    groups = Counter()
    for t in texts:
        groups[t or ""] += len((t or "").encode()) + 1
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) <= set(range(shards)) and sum(sizes.values()) == sum(groups.values())
    ordered = [groups[t] for t in sorted(groups, key=lambda t: hashlib.sha256(t.encode()).hexdigest())]
    assert max(sizes.values(), default=0) == least_capacity(ordered, shards)


def test_shards_are_as_even_as_contiguous_cuts_can_be(spark, small):
    texts = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    check_shards(queries.shard_documents(spark, small).collect(), texts, 8)


def test_odd_shards(spark):
    rng = random.Random(8)
    texts = [None, "", "", *["hot text"] * 120, *["é" * rng.randint(1, 40) for _ in range(150)]]
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    found = shard_report(table, shards=5).collect()
    check_shards(found, texts, 5)
    shard = {r.doc_id: r.shard for r in found}
    assert len({shard[i] for i, t in enumerate(texts) if t == "hot text"}) == 1
    sharded = shard_documents(table, shards=5)
    assert sharded.columns == table.columns and {r.doc_id: r.shard for r in sharded.collect()} == shard
    check_shards(shard_report(table.limit(2), shards=8).collect(), texts[:2], 8)
    assert shard_report(table.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_columns(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = corpus_pipeline.run(spark, small)
    assert found.columns == [*docs.columns, "shard"]
    assert 0 < found.select("doc_id").distinct().count() <= docs.count()
