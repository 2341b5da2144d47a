"""The prefix trie against a plain one."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from transitlens.llm.trie import conversation_steps, prefix_trie


def plain_trie(turns, keys) -> set:
    talks = {k: [] for k in keys}
    for key, turn, role, text in turns:
        talks[key].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {key: [turn[2:] for turn in sorted(talk)] for key, talk in talks.items()}
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for key, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(key)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        totals[node] = (sum(n for n, _ in below) or 1, (len(members[node]) - 1) * words + sum(s for _, s in below))
    ends = {node: ",".join(str(k) for k in sorted(keys) if len(talks[k]) == len(node)) for node, keys in members.items()}
    return {(min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys), len(children[node]), *totals[node],
             hashlib.sha256(ends[node].encode()).hexdigest()) for node, keys in members.items()}


def check(spark, turns, keys) -> None:
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, item string")
    found = [tuple(r) for r in prefix_trie(conversation_steps(rows), spark.createDataFrame([(k,) for k in keys], "conv_id long"))
             .collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(turns, keys)


def test_odd_conversations(spark):
    """All turns are made up for this test."""
    shared = [(c, t, "user", f"same {t}\tturn") for c in range(40) for t in range(c % 12)]
    odd = [(100, None, None, None), (100, None, "user", ""), (100, 3, "user", "a  b"), (100, 3, "user", "a  b"), (100, 3, "bot", "z"),
           (101, 0, "user", "é😀 x"), (101, 1, "", "user"), (102, 0, "us", "er"), (103, 0, "use", "r"), (-5, 0, "user", "same 0\tturn")]
    check(spark, shared + odd, [*range(40), 100, 101, 102, 103, -5, 7000])


def test_one_long_conversation_and_many_short_ones(spark):
    """All turns are made up for this test."""
    check(spark, [(1, t, "user", f"step {t % 7}") for t in range(150)] + [(c, t, "user", f"step {t}") for c in range(2, 60)
                                                                         for t in range(3)], range(1, 60))


def test_without_turns_or_conversations(spark):
    check(spark, [], [])
    check(spark, [], [10, 9])


def test_conversations_that_end_at_one_node_may_be_many(spark):
    """All turns are made up for this test."""
    check(spark, [(c, 0, "user", "hello there") for c in range(3000)], range(3000))
