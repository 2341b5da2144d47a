"""Phrase mining against counting every phrase, also when few words may be numbered."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from transitlens.llm.phrases import (_TILE, Frequent, Vocabulary, _bit, _numbered, collocations, count_codes,
                                      top_phrases)

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_phrases(docs, most: int, least: int, longest: int = 3) -> set:
    sizes, count = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    phrases = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    covered = Counter()
    for (lang, words), a in phrases.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                covered[lang, words[i:i + k]] = max(covered[lang, words[i:i + k]], a)
    found = defaultdict(list)
    for (lang, words), a in phrases.items():
        if 100 * covered[lang, words] < 50 * a:
            cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
            for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1)}


def mined(docs, most: int, **options) -> list:
    found = top_phrases(collocations(docs, **options), most)
    return [tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()]


@pytest.mark.parametrize("numbered", [1 << 20, 200])
def test_phrases_of_a_table_match_plain_counting(spark, medium, numbered):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    found = mined(docs, 2000, numbered=numbered)
    assert len(found) == len(set(found))
    assert set(found) == best_phrases([(r.lang, r.text) for r in docs.collect()], 2000, 10)


def test_odd_texts(spark):
    rows = [(None, None), ("en", None), ("en", ""), ("en", " \t "), (None, "New York\tNEW york, new. york"), ("en", "a a a a a;a a"),
            ("en", " x É x É"), ("en", "the new york times the new york times the new york post"), ("de", "...!")] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    for longest in (2, 3, 4):
        assert set(mined(docs, 50, least=2, longest=longest, numbered=5)) == best_phrases(rows, 50, 2, longest)
    assert mined(docs.limit(0), 50) == []


def test_full_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(0)
    n_words = 3 * _TILE
    a, b = (np.r_[rng.integers(0, 40, 200_000), rng.integers(0, n_words, 5_000)] for _ in range(2))
    codes, counts = count_codes(a, b, n_words)
    assert len(set(codes)) == len(codes)
    assert dict(zip(codes.tolist(), counts.tolist())) == Counter((a * n_words + b).tolist())


def test_phrases_with_a_rare_part_are_not_counted():
    """Of ``a b c``, ``b c`` is rare, so only the other phrases of three words get a code."""
    vocabulary = Vocabulary("en", ["a", "b", "c"], True)
    pairs = Frequent(20, np.zeros(1 << 17, dtype=np.uint8))
    for code in (0 * 3 + 1, 1 * 3 + 0):
        at = int(_bit("en", np.array([code]), 20)[0])
        pairs.marks[at >> 3] |= 1 << (at & 7)
    numbers = vocabulary.number_words(pa.array(["a", "b", "c", "a", "b", "a"]).dictionary_encode())
    codes = vocabulary.codes(numbers, 3, [pairs])
    assert (codes >= 0).tolist() == [False, False, False, True]
    assert vocabulary.spell(codes[3:], 3).to_pylist() == ["a b a"]


def test_as_many_words_are_numbered_as_allowed(spark):
    """Half of all occurrences belong to one word; the others still get numbers up to the limit."""
    counts = spark.createDataFrame([("en", f"w{i:02}", 10 + i) for i in range(20)] + [("en", "the", 5000)],
                                   "lang string, phrase string, n long")
    words, complete = _numbered(counts, 10, 12)
    assert not complete and words["en"] == ["the"] + [f"w{i:02}" for i in range(19, 8, -1)]
    assert _numbered(counts, 10, 21)[1]
