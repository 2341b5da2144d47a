"""Phrases whose words stand together more often than their own frequency explains.

Words are numbered by frequency, so that most pairs of neighbouring words fall into
few tiles of the pair table. Tasks count full tiles with ``numpy.bincount`` in a
dense array and sort the pairs of the others. A longer phrase is counted only where both its
parts of one word less may be frequent, which a bit map of all frequent ones tells.

What every task holds is bounded: the most frequent words and the bit maps. Phrases with
other words are counted by their text and lose nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.common import stored, weighted_lookup

#: Marks the end of a piece of text; it parts pieces itself, so no word is equal to it.
_STOP = "."
_STOPS = r"[.,;:!?\x0A-\x0D]"
#: States of a word or phrase that has no number: perhaps frequent, rare for certain, interrupted by a stop.
_UNKNOWN, _RARE, _BROKEN = -1, -2, -3
_TILE = 512
_SLICE_BYTES = 2 << 20
_PENDING = 1 << 19
_ROWS = 1 << 16
_COUNTS = "lang string, code long, phrase string, n long"
#: A bit map has so many bits for every frequent phrase, as a power of two between these.
_BITS_EACH, _LEAST_BITS, _MOST_BITS = 16, 15, 28


def words_of(texts: pa.Array) -> pa.Array:
    """All words of all texts in order, with stops between pieces and around texts; A to Z in lower case."""
    spaced = pc.replace_substring_regex(pc.ascii_lower(texts), _STOPS, f" {_STOP} ")
    stop, space = pa.scalar(_STOP, texts.type), pa.scalar(" ", texts.type)
    return pc.ascii_split_whitespace(pc.binary_join_element_wise(stop, spaced, stop, space)).flatten()


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _bit(lang: str, codes: np.ndarray, bits: int) -> np.ndarray:
    """The place of each code in a bit map of two to the power of ``bits``."""
    mixed = (codes.astype(np.uint64) ^ np.uint64(zlib.crc32(lang.encode()))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


@dataclass
class Frequent:
    """Tells which codes of one length may be frequent; a few rare ones pass, no frequent one is missed."""

    bits: int
    marks: np.ndarray

    def may_hold(self, lang: str, codes: np.ndarray) -> np.ndarray:
        at = _bit(lang, codes, self.bits)
        return (self.marks[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


class Vocabulary:
    """One language's numbered words, 0 for the most frequent.

    A phrase's code has its words' numbers as digits. ``complete`` tells that all words with the
    least count are numbered.
    """

    def __init__(self, lang: str, words: list[str], complete: bool):
        self.lang, self.words = lang, pa.array(words, pa.string())
        self.hashes, self.order = np.unique(_hashes(self.words), return_index=True)
        self.order = self.order.astype(np.int32)
        self.complete = complete and len(self.hashes) == len(words)

    def number_words(self, words: pa.DictionaryArray) -> np.ndarray:
        """Looked up by hash and compared, so that no task builds a table of all numbered words."""
        entries = words.dictionary
        of_entry = np.full(len(entries), _RARE if self.complete else _UNKNOWN, dtype=np.int64)
        if len(self.words):
            at = self.order[np.minimum(np.searchsorted(self.hashes, _hashes(entries)), len(self.hashes) - 1)]
            same = pc.equal(self.words.take(pa.array(at)), entries).to_numpy(zero_copy_only=False)
            of_entry[same] = at[same]
        of_entry[pc.equal(entries, _STOP).to_numpy(zero_copy_only=False)] = _BROKEN
        return of_entry[words.indices.to_numpy()]

    def codes(self, numbers: np.ndarray, length: int, frequent: list[Frequent]) -> np.ndarray:
        """The code of every phrase of ``length`` words, or the state that weighs most among its parts.

        ``frequent`` belongs to phrases of two words, three words, ... Phrases too long for a code are unknown.
        """
        codes = numbers
        for size in range(2, length + 1):
            if 2 < size <= len(frequent) + 2:
                coded = np.flatnonzero(codes >= 0)
                codes[coded[~frequent[size - 3].may_hold(self.lang, codes[coded])]] = _RARE
            worst = np.minimum(codes[:-1], codes[1:])
            fits = len(self.words) ** size < 1 << 63
            codes = np.where(worst < 0, worst, codes[:-1] * len(self.words) + numbers[size - 1:] if fits else _UNKNOWN)
        return codes

    def spell(self, codes: np.ndarray, length: int) -> pa.Array:
        """The phrases behind codes of ``length`` words."""
        parts = []
        for _ in range(length):
            codes, lasts = np.divmod(codes, max(1, len(self.words)))
            parts.append(self.words.take(pa.array(lasts)))
        return pc.binary_join_element_wise(*reversed(parts), " ")


def count_codes(openings: np.ndarray, lasts: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of numbers as codes, with their counts: full tiles by ``bincount``, the others by sorting."""
    wide = n_words // _TILE + 1
    tiles = (openings // _TILE) * wide + lasts // _TILE
    by_tile = np.argsort(tiles, kind="stable")
    openings, lasts, tiles = openings[by_tile], lasts[by_tile], tiles[by_tile]
    starts = np.flatnonzero(np.r_[True, tiles[1:] != tiles[:-1]]) if len(tiles) else np.array([], dtype=np.int64)
    ends = np.r_[starts[1:], len(tiles)]
    full = ends - starts >= _TILE * _TILE // 8
    sparse = np.repeat(~full, ends - starts)
    found = [np.unique(openings[sparse] * n_words + lasts[sparse], return_counts=True)]
    for start, end in zip(starts[full], ends[full]):
        row, column = divmod(int(tiles[start]), wide)
        cells = np.bincount((openings[start:end] - row * _TILE) * _TILE + lasts[start:end] - column * _TILE)
        used = np.flatnonzero(cells)
        found.append(((used // _TILE + row * _TILE) * n_words + used % _TILE + column * _TILE, cells[used]))
    return np.concatenate([c for c, _ in found]), np.concatenate([n for _, n in found])


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """(language, texts) of a batch, in parts of bounded size; a longer text is a part of its own."""
    part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()) // _SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(cuts, cuts[1:]):
        rows = batch.slice(start, end - start)
        for lang in pc.unique(rows.column("lang")).to_pylist():
            yield lang, rows.filter(pc.equal(rows.column("lang"), lang)).column("text")
    pa.default_memory_pool().release_unused()


def _batches(lang: str, n: pa.Array, phrase: pa.Array | None = None, code: pa.Array | None = None) -> Iterator[pa.RecordBatch]:
    """Counts of phrases, given by their text or by their code, in batches of bounded size."""
    columns = [pa.repeat(pa.scalar(lang), len(n)), pa.nulls(len(n), pa.int64()) if code is None else code,
               pa.nulls(len(n), pa.string()) if phrase is None else phrase.cast(pa.string()), n.cast(pa.int64())]
    rows = pa.RecordBatch.from_arrays(columns, ["lang", "code", "phrase", "n"])
    for start in range(0, len(n), _ROWS):
        yield rows.slice(start, _ROWS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, texts in _slices(batch):
            counts = words_of(texts).value_counts()
            counts = counts.filter(pc.not_equal(counts.field("values"), _STOP))
            yield from _batches(lang, counts.field("counts"), phrase=counts.field("values"))


def _speller(vocabularies: dict[str, Vocabulary], length: int):
    """Adds the text of phrases to their codes."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                spelled, coded = rows.filter(pc.is_null(rows.column("code"))), rows.filter(pc.is_valid(rows.column("code")))
                yield from _batches(lang, spelled.column("n"), phrase=spelled.column("phrase"))
                yield from _batches(lang, coded.column("n"), code=coded.column("code"), phrase=vocabularies[lang].spell(
                    coded.column("code").to_numpy(), length))

    return spell


def _phrase_counter(vocabularies: dict[str, Vocabulary], length: int, frequent: list[Frequent]):
    """A counter of all phrases of ``length`` words that may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list[np.ndarray]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang in list(pending):
                codes, n_words = np.concatenate(pending.pop(lang)), max(1, len(vocabularies[lang].words))
                codes, counts = (count_codes(*np.divmod(codes, n_words), n_words) if length == 2
                                 else np.unique(codes, return_counts=True))
                yield from _batches(lang, pa.array(counts), code=pa.array(codes))

        for batch in batches:
            for lang, texts in _slices(batch):
                words = words_of(texts).dictionary_encode()
                codes = vocabularies[lang].codes(vocabularies[lang].number_words(words), length, frequent)
                pending.setdefault(lang, []).append(codes[codes >= 0])
                if sum(len(part) for parts in pending.values() for part in parts) >= _PENDING:
                    yield from counted()
                loose = np.flatnonzero(codes == _UNKNOWN)
                if len(loose):
                    spelled = [words.dictionary.take(words.indices.take(pa.array(loose + i))) for i in range(length)]
                    counts = pc.binary_join_element_wise(*spelled, " ").value_counts()
                    yield from _batches(lang, counts.field("counts"), phrase=counts.field("values"))
        yield from counted()

    return count


def _numbered(counts: DataFrame, least: int, most: int) -> tuple[dict[str, list[str]], bool]:
    """Each language's most frequent words in order, ``most`` in all, and whether these are all with the ``least`` count."""
    # At most ``most`` words make up one part in ``most`` of all occurrences each, so only lower counts need a closer look.
    total = counts.agg(F.sum("n")).first()[0] or 0
    threshold = max(least, -(-total // most))
    with_count = dict(counts.where(F.col("n") >= least).groupBy(F.least("n", F.lit(threshold)).alias("n")).count().collect())
    taken = with_count.get(threshold, 0)
    while threshold > least and taken + with_count.get(threshold - 1, 0) <= most:
        threshold -= 1
        taken += with_count.get(threshold, 0)
    rows = counts.where(F.col("n") >= threshold).toArrow().to_pandas().sort_values(["n", "phrase"], ascending=[False, True])
    return {lang: group["phrase"].tolist() for lang, group in rows.groupby("lang")}, threshold <= least


def _frequent(counts: DataFrame) -> Frequent:
    """The bit map of all codes in ``counts``."""
    coded = counts.where("code is not null").select("lang", "code")
    bits = min(_MOST_BITS, max(_LEAST_BITS, (coded.count() * _BITS_EACH).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                codes = batch.filter(pc.equal(batch.column("lang"), lang)).column("code").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(_bit(lang, codes, bits) + 1)], ["place"])

    parts = (coded.mapInArrow(places, "place long").groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks")).collect())
    marks = np.zeros(1 << (bits - 3), dtype=np.uint8)
    for part, found in parts:
        marks[(part - 1) * len(found):part * len(found)] = np.frombuffer(found, dtype=np.uint8)
    return Frequent(bits, marks)


def _summed(texts: DataFrame, counter, least: int) -> DataFrame:
    """(lang, code, phrase, n) of phrases with the ``least`` count, as ``counter`` gives them."""
    return (texts.mapInArrow(counter, _COUNTS).groupBy("lang", "code", "phrase").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least))


def _parts() -> Column:
    """Every run of neighbouring words in ``words`` that has at least two words, but not all ``size``."""
    return F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), "
                  "i -> array_join(slice(words, i, k), ' '))))")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 3, least: int = 10,
                 covered_percent: int = 50, numbered: int = 1 << 20) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for phrases of 2 to ``longest`` words that occur ``least`` times or more.

    Words are parted by spaces and tabs, and phrases end at ``. , ; : ! ?`` and line
    breaks. Cut in two, a phrase that occurs ``a`` times has parts that occur ``l`` and ``r``
    times; ``score`` is a*a/(l*r) in millionths for the cut where that is lowest. ``n``
    counts all words of the language. A phrase that lies in a longer one with at least
    ``covered_percent`` of its occurrences is left out. NULL texts count as
    empty and NULL languages as ``und``. At most ``numbered`` words are held by a task.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    every = stored(_summed(texts, _count_words, 1).drop("code"), "words")
    sizes = every.groupBy("lang").agg(F.sum("n").alias("size"))
    langs = [r.lang for r in texts.select("lang").distinct().collect()]
    counts = [every.where(F.col("n") >= least)]
    words, complete = _numbered(every, least, numbered)
    known = {x: Vocabulary(x, words.get(x, []), complete) for x in langs}
    frequent: list[Frequent] = []
    for length in range(2, longest + 1):
        found = stored(_summed(texts, _phrase_counter(known, length, frequent), least).mapInArrow(_speller(known, length), _COUNTS),
                       f"phrases-{length}")
        counts.append(found.drop("code"))
        if length < longest:
            frequent.append(_frequent(found))

    found = counts[1]
    for table in counts[2:]:
        found = found.unionByName(table)
    found = found.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    longer = (found.where("size > 2").select("lang", F.explode(_parts()).alias("phrase"), F.col("n").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = stored(found.join(longer, ["lang", "phrase"], "left")
                  .where(F.coalesce(F.col("longer") * 100 < F.col("n") * covered_percent, F.lit(True)))
                  .select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"),
                          F.expr("struct(lang, array_join(slice(words, 1, k), ' '))").alias("first"),
                          F.expr("struct(lang, array_join(slice(words, k + 1, size), ' '))").alias("rest")), "cuts")
    parts = counts[0]
    for table in counts[1:-1]:
        parts = parts.unionByName(table)
    parts = parts.select(F.struct("lang", "phrase").alias("part"), "n", F.col("n").alias("weight"))
    for side, name in (("first", "l"), ("rest", "r")):
        kept = stored(weighted_lookup(kept, parts.select(F.col("part").alias(side), F.col("n").alias(name), "weight"),
                                      side, "weight").drop(side), f"cuts-{name}")
    wide = "cast({} as decimal(19, 0))"
    score = F.expr(f"1000000 * {wide.format('a')} * {wide.format('a')} div ({wide.format('l')} * {wide.format('r')})")
    best = kept.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    return (best.join(F.broadcast(sizes), "lang")
            .select("lang", "phrase", "cut.a", "cut.l", "cut.r", F.col("size").alias("n"), "cut.score"))


def top_phrases(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best phrases of each language with their rank: by score, then count, then text."""
    # The filter stands on the plain row number, so that every task passes on its own best rows only.
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)"))
    return ranked.where(F.col("rank") <= most).withColumn("rank", F.col("rank").cast("long"))
