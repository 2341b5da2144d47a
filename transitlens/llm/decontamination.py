"""Benchmark questions in documents, also when numbers, names or units were changed.

Texts are brought to a template: numbers, units and names become typed
placeholders. Windows of template words are joined by hash. Where windows match,
names must correspond one to one: a question asked about others replaces each name
by the same one throughout. Numbers are free, as two of them may well coincide.

Names are told by their capital, which texts in capitals, in lower case or in
title case don't show. So every text also has a template that keeps names as words.

Texts shorter than a window are looked for word for word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.common import stored

#: Units of measure and money that may follow a number.
UNITS = ("mm cm m km in ft yd mi miles mile metres meters metre meter kilometres kilometers g kg mg t lb lbs oz pounds "
         "grams kilograms tons tonnes ml l litres liters gallons s sec seconds second min minutes minute h hr hours hour "
         "days day weeks week months month years year mph kmh w kw kwh v volts amps j kj cal kcal percent dollars euros "
         "cents usd eur gbp degrees celsius fahrenheit").split()
#: Letters and marks of scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3\u3041-\u309f"
             "\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
_LETTERS = rf"[^\W\d_{_UNSPACED}]++"
#: A word with the sentence end before it if there is one, a character of an unspaced script, or a number with its unit.
_TOKEN = re.compile(rf"{_LETTERS}|[.!?:\n]\W*+{_LETTERS}|[{_UNSPACED}]|"
                    r"\d+(?:[.,]\d+)*(?:\s?(?i:%|°[CF]?|(?:" + "|".join(sorted(UNITS, key=len, reverse=True)) + r")\b))?")
_WORD = re.compile(r"[^\W\d_]+$")
_NUMBER = re.compile(r"[\d.,]*\d")
_NUMBERS = ("<number>", "<quantity>")
#: Tokens that are hashed at once.
_CHUNK = 1 << 18


def _code(word: str) -> int:
    """An even hash of a template word."""
    return xxhash.xxh64_intdigest(word) & ~1


class _Codes(dict):
    """Maps a token to the code of its word, or of its placeholder if it is a number, plus one if it is a name."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        kind = placeholder(token)
        if kind in _NUMBERS:
            value = _code(kind)
        else:
            value = _code((token if token[0].isalpha() or len(token) == 1 else _WORD.search(token)[0]).lower()) + (kind is not None)
        self[token] = value
        return value


def placeholder(token: str) -> str | None:
    """<number>, <quantity> or <name> when the token is one, else None.

    A name is a capitalised word that doesn't begin a sentence.
    """
    if token[0].isdigit():
        return "<number>" if _NUMBER.fullmatch(token) else "<quantity>"
    return "<name>" if token[0].isupper() and not token.isupper() else None


def _value(token: str) -> str:
    """What stands in a placeholder, without regard to case and spaces."""
    return "".join(token.lower().split())


def _pieces(batch: pd.DataFrame) -> Iterator[tuple[list, list[str], np.ndarray]]:
    """The texts of a batch as (ids, tokens of all, where each text's tokens end), in pieces of bounded size."""
    ids, tokens, ends = [], [], []
    for id_, text in zip(batch["id"], batch["text"]):
        # The line break tells that the first word begins a sentence.
        tokens += _TOKEN.findall("\n" + (text or ""))
        ids.append(id_)
        ends.append(len(tokens))
        if len(tokens) >= _CHUNK:
            yield ids, tokens, np.array(ends)
            ids, tokens, ends = [], [], []
    if ids:
        yield ids, tokens, np.array(ends)


def window_hashes(codes: np.ndarray, window: int) -> np.ndarray:
    """The hash of each window of ``window`` codes."""
    n = max(len(codes) - window + 1, 0)
    hashes = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    return hashes ^ (hashes >> np.uint64(29))


def _templates(tokens: list[str], codes: _Codes, window: int, lengths: list[int]
               ) -> Iterator[tuple[int, np.ndarray, np.ndarray | None, tuple[str, ...]]]:
    """(length, hashes, which of them count if not all, placeholders) of the windows of each template.

    The windows of ``lengths`` have no placeholders.
    """
    words = np.fromiter(map(codes.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    names = (words & np.uint64(1)).astype(bool)
    words[names] -= np.uint64(1)
    named, plain = window_hashes(np.where(names, np.uint64(_code("<name>")), words), window), window_hashes(words, window)
    yield window, named, None, (*_NUMBERS, "<name>")
    yield window, plain, plain != named, _NUMBERS
    if lengths:
        numbers = np.flatnonzero(np.isin(words, np.array([_code(kind) for kind in _NUMBERS], dtype=np.uint64)))
        words[numbers] = np.fromiter((_code(_value(tokens[i])) for i in numbers), dtype=np.uint64, count=len(numbers))
        for length in lengths:
            yield length, window_hashes(words, length), None, ()


def _window_rows(table: DataFrame, window: int, lengths: list[int], bitmap=None, bits: int = 0) -> DataFrame:
    """(id, place, length, hash, slots) of the windows of every text, or of those that ``bitmap`` may hold.

    A window with names has two rows, one for each template. Windows of ``lengths``,
    all shorter than ``window``, are those that make up a whole text, or with
    ``bitmap`` the first of its kind in each text.
    """
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _Codes()
        for batch in batches:
            found = []
            for ids, tokens, ends in _pieces(batch):
                starts = np.concatenate([[0], ends[:-1]])
                for length, hashes, counts, kinds in _templates(tokens, codes, window, lengths):
                    if bitmap is not None:
                        low = hashes & np.uint64((1 << bits) - 1)
                        held = (bitmap.value[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                        counts = held if counts is None else held & counts
                    at = np.arange(len(hashes)) if counts is None else np.flatnonzero(counts)
                    text = np.searchsorted(ends, at, side="right")
                    inside = at + length <= ends[text]
                    if length < window and bitmap is None:
                        inside &= ends[text] - starts[text] == length
                    at, text = at[inside], text[inside]
                    rows = pd.DataFrame({"text": text, "at": at, "place": at - starts[text], "hash": hashes[at].view(np.int64)})
                    if length < window:
                        rows = rows.drop_duplicates(["text", "hash"])
                    found += [(ids[t], place, length, hash_, [_value(w) for w in tokens[i:i + length] if placeholder(w) in kinds])
                              for t, i, place, hash_ in zip(*(rows[c].tolist() for c in rows))]
            yield pd.DataFrame(found, columns=["id", "place", "length", "hash", "slots"])

    id_type = dict(table.dtypes)["id"]
    return table.mapInPandas(windows, f"id {id_type}, place long, length int, hash long, slots array<string>")


def _bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of 2**bits bits with the low bits of every hash set, gathered as at most 2**(bits - 6) words."""
    low = F.col("hash").bitwiseAND(F.lit((1 << bits) - 1))
    words = (hashes.select(F.shiftright(low, 6).alias("word"), low.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("value")).toPandas())
    bitmap = np.zeros(1 << (bits - 6), dtype="<i8")
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["value"].to_numpy(dtype=np.int64)
    return bitmap.view(np.uint8)


def _agreeing_windows(windows: list[tuple[int, list[tuple[str, str]]]]) -> tuple[list[int], bool]:
    """The item places of an occurrence's windows whose names agree, and whether any value in them differs.

    ``windows`` has the place and the pairs of values of each. Each name of the item
    has the partner that most windows give it, and no two names share one.
    """
    votes = Counter(pair for _, pairs in windows for pair in set(pairs) if not pair[0][0].isdigit())
    partners, taken = {}, set()
    for (name, partner), _ in sorted(votes.items(), key=lambda vote: (-vote[1], vote[0])):
        if name not in partners and partner not in taken:
            partners[name] = partner
            taken.add(partner)
    agreeing = [(place, pairs) for place, pairs in windows
                if all(name[0].isdigit() or partners.get(name) == partner for name, partner in pairs)]
    return [place for place, _ in agreeing], any(a != b for _, pairs in agreeing for a, b in pairs)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         item: str = "item_id", item_text: str = "text", window: int = 8, least_share: float = 0.5,
                         bitmap_bits: int = 24) -> DataFrame:
    """(key, item, matched_windows, item_windows, item_words, reworded) for documents that hold benchmark items.

    A document holds an item when at least ``least_share`` of the item's template
    windows stand in it in the item's order of places, not counting those whose names
    disagree with most others; ``reworded`` tells that some value differs. Windows
    without any word, as in rows of numbers, must have the same values. An item of
    fewer words than a window is held where it stands word for word, so one of a word
    or two is held by every document with these words. Documents without any item
    have no row. NULL texts and those without letters and digits match nothing; an item that stands in a document
    more than once counts once, and repeated rows of either table count once.

    Every window of every document is tested. A bitmap of fixed size first rules
    out windows that no item has, so only possible matches are shuffled for the
    join that decides.
    """
    items = stored(_window_rows(benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("text")), window,
                                list(range(1, window))).distinct(), "benchmark-windows")
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(items, bitmap_bits))
    lengths = sorted(r.length for r in items.where(F.col("length") < window).select("length").distinct().collect())
    places = _window_rows(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), window, lengths, bitmap, bitmap_bits)
    hits = (places.join(items.select("length", "hash", F.col("id").alias("item"), F.col("place").alias("item_place"),
                                     F.col("slots").alias("item_slots")), ["length", "hash"])
            .where((F.size("slots") < window) | (F.col("slots") == F.col("item_slots")))
            .withColumn("shift", F.col("place") - F.col("item_place")))
    # One occurrence of an item in a document has one shift.
    agreeing = F.udf(_agreeing_windows, "places array<long>, reworded boolean", useArrow=False)
    found = (hits.groupBy("id", "item", "shift")
             .agg(F.collect_set(F.struct("item_place", F.arrays_zip("item_slots", "slots"))).alias("windows"))
             .select("id", "item", agreeing("windows").alias("found")))
    matched = (found.groupBy("id", "item")
               .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found.places")))).cast("long").alias("matched_windows"),
                    F.min("found.reworded").alias("reworded")))
    sizes = items.groupBy(F.col("id").alias("item")).agg(
        F.count_distinct("place").alias("item_windows"), F.max("length").alias("item_words"))
    return (matched.join(sizes, "item").where(F.col("matched_windows") >= F.col("item_windows") * least_share)
            .select(F.col("id").alias(key), F.col("item").alias(item), "matched_windows", "item_windows", "item_words",
                    "reworded"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", least_words: int = 5, **options) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; ``options`` are those of ``find_benchmark_items``.

    Items of fewer than ``least_words`` words, such as a bare answer, stand in many innocent texts and drop nothing.
    """
    found = find_benchmark_items(docs, benchmark, key, **options).where(F.col("item_words") >= least_words)
    found = stored(found.select(F.col(key).alias("held_id")).distinct(), "contaminated")
    return docs.join(found, docs[key] == found["held_id"], "left_anti")
