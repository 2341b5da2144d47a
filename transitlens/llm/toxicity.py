"""Toxicity by a weighted lexicon matched with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters. Lexicon entries are words
or, written with a trailing ``*``, word beginnings. A match inside an exception
phrase does not count. The matched weight, normalised by the text's length,
becomes a calibrated score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.common import fit_logistic, labelled_sample, sigmoid

#: Letters of other scripts that look like Latin ones, and digits used in their place.
LOOKALIKES = str.maketrans({
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "​": None, "‌": None, "‍": None, "­": None,
})
_WORD = re.compile(r"[^\W\d_]+")


def folded(text: str | None) -> str:
    return (text or "").lower().translate(LOOKALIKES)


@dataclass(frozen=True)
class Lexicon:
    entries: dict[str, float]
    exceptions: tuple[str, ...] = ()
    calibration: tuple[float, float, float] = (1.0, 1.0, -3.0)

    def automaton(self) -> ahocorasick.Automaton:
        """Finds every entry and exception phrase in one pass over a text."""
        found = ahocorasick.Automaton()
        held: dict[str, list] = {}
        for entry, weight in self.entries.items():
            held.setdefault(entry.rstrip("*"), []).append((len(entry.rstrip("*")), weight, entry.endswith("*")))
        for phrase in self.exceptions:
            held.setdefault(phrase, []).append((len(phrase), None, False))
        for word, values in held.items():
            found.add_word(word, values)
        found.make_automaton()
        return found


def matched_weight(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the lexicon entries in a folded text, each word counted once at its best entry."""
    if not len(automaton):
        return 0.0
    starts: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, values in automaton.iter(text):
        for length, weight, opens in values:
            start = end - length + 1
            if start and text[start - 1].isalpha() or not opens and text[end + 1:end + 2].isalpha():
                continue
            if weight is None:
                excused.append((start, end))
            else:
                starts[start] = max(weight, starts.get(start, 0.0))
    if excused:
        starts = {at: w for at, w in starts.items() if not any(a <= at <= b for a, b in excused)}
    return sum(starts.values())


def lexicon_features(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Matched weight per hundred characters and the matched weight itself, both dampened."""
    plain = folded(text)
    weight = matched_weight(plain, automaton)
    return math.log1p(100 * weight / (len(plain) + 100)), math.log1p(weight)


def learn_entries(texts: list[str], toxic: list[int], least_share: float = 0.004, least_weight: float = 3.5,
                  shortest_opening: int = 5) -> tuple[dict[str, float], tuple[str, ...]]:
    """Lexicon entries and exception phrases from folded labelled texts.

    An entry's weight is its smoothed log-odds of standing in a toxic text. It must
    stand in at least ``least_share`` of these, and in four, and its neighbouring words
    must differ as often, and in a quarter of its texts: what stands only in copies
    of one toxic text is chance. Word beginnings of ``shortest_opening`` letters or more are taken when several
    different words share them; an entry that a taken beginning covers is left
    out. Two-word phrases around an entry that occur in clean texts only are
    exceptions.
    """
    least_rows = max(4, round(least_share * toxic.count(1)))

    def found_in(text: str) -> dict[str, str]:
        """Every word and word beginning of a text, with a word that has it."""
        words = set(_WORD.findall(text))
        return {w[:end] + "*": w for w in words for end in range(shortest_opening, len(w))} | {w: w for w in words}

    seen, clean, forms = Counter(), Counter(), {}
    for text in (t for t, label in zip(texts, toxic) if label):
        found = found_in(text)
        seen.update(found.keys())
        for entry, word in found.items():
            if entry[-1] == "*":
                forms.setdefault(entry, set()).add(word)
    seen = Counter({entry: n for entry, n in seen.items()
                    if n >= least_rows and (entry[-1] != "*" or len(forms[entry]) > 2)})
    for text in (t for t, label in zip(texts, toxic) if not label):
        clean.update(found_in(text).keys() & seen.keys())
    totals = (toxic.count(0) + 1, toxic.count(1) + 1)
    weights = {entry: math.log((n + 0.25) / totals[1]) - math.log((clean[entry] + 0.25) / totals[0])
               for entry, n in seen.items()}
    weights = {entry: weight for entry, weight in weights.items() if weight >= least_weight}
    surroundings: dict[str, set] = {entry: set() for entry in weights}
    for text in (t for t, label in zip(texts, toxic) if label):
        words = ["", *_WORD.findall(text), ""]
        for before, word, after in zip(words, words[1:], words[2:]):
            for entry in (word, *(word[:end] + "*" for end in range(shortest_opening, len(word)))):
                if entry in surroundings:
                    surroundings[entry].add((before, after))
    weights = {entry: weight for entry, weight in weights.items()
               if len(surroundings[entry]) >= max(least_rows, seen[entry] / 4)}
    entries: dict[str, float] = {}
    for entry in sorted(weights, key=lambda e: (-weights[e] * math.sqrt(seen[e]), len(e), e)):
        plain = entry.rstrip("*")
        if not any(plain[:end] + "*" in entries for end in range(shortest_opening, len(plain) + 1)):
            entries[entry] = weights[entry]
    phrases = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        words = _WORD.findall(text)
        phrases[label].update({f"{a} {b}" for a, b in zip(words, words[1:]) if a in entries or b in entries})
    exceptions = tuple(sorted(p for p, n in phrases[0].items() if n >= least_rows and not phrases[1][p]))
    return entries, exceptions


def fit_lexicon(rows: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                rows_per_label: int = 3000) -> Lexicon:
    """Learn a lexicon from rows labelled 1 (toxic) and 0 on a hash-chosen sample of bounded size.

    Only the sampled texts reach the driver, whole. Two thirds of them make the
    lexicon, the rest the calibration. Without toxic rows the lexicon is empty and
    every text scores near 0.
    """
    sample = labelled_sample(rows.select(F.col(key).alias("id"), F.col(text).alias("text"),
                                         F.col(label).cast("int").alias("label")), "label", "id", rows_per_label)
    found = (sample.where("label in (0, 1)").select(F.xxhash64(F.lit("order"), "id").alias("order"), "label", "text")
             .toPandas().sort_values(["order", "label"]))
    texts, toxic = [folded(t) for t in found["text"]], [int(v) for v in found["label"]]
    learned = [i for i in range(len(texts)) if i % 3]
    held = range(0, len(texts), 3)
    entries, exceptions = learn_entries([texts[i] for i in learned], [toxic[i] for i in learned])
    lexicon = Lexicon(entries, exceptions)
    if len({toxic[i] for i in held}) < 2 or not entries:
        return lexicon
    automaton = lexicon.automaton()
    features = np.array([lexicon_features(texts[i], automaton) for i in held])
    return Lexicon(entries, exceptions, tuple(fit_logistic(features, np.array([toxic[i] for i in held]))))


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Column with the probability that a whole text is toxic; NULL counts as empty."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for batch in texts:
            x = np.array([(*lexicon_features(t, automaton), 1.0) for t in batch]).reshape(-1, 3)
            yield pd.Series(sigmoid(x @ np.array(lexicon.calibration)))

    return score(text)
