"""Language identification by sparse multinomial logistic regression on character n-grams.

A text becomes an L2-normalised TF-IDF vector of hashed character bigrams and
trigrams. The model is fitted by follow-the-regularised-leader with an
elastic-net penalty, so most weights are exactly zero, and its probabilities
are calibrated by one temperature chosen on rows kept out of the fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.common import labelled_sample, spread

BUCKETS = 1 << 15
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Code points handled at a time, so a very long text needs no more memory than this.
_CHUNK = 1 << 20


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed bigrams and trigrams of a whole text, or None when it has no letters.

    Text is lower-cased, and anything between letters counts as one space.
    """
    words = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return None
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), dtype="<u4")
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(codes) - 1, _CHUNK):
        part = codes[start:start + _CHUNK + 2]
        pairs = part[:-1] * np.uint32(0x9E3779B1) + part[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + part[2:] * np.uint32(0x27D4EB2F)
        pairs = pairs[:_CHUNK]
        triples = triples[:_CHUNK]
        for grams in (pairs, triples):
            counts += np.bincount((grams ^ (grams >> np.uint32(15))) % np.uint32(BUCKETS), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    labels: tuple[str, ...]
    idf: np.ndarray  # one per bucket
    weights: np.ndarray  # buckets x labels, mostly zero
    bias: np.ndarray
    temperature: float

    def vector(self, counts: np.ndarray) -> np.ndarray:
        x = counts.astype(np.float32) * self.idf
        return x / max(float(np.sqrt(x @ x)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest label and its probability; ``und`` and 0 for a text without letters."""
        counts = ngram_counts(text)
        if counts is None or not self.labels:
            return UNKNOWN, 0.0
        p = _softmax((self.vector(counts) @ self.weights + self.bias) / self.temperature)
        best = int(p.argmax())
        return self.labels[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_regularised_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], labels: int, epochs: int = 4,
                              rate: float = 0.5, l1: float = 0.02, l2: float = 0.1
                              ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias fitted to (bucket indices, values, label) rows, one row at a time.

    A weight stays exactly zero until its summed gradients exceed ``l1``. The
    last bucket index is the bias, which has no penalty.
    """
    z = np.zeros((BUCKETS + 1, labels))
    n = np.zeros((BUCKETS + 1, labels))

    def weights(at) -> np.ndarray:
        zero = np.where(np.append(at[:-1], BUCKETS) == BUCKETS, 0.0, l1)[:, None]
        return np.where(np.abs(z[at]) <= zero, 0.0,
                        -(z[at] - np.sign(z[at]) * zero) / ((1.0 + np.sqrt(n[at])) / rate + l2))

    for _ in range(epochs):
        for index, values, label in rows:
            at = np.append(index, BUCKETS)
            x = np.append(values, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1.0
            gradient = x[:, None] * error
            squares = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squares) - np.sqrt(n[at])) / rate * w
            n[at] = squares
    final = weights(np.arange(BUCKETS + 1))
    return final[:-1].astype(np.float32), final[-1]


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on rows that took no part in the fit."""
    if len(labels) == 0:
        return 1.0
    grid = np.geomspace(0.02, 10, 200)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_language_model(rows: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                       rows_per_label: int = 400) -> LanguageModel:
    """Fit a model on a hash-chosen sample of at most about ``rows_per_label`` rows of every label.

    Executors turn the sampled texts into n-gram counts; only these, whose size
    the sample bounds, reach the driver. Document frequencies are part of the fit
    and come from the same rows. A fifth of the rows sets the temperature. Rows
    without label or letters are ignored; with no row left every text is ``und``.
    """
    sample = labelled_sample(rows.select(F.col(key).alias("id"), F.col(text).alias("text"),
                                         F.col(label).alias("label")), "label", "id", rows_per_label)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(label, order, counts.nonzero()[0], counts[counts > 0])
                     for label, order, counts in zip(batch["label"], batch["order"], map(ngram_counts, batch["text"]))
                     if counts is not None]
            yield pd.DataFrame(found, columns=["label", "order", "index", "count"])

    found = (sample.withColumn("order", F.xxhash64(F.lit("order"), "id")).select("label", "order", "text")
             .mapInPandas(features, "label string, order long, index array<int>, count array<int>")
             .toPandas().sort_values(["order", "label"]))
    labels = tuple(sorted(set(found["label"])))
    frequency = np.zeros(BUCKETS)
    for index in found["index"]:
        frequency[np.asarray(index)] += 1
    idf = (np.log((1 + len(found)) / (1 + frequency)) + 1).astype(np.float32)
    vectors = []
    for label_, index, count in zip(found["label"], found["index"], found["count"]):
        x = np.asarray(count) * idf[np.asarray(index)]
        vectors.append((np.asarray(index), x / np.sqrt(x @ x), labels.index(label_)))
    held, fitted = vectors[::5], [v for i, v in enumerate(vectors) if i % 5]
    weights, bias = follow_regularised_leader(fitted or held, len(labels))
    logits = np.array([x @ weights[index] + bias for index, x, _ in held])
    temperature = best_temperature(logits, np.array([y for _, _, y in held], dtype=int))
    return LanguageModel(labels, idf, weights, bias, temperature)


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct column (lang_pred, score) for whole texts; NULL or letterless texts give ``und`` and 0."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score"])

    return predict(text)
