"""Text quality by compression: which of two dictionaries makes a text smaller.

One zstandard dictionary is built from text labelled good and one from text
labelled bad. A text is compressed with both, piece by piece so that the
dictionaries matter through all of a long text, and the difference of the
sizes, normalised by their sum, becomes a calibrated score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.common import fit_logistic, labelled_sample, sigmoid

PIECE = 1024
LEVEL = 3


def pieces(text: str | None) -> list[bytes]:
    """The whole text as UTF-8 in pieces of ``PIECE`` bytes; one empty piece for an empty text."""
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + PIECE] for i in range(0, max(len(data), 1), PIECE)]


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: np.ndarray = field(default_factory=lambda: np.array([40.0, 0.0, 0.0]))

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False,
                                                 write_dict_id=False, write_checksum=False))
        return made[0], made[1]


def compression_features(text: str | None, good: zstandard.ZstdCompressor,
                         bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The normalised size difference (positive: closer to good text) and the size per byte of text."""
    parts = pieces(text)
    small, large = (sum(len(c.compress(part)) for part in parts) for c in (good, bad))
    return (large - small) / (large + small), min(2.0, (large + small) / 2 / max(1, sum(map(len, parts))))


def fit_quality_model(rows: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                      rows_per_label: int = 1500, pieces_per_row: int = 8,
                      dictionary_bytes: int = 1 << 16) -> QualityModel:
    """Build both dictionaries and the calibration from rows labelled 1 (good) and 0 (bad).

    The sample has about ``rows_per_label`` rows of each label, of which up to
    ``pieces_per_row`` evenly spaced pieces reach the driver: a fixed bound for
    tables of any size. Two thirds of the rows make the dictionaries, the rest,
    whole, the calibration. Without rows of both labels every text scores 0.5.
    """
    sample = (labelled_sample(rows.select(F.col(key).alias("id"), F.col(text).alias("text"),
                                          F.col(label).cast("int").alias("label")), "label", "id", rows_per_label)
              .where("label in (0, 1)").withColumn("order", F.xxhash64(F.lit("order"), "id")))
    calibrates = F.pmod("order", F.lit(3)) == 0

    def spaced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for label_, order, text_ in zip(batch["label"], batch["order"], batch["text"]):
                parts = pieces(text_)
                found += [(label_, order, parts[i]) for i in range(0, len(parts), -(-len(parts) // pieces_per_row))]
            yield pd.DataFrame(found, columns=["label", "order", "piece"])

    learned = (sample.where(~calibrates).select("label", "order", "text")
               .mapInPandas(spaced, "label int, order long, piece binary").toPandas()
               .sort_values(["order", "piece"]))
    made = []
    for value in (1, 0):
        samples = [bytes(p) for p in learned["piece"][learned["label"] == value] if len(p) >= 8]
        if not samples:
            return QualityModel(b"", b"", np.zeros(3))
        made.append(_dictionary(samples, dictionary_bytes))
    model = QualityModel(*made)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        good, bad = model.compressors()
        for batch in batches:
            found = [compression_features(t, good, bad) for t in batch["text"]]
            yield pd.DataFrame(found, columns=["gain", "density"]).assign(label=batch["label"].to_numpy())

    held = (sample.where(calibrates).select("label", "text")
            .mapInPandas(measured, "gain double, density double, label int").toPandas())
    if held["label"].nunique() == 2:
        model.weights = fit_logistic(held[["gain", "density"]].to_numpy(), held["label"].to_numpy())
    return model


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; the plain samples themselves when there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def quality(text: Column | str, model: QualityModel) -> Column:
    """Column with the probability that a whole text is good; NULL counts as empty."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = model.compressors()
        for batch in texts:
            x = np.array([(*compression_features(t, good, bad), 1.0) for t in batch]).reshape(-1, 3)
            yield pd.Series(sigmoid(x @ model.weights))

    return score(text)
