"""Helpers shared by the corpus operators: written tables, bounded samples, calibration."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.session import shared_dir

SPREAD = 1 << 30


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation of what came
    before, and gives Spark the table's real size for choosing joins.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(key: Column | str) -> Column:
    """A fixed pseudo-random position in [0, SPREAD) for a key: the same in every run."""
    return F.pmod(F.xxhash64(F.lit("spread"), key), F.lit(SPREAD))


def labelled_sample(rows: DataFrame, label: str, key: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of every label, chosen by the key's hash.

    One count per label gives each label its own hash threshold, so the sample
    needs no sort and no shuffle of texts, and is the same in every run. Rows
    without a label are left out. The number of labels is taken to be small.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    keep = F.lit(False)
    for value, n in counts:
        limit = int(min(1.0, rows_per_label / n) * SPREAD)
        keep = keep | ((F.col(label) == value) & (spread(key) < limit))
    return rows.where(keep)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the last one the intercept, by Newton's method.

    With only one class present the result is a constant that favours it.
    """
    x = np.column_stack([features, np.ones(len(features))])
    y = np.asarray(labels, dtype=float)
    weights = np.zeros(x.shape[1])
    if len(y) == 0:
        return weights
    penalty = np.full(x.shape[1], ridge)
    for _ in range(50):
        p = sigmoid(x @ weights)
        gradient = x.T @ (y - p) - penalty * weights
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        weights += step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-7:
            break
    return weights


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))


def weighted_lookup(rows: DataFrame, table: DataFrame, key: str, weight: str, parts: int = 2048) -> DataFrame:
    """Left join of ``rows`` to ``table`` on ``key``, even when a few keys hold most rows.

    ``table`` has one row per key; its non-negative ``weight`` is at least in
    proportion to the key's number of rows. Keys with more than one part in
    ``parts`` of the total weight, fewer than ``parts`` by arithmetic, are
    broadcast; the others are joined by shuffle, where none is large. ``rows``
    is read twice, so it should be a written table. ``weight`` is not returned.
    """
    total = table.agg(F.sum(F.col(weight).cast("decimal(38,0)"))).first()[0] or 0
    heavy = F.col(weight).cast("decimal(38,0)") * parts > F.lit(total).cast("decimal(38,0)")
    few = F.broadcast(table.where(heavy).drop(weight))
    many = table.where(~heavy).drop(weight)
    return rows.join(few, key).unionByName(rows.join(few.select(key), key, "left_anti").join(many, key, "left"))
