"""Training rows of text classifiers, and the scale of their scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored

HELD_OUT = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept away from training: a quarter of all ids, by their checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == HELD_OUT


def training_rows(docs: DataFrame, labels: DataFrame, label: str, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """The distinct labelled texts outside the held-out part, as ``text`` and
    ``label`` (0 or 1), stored in the shared folder.

    Null labels are left out and a null text is an empty one. Copies of a text
    count once for each label, so that a much copied page doesn't pass for
    many independent ones.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(doc_id)).select(
        F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
    texts = docs.where(~held_out(doc_id)).select(
        F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Copies are found by their hashes, so that each text moves once at most. The merge
    # hints keep the work in proportion to the input, whatever the size of the labels.
    first = (texts.select("_id", F.xxhash64("text").alias("hash")).join(known.hint("merge"), "_id")
             .groupBy("hash", "label").agg(F.min("_id").alias("_id")).select("_id", "label"))
    return stored(texts.join(first.hint("merge"), "_id").select("text", "label"), "training")


def fit_scale(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from a classifier's raw value
    to a probability, by Newton's method with a weak pull to zero. Without
    rows of both labels the curve is flat."""
    total = weight.sum()
    rate = (np.dot(weight, label) + 0.5) / (total + 1)
    if not 0 < np.dot(weight, label) < total:
        return 0.0, float(np.log(rate / (1 - rate)))
    spread = np.sqrt(np.average((x - np.average(x, weights=weight)) ** 2, weights=weight)) or 1.0
    rows = np.stack([x / spread, np.ones_like(x)], 1)
    beta = np.array([0.0, np.log(rate / (1 - rate))])
    pull = np.diag([0.1, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        gradient = rows.T @ (weight * (p - label)) + pull @ beta
        curve = (rows * (weight * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ rows + pull
        step = np.linalg.solve(curve, gradient)
        beta = beta - step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / spread), float(beta[1])


def probability(x: np.ndarray, scale: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scale[0] * x + scale[1], -500, 500)))
