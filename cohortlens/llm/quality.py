"""Quality scores from a linear classifier on naive-Bayes-scaled n-grams.

A text is described by indicators of its n-grams: single words and word pairs,
and runs of up to three word shapes. A shape tells the case and the last
character's kind of a word and whether it repeats the word before it, so junk is
recognised in words that were never seen. Every indicator is scaled by the log
ratio of its frequencies in the two classes; a hinge-loss model on top is fit
by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.labelled import fit_scale, held_out, probability, training_rows
from cohortlens.llm.storage import slot_table
from cohortlens.llm.words import find_words, grams, mix

#: N-grams are hashed to so many slots; that bounds the model at 1 MB.
SLOT_BITS = 18
#: The hinge-loss model is fit on about so many labelled texts, chosen by a hash.
#: The class ratios always come from all labelled texts.
FIT_ROWS = 8000
THRESHOLD = 0.7
SMOOTHING = 1.0
COST = 1.0
EPOCHS = 12


class QualityModel(NamedTuple):
    """``weights``: by n-gram slot, its class ratio times its hinge-loss weight;
    ``ratios``: the class ratio alone, which sets the length of a text's vector."""

    weights: np.ndarray
    ratios: np.ndarray
    scale: tuple[float, float]


_ENDS = np.full(256, 2, np.uint64)
_ENDS[48:58] = _ENDS[65:91] = _ENDS[97:123] = _ENDS[128:] = 0
_ENDS[[33, 44, 46, 58, 59, 63]] = 1
_CAPITAL = np.zeros(256, np.uint64)
_CAPITAL[65:91] = 1


def ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram slots of each text in order, and the range of each text."""
    words = find_words(texts)
    n = len(words.hashes)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    same = np.zeros(n, np.uint64)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
    second = np.minimum(words.begins + 1, words.ends - 1)
    capitals = _CAPITAL[words.data[words.begins]] * (np.uint64(1) + _CAPITAL[words.data[second]])
    shapes = mix(np.uint64(1000) + same * np.uint64(9) + capitals * np.uint64(3) + _ENDS[words.data[words.ends - 1]])
    pairs = []
    for view, longest in ((words.hashes, 2), (shapes, 3)):
        for size in range(1, longest + 1):
            runs = grams(view, size)
            inside = doc[:len(runs)] == doc[size - 1:]
            slot = (mix(runs + np.uint64(size)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            pairs.append((doc[:len(runs)] << SLOT_BITS | slot)[inside])
    distinct = np.unique(np.concatenate(pairs))
    return distinct & ((1 << SLOT_BITS) - 1), np.searchsorted(distinct, np.arange(len(texts) + 1) << SLOT_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        for part in _parts(batch):
            slots, bounds = ngram_slots(part.column("text"))
            label = np.repeat(part.column("label").to_numpy(), np.diff(bounds))
            for k in (0, 1):
                counts[k] += np.bincount(slots[label == k], minlength=1 << SLOT_BITS)
    seen = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                                     ["slot", "low", "high"])


def _parts(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that the n-grams of few texts are in memory at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _parts(batch):
            slots, bounds = ngram_slots(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(slots, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("label"), lists], ["label", "slots"])


def descend(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, cost: np.ndarray,
            epochs: int = EPOCHS, seed: int = 7) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent. ``rows`` hold the
    slots of each text; its vector has ``values`` there, scaled to length one."""
    weights = np.zeros(len(values))
    length = np.array([max(np.sqrt(np.square(values[r]).sum()), 1e-9) for r in rows])
    dual = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, y = rows[i], labels[i]
            x = values[slots] / length[i]
            step = np.clip(dual[i] + 1 - y * np.dot(weights[slots], x), 0, cost[i]) - dual[i]
            if step:
                dual[i] += step
                weights[slots] += step * y * x
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id",
                text: str = "text", fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn the classifier from the labelled documents outside the held-out part.

    The class ratios count every labelled text. The hinge-loss weights are fit
    on the driver from about ``fit_rows`` of them; a fifth of these only sets
    the scale of the scores. Without labels of both kinds all texts score alike.
    """
    rows = training_rows(docs, labels, label, doc_id, text)
    low, high = slot_table(rows.mapInArrow(_count_ngrams, "slot long, low long, high long"),
                           1 << SLOT_BITS, ["low", "high"])
    low, high = low + SMOOTHING, high + SMOOTHING
    ratios = np.log(high / high.sum()) - np.log(low / low.sum())
    count = rows.count()
    share = int(1_000_000 * min(1.0, fit_rows / max(count, 1)))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    table = sample.mapInArrow(_features, "label int, slots array<int>").toArrow()
    slots = table.column("slots").combine_chunks()
    vectors = np.split(slots.values.to_numpy(), slots.offsets.to_numpy()[1:-1]) if len(slots) else []
    label01 = table.column("label").to_numpy().astype(float)
    scaling = np.arange(len(vectors)) % 5 == 4
    fitted = [v for v, s in zip(vectors, scaling) if not s]
    known = label01[~scaling]
    rate = np.clip(known.mean(), 0.01, 0.99) if len(known) else 0.5
    cost = COST * np.where(known > 0, 0.5 / rate, 0.5 / (1 - rate))
    weights = descend(fitted, ratios, 2 * known - 1, cost) * ratios
    model = QualityModel(weights.astype(np.float32), ratios.astype(np.float32), (1.0, 0.0))
    margins = np.array([_margin(v, model) for v, s in zip(vectors, scaling) if s])
    return model._replace(scale=fit_scale(margins, label01[scaling], np.ones(len(margins))))


def _margin(slots: np.ndarray, model: QualityModel) -> float:
    return float(model.weights[slots].sum() / max(np.sqrt(np.square(model.ratios[slots]).sum()), 1e-9))


def quality_score(spark: SparkSession, model: QualityModel, text: str | Column = "text") -> Column:
    """Column with the probability that a text is of high quality. Null, empty and
    wordless texts get the score of a text without evidence."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model, margins = shared.value, []
        for start in range(0, len(texts), 1000):
            slots, bounds = ngram_slots(texts.slice(start, 1000))
            totals = [np.concatenate([[0.0], np.cumsum(v[slots], dtype=np.float64)])
                      for v in (model.weights, np.square(model.ratios))]
            weight, square = (t[bounds[1:]] - t[bounds[:-1]] for t in totals)
            margins.append(weight / np.sqrt(np.maximum(square, 1e-18)))
        return pa.array(probability(np.concatenate([np.zeros(0), *margins]), model.scale))

    return score(text)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", held_out().alias("held_out"),
                       quality_score(spark, model, "text").alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
