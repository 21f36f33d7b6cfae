"""Toxicity scores from two class-conditional language models.

One unigram model is trained on toxic texts and one on ordinary texts. Both
are smoothed as by Kneser and Ney: a word counts once for each distinct document
that holds it, every count is discounted, and the discounted mass is dealt out
by the counts that both classes share. A word whose counts don't tell the classes
apart reliably takes the shared probability in both models.

The share of a word's counts that is discounted, which is all of it for a new word,
backs off to its stem (the first characters). A stem counts once for each different
word, so many forms of an expression speak for the next one, but a single toxic word
says nothing about others that begin like it. A text is judged by the difference of
its two log-likelihoods per word.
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
from cohortlens.llm.words import ALPHANUMERIC, find_words, slices

#: Words, and their stems, are hashed to so many slots; that bounds the model at 48 MB.
SLOT_BITS = 22
STEM_CHARACTERS = 4
DISCOUNT = 0.5
#: Standard errors by which the counts of a word or stem must tell the classes apart.
RELIABLE = 3.0
THRESHOLD = 0.3

#: Bytes of text that are counted or scored at a time.
SLICE_BYTES = 2_000_000

_BINS = 2000
_WIDTH = 10.0


class Evidence(NamedTuple):
    """Logs of toxic over ordinary probabilities: by word, with the weight of what
    its stem adds, and by stem."""

    words: np.ndarray
    weights: np.ndarray
    stems: np.ndarray


class ToxicityModel(NamedTuple):
    evidence: Evidence
    scale: tuple[float, float]


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the words and of their stems, and the range of each text."""
    words, stems = (find_words(texts, ALPHANUMERIC, n) for n in (0, STEM_CHARACTERS))
    return *((w.hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for w in (words, stems)), words.bounds


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label by the words they hold: one row per word and task."""
    counts, stem = np.zeros((2, 1 << SLOT_BITS), np.int32), np.zeros(1 << SLOT_BITS, np.int32)
    for batch in (part for whole in batches for part in slices(whole, SLICE_BYTES)):
        slots, stems, bounds = _slots(batch.column("text"))
        np.maximum.at(stem, slots, stems.astype(np.int32))
        doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        pairs = np.unique(doc << SLOT_BITS | slots)
        label = batch.column("label").to_numpy()[pairs >> SLOT_BITS]
        for k in (0, 1):
            np.add.at(counts[k], pairs[label == k] & ((1 << SLOT_BITS) - 1), 1)
    seen = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (seen, stem[seen], counts[0][seen], counts[1][seen])],
                                     ["slot", "stem", "ordinary", "toxic"])


def _weigh(counts: DataFrame) -> Evidence:
    """The evidence of all slots from the summed counts, of which there is a row for each slot at most."""
    rows = counts.groupBy("slot").agg(F.max("stem").alias("stem"), *[F.sum(c).alias(c) for c in ("ordinary", "toxic")]).toArrow()
    slot, stem, ordinary, toxic = (rows.column(c).to_numpy() for c in ("slot", "stem", "ordinary", "toxic"))
    words, weights = np.zeros(1 << SLOT_BITS, np.float32), np.ones(1 << SLOT_BITS, np.float32)
    words[slot] = class_ratios(ordinary, toxic)
    weights[slot] = DISCOUNT / (ordinary + toxic)
    forms = [np.bincount(stem[n > 0], minlength=1 << SLOT_BITS) for n in (ordinary, toxic)]
    stems, seen = np.zeros(1 << SLOT_BITS, np.float32), np.flatnonzero(forms[0] + forms[1])
    stems[seen] = class_ratios(forms[0][seen], forms[1][seen], len(stems) - len(seen))
    return Evidence(words, weights, stems)


def class_ratios(ordinary: np.ndarray, toxic: np.ndarray, unseen: int = 0) -> np.ndarray:
    """Log ratio of the two smoothed models for every word or stem, beside which there are ``unseen`` others."""
    if not ordinary.any() or not toxic.any():
        return np.zeros(len(ordinary), np.float32)
    shared = (ordinary + toxic + 1e-3) / ((ordinary + toxic + 1e-3).sum() + 1e-3 * unseen)
    toxic_p, ordinary_p = ((np.maximum(n - DISCOUNT, 0) + np.minimum(n, DISCOUNT).sum() * shared) / n.sum()
                           for n in (toxic, ordinary))
    ratio = np.log(toxic_p) - np.log(ordinary_p)
    # The error of a unit that both classes hold alike, which a count of zero doesn't inflate.
    error = np.sqrt(sum(1 / ((ordinary + toxic) * n.sum() / (ordinary + toxic).sum() + 0.5) for n in (toxic, ordinary)))
    return (np.sign(ratio) * np.maximum(np.abs(ratio) - RELIABLE * error, 0)).astype(np.float32)


def _mean_ratio(texts: pa.Array, evidence: Evidence) -> np.ndarray:
    means = [np.zeros(0)]
    for part in slices(texts, SLICE_BYTES):
        slots, stems, bounds = _slots(part)
        ratios = evidence.words[slots] + evidence.weights[slots] * evidence.stems[stems]
        total = np.concatenate([[0.0], np.cumsum(ratios, dtype=np.float64)])
        means.append((total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1))
    return np.concatenate(means)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id",
                 text: str = "text") -> ToxicityModel:
    """Learn both models from every labelled document outside the held-out part.

    Only the counts by slot and a histogram of raw values reach the driver, both
    of fixed size. Without labels of both kinds all texts score alike.
    """
    rows = training_rows(docs, labels, label, doc_id, text)
    evidence = _weigh(rows.mapInArrow(_count_documents, "slot long, stem long, ordinary long, toxic long"))
    shared = rows.sparkSession.sparkContext.broadcast(evidence)

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _BINS, np.int64)
        for batch in batches:
            value = np.clip((_mean_ratio(batch.column("text"), shared.value) / _WIDTH + 0.5) * _BINS, 0, _BINS - 1)
            counts += np.bincount(value.astype(int) + _BINS * batch.column("label").to_numpy(), minlength=2 * _BINS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["slot", "n"])

    n, = slot_table(rows.mapInArrow(histogram, "slot long, n long"), 2 * _BINS, ["n"])
    middle = np.tile(((np.arange(_BINS) + 0.5) / _BINS - 0.5) * _WIDTH, 2)
    return ToxicityModel(evidence, fit_scale(middle, np.repeat([0.0, 1.0], _BINS), n))


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: str | Column = "text") -> Column:
    """Column with the probability that a text is toxic. Null, empty and
    wordless texts get the score of a text without evidence."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(probability(_mean_ratio(texts, shared.value.evidence), shared.value.scale))

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Documents whose toxicity score is below ``threshold``, with all their columns."""
    model = fit_toxicity(docs, labels)
    return docs.where(toxicity_score(docs.sparkSession, model, docs["text"]) < threshold)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", held_out().alias("held_out"),
                       toxicity_score(spark, model, "text").alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
