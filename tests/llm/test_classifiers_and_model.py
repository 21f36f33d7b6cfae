"""Toxicity, quality and language-model scores. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from cohortlens.llm import language_model, quality, toxicity
from cohortlens.llm.words import ALPHANUMERIC, find_words

SCHEMA = "doc_id long, text string, score string"


def test_words_match_a_plain_split():
    texts = ["The  cat\tsat", "", None, "x" * 50, "Éa ÉB\n the", " "]
    words = find_words(pa.array(texts))
    plain = [(t or "").split() for t in texts]
    assert [len(p) for p in plain] == (words.bounds[1:] - words.bounds[:-1]).tolist()
    seen = {}
    for word, value in zip([w for p in plain for w in p], words.hashes.tolist()):
        key = "".join(c.lower() if c.isascii() else c for c in word)
        assert seen.setdefault(key, value) == value
    assert len(set(seen.values())) == len(seen)


def test_windows_do_not_change_the_words(monkeypatch):
    from cohortlens.llm import words as module

    texts = ["ab " * 40 + "c" * 100, "d" * 64, "e-f" * 30, "g h"]
    whole = find_words(pa.array(texts), ALPHANUMERIC)
    monkeypatch.setattr(module, "WINDOW", 64)
    monkeypatch.setattr(module, "_POWERS", {})
    parts = find_words(pa.array(texts), ALPHANUMERIC)
    assert whole.begins.tolist() == parts.begins.tolist() and whole.ends.tolist() == parts.ends.tolist()


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioumnrst", k=5)) for _ in range(300)]
    docs, labels = [], []
    for i in range(800):
        text = rng.choices(words, k=rng.randint(5, 60))
        bad = i % 5 == 0
        if bad:
            text[rng.randrange(len(text))] = rng.choice(["vileword", "vilething"])
        junk = i % 4 == 0
        docs.append((i, " ".join(w.upper() + "!!" if junk else w for w in text), "clash"))
        labels.append((i, int(not junk), int(bad)))
    docs += [(900, None, None), (None, "", None), (901, "x " * 5000, None), (0, docs[0][1], None)]
    labels += [(900, None, None), (None, 1, 1)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("module, fit, score, label", [
    (toxicity, toxicity.fit_toxicity, toxicity.toxicity_score, "toxic"),
    (quality, quality.fit_quality, quality.quality_score, "quality"),
])
def test_held_out_documents_are_told_apart(spark, labelled, module, fit, score, label):
    docs, labels = labelled
    model = fit(docs, labels)
    rows = docs.select("doc_id", module.held_out().alias("out"), score(spark, model).alias("p")).collect()
    truth = {r["doc_id"]: r[label] for r in labels.collect()}
    held = [(r["p"] >= module.THRESHOLD, bool(truth[r["doc_id"]])) for r in rows if r["out"] and r["doc_id"] in truth]
    assert len(rows) == docs.count() and all(0 <= r["p"] <= 1 for r in rows)
    assert sum(a == b for a, b in held) / len(held) > 0.95


def test_words_that_begin_like_a_toxic_one_are_harmless(spark):
    docs = [(i, f"note{i % 7} about day{i % 11}" + (" pathetic" if i % 4 == 0 else "")) for i in range(400)]
    docs = [(i, f"{text} x{i}") for i, text in docs]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), labels)
    asked = spark.createDataFrame([(0, "the path home"), (1, "the pathetic home"), (2, "the road home")], "doc_id long, text string")
    score = {r["doc_id"]: r["p"] for r in asked.select("doc_id", toxicity.toxicity_score(spark, model).alias("p")).collect()}
    assert score[0] == score[2] < toxicity.THRESHOLD < score[1]


@pytest.mark.parametrize("fit, score", [(toxicity.fit_toxicity, toxicity.toxicity_score), (quality.fit_quality, quality.quality_score)])
def test_without_labels_all_texts_score_alike(spark, labelled, fit, score):
    docs, labels = labelled
    model = fit(docs, labels.limit(0))
    assert docs.select(score(spark, model).alias("p")).distinct().count() == 1


def test_language_model_counts_and_probabilities(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["a b c", "d E", "f g h i", f"w{rng.randrange(90)}"]) for _ in range(rng.randint(0, 30))) for _ in range(120)]
    train = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "a b c unseen unseen"), (2, "e d e d")], "doc_id long, text string")
    counts = Counter(w for t in texts for w in [*t.lower().split(), "<end>"])
    total, distinct = sum(counts.values()), len(counts)
    model, table = language_model.fit_language_model(train, min_share=0.004)
    assert (model.tokens, model.distinct) == (total, distinct) and 0 < len(model.words) < distinct
    for frame in (train, odd):
        inputs = sorted(((t or "").lower().split() for _, t in frame.collect()), key=str)
        scored = frame.select("text", "doc_id")
        rows = language_model.score_texts(scored, model, table).collect()
        want = sorted((len(w) + 1, sum(counts[x] > 0 for x in w) + 1,
                       round(sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in [*w, "<end>"]), 6)) for w in inputs)
        assert sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in rows) == want
        assert all(r["score"] < 0 for r in rows)
    rows = language_model.score_texts(train, model, table).collect()
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_rare_pairs_raise_the_score_at_every_size(spark, monkeypatch):
    """A pair seen once counts, however many other tokens there are and however the filter is cut."""
    monkeypatch.setattr(language_model, "SHARD_BYTES", 4_000)
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 500)
    texts = ["blue whale", "green stone", *(f"w{i} v{i}" for i in range(2000)), "the end " * 2000]
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, table = language_model.fit_language_model(train, min_share=0.01)
    assert model.shards > 5 and len(model.words) < 5
    asked = spark.createDataFrame([(0, "blue whale"), (1, "blue stone"), (2, "w7 v7"), (3, "w7 v8")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(asked, model, table).collect()}
    assert score[0] > score[1] + 1 and score[2] > score[3] + 1


def test_language_model_of_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model, table = language_model.fit_language_model(empty)
    row, = language_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model, table).collect()
    assert row["n_tokens"] == 3 and row["n_known"] == 0 and math.isfinite(row["score"])
