"""Text probabilities from a word-pair model held in a log-frequency Bloom filter.

The pairs of neighbouring words of all training texts are counted exactly, and
every pair goes into a Bloom filter once for every step of its logarithmic count, so
probing step after step until one is missing gives the quantised count. The filter
is cut into shards by the pairs' hashes. Their number grows with the training texts
and their size doesn't, so no pair has to be left out and no task holds the model.

Texts are scored in chunks. A chunk asks each shard once for its distinct pairs and
words, and each shard answers in the task that holds it. Only words that make up at
least ``MIN_SHARE`` of all tokens, at most ``1 / MIN_SHARE`` of them, are broadcast.

The probability of a word after another is the discounted share of the pair plus
the rest of the first word's mass times the word's own probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored
from cohortlens.llm.words import find_words, mix, slices

#: Share of all tokens from which on a word is broadcast instead of asked for.
MIN_SHARE = 2.5e-7
#: Ratio of two steps of the quantised counts, and bits of the filter per step and pair.
STEP = 1.5
BITS_PER_ENTRY = 14
PROBES = 7
DISCOUNT = 0.75
#: Tokens that a task counts before it hands on their sums.
COUNTED_TOKENS = 1_500_000
#: Bytes of training text for each shard of the filter, and of text scored at a time.
SHARD_BYTES = 8_000_000
CHUNK_BYTES = 8_000_000
#: Bytes of answers that a task hands on at a time.
ANSWER_BYTES = 4_000_000
#: Bytes of text whose words are found at a time while counting.
SLICE_BYTES = 2_000_000

#: The end of a text is a token of its own, and what the first word follows.
END = np.uint64(0x5851F42D4C957F2D)

_WORDS, _FILTER = -2, -1

#: The filter is asked by 48 bits of a pair's hash, which pairs share far less often than the filter errs.
#: Pairs are counted by the whole hash, as the words' exact counts come from them.
_ASKED = np.uint64(0xFFFFFFFFFFFF0000)


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts with an end after each, and the range of each text."""
    words = find_words(texts)
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


class PairFilter(NamedTuple):
    """Bloom filter of pair hashes and their quantised counts."""

    bits: np.ndarray

    @classmethod
    def build(cls, pairs: np.ndarray, counts: np.ndarray) -> PairFilter:
        steps = cls.steps(counts)
        size = 64 * (1 + int(steps.sum()) * BITS_PER_ENTRY // 64)
        marks = np.zeros(size, bool)
        for step in range(1, int(steps.max(initial=0)) + 1):
            pairs, steps = pairs[steps >= step], steps[steps >= step]
            for probe in range(PROBES):
                marks[_place(pairs, step, probe, size)] = True
        return cls(np.packbits(marks, bitorder="little"))

    @staticmethod
    def steps(counts: np.ndarray) -> np.ndarray:
        return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The number of steps of each pair, 0 for one that isn't held."""
        steps = np.zeros(len(pairs), np.uint8)
        left = np.arange(len(pairs))
        step = 1
        while len(left):
            for probe in range(PROBES):
                place = _place(pairs[left], step, probe, len(self.bits) * 8)
                left = left[(self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
            steps[left] = step
            step += 1
        return steps


def held_count(steps: np.ndarray) -> np.ndarray:
    """The quantised count that so many steps stand for."""
    return np.where(steps > 0, STEP ** (steps - 1.0), 0.0)


def _place(pairs: np.ndarray, step: int, probe: int, size: int) -> np.ndarray:
    salt = (step * PROBES + probe + 1) * int(END) & 0xFFFFFFFFFFFFFFFF
    return (mix(pairs + np.uint64(salt)) % np.uint64(size)).astype(np.int64)


def _pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _pack(values: np.ndarray) -> bytes:
    """Numbers for a message: all first bytes, then all second ones and so on, compressed."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True) if len(values) else b""


def _unpack(message: bytes, kind: type) -> np.ndarray:
    if not message:
        return np.zeros(0, kind)
    count, size = int.from_bytes(message[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(message[8:], count * size, "zstd"), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _previous(tokens: np.ndarray, bounds: np.ndarray, end: int | np.uint64) -> np.ndarray:
    """The token before each one; the first of a text follows ``end``."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = end
    return before


class LanguageModel(NamedTuple):
    """``words`` are the sorted hashes of the frequent words (those counted ``least``
    times or more), ``counts`` their exact counts and ``rests`` the mass that each
    leaves to words outside its pairs. ``pairs`` is the stored table of the
    filter's ``shards``."""

    words: np.ndarray
    counts: np.ndarray
    rests: np.ndarray
    least: int
    tokens: int
    distinct: int
    shards: int
    pairs: DataFrame | None

    def base(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


def _find(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions in the sorted ``words``, -1 for others."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])


def _cuts(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins among sorted hashes, and their end."""
    edges = np.array([-(-(i << 64) // shards) for i in range(shards)], np.uint64)
    return np.append(np.searchsorted(hashes, edges), len(hashes))


def _by_shard(hashes: np.ndarray, shards: int, *columns: np.ndarray) -> list[list[bytes]]:
    """The bytes of the columns for each shard; ``hashes`` are sorted."""
    cuts = _cuts(hashes, shards)
    return [[_pack(c[a:b]) for c in columns] for a, b in zip(cuts[:-1], cuts[1:])]


def _sum_pairs(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Counts of the word pairs, packed by shard."""
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        before, word = (np.concatenate(x) for x in zip(*held))
        held.clear()
        pairs = _pair_hashes(before, word)
        order = np.argsort(pairs)
        first = _starts(pairs[order])
        one, counts = order[first], np.diff(first, append=len(order)).astype(np.uint32)
        del order, first
        cuts = _cuts(pairs[one] & _ASKED, shards)
        before, word = before[one], word[one]
        del pairs, one
        parts = []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            # Pairs with the same first word come together, which the shuffle can compress.
            near = np.argsort(before[start:stop]) + start
            parts.append([before[near].tobytes(), word[near].tobytes(), counts[near].tobytes()])
        return pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int32()), pa.array(parts, pa.list_(pa.binary()))], ["shard", "parts"])

    for part in (part for batch in batches for part in slices(batch, SLICE_BYTES)):
        hashes, bounds = text_tokens(part.column(0))
        held.append((_previous(hashes, bounds, END), hashes))
        size += len(hashes)
        if size >= COUNTED_TOKENS:
            yield summed()
            size = 0
    if held:
        yield summed()


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of each shard, and by word the tokens and the discounted mass of its pairs there."""
    current, held = None, []

    def built() -> pa.RecordBatch:
        before, word, n = (np.concatenate([np.frombuffer(p[i], kind) for p in held]) for i, kind in enumerate((np.uint64, np.uint64, np.uint32)))
        pairs = _pair_hashes(before, word)
        order = np.argsort(pairs)
        first = _starts(pairs[order])
        one = order[first]
        n = np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
        taken = np.maximum(held_count(PairFilter.steps(n)) - DISCOUNT, 0)
        words, at = np.unique(np.concatenate([word[one], before[one]]), return_inverse=True)
        sums = [words, np.bincount(at[:len(one)], n, len(words)), np.bincount(at[len(one):], taken, len(words))]
        return pa.RecordBatch.from_arrays(
            [pa.array([current], pa.int32()), pa.array([PairFilter.build(pairs[one] & _ASKED, n).bits.tobytes()], pa.binary()),
             pa.array([[x.tobytes() for x in sums]], pa.list_(pa.binary()))], ["shard", "bits", "words"])

    for batch in batches:
        for shard, parts in zip(batch.column(0).to_pylist(), batch.column(1)):
            if shard != current and held:
                yield built()
                held = []
            current = shard
            held.append(parts.as_py())
    if held:
        yield built()


def _unpack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parts in batch.column(0):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(p.as_py(), kind)) for p, kind in zip(parts, (np.int64, np.float64, np.float64))], ["key", "n", "taken"])


def fit_language_model(texts: DataFrame, text: str = "text", min_share: float = MIN_SHARE) -> tuple[LanguageModel, DataFrame]:
    """Learn from all ``texts``: the model, and a stored table of all words with ``key``,
    their exact count ``n`` and ``rest``. Without rows every word is unknown."""
    texts = texts.select(text)
    shards = 1 + (texts.agg(F.sum(F.octet_length(text))).first()[0] or 0) // SHARD_BYTES
    pairs = stored(texts.mapInArrow(lambda b: _sum_pairs(b, shards), "shard int, parts array<binary>")
                   .repartition(shards, "shard").sortWithinPartitions("shard")
                   .mapInArrow(_build_shards, "shard int, bits binary, words array<binary>"), "pair-filter")
    counts = stored(pairs.select("words").mapInArrow(_unpack_words, "key long, n double, taken double")
                    .groupBy("key").agg(F.sum("n").cast("long").alias("n"), F.sum("taken").alias("taken"))
                    .select("key", "n", F.greatest(1 - F.col("taken") / F.col("n"), F.lit(1e-6)).alias("rest")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(1, int(np.ceil(min_share * tokens)))
    frequent = counts.where(F.col("n") >= least).toArrow()
    words = frequent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return LanguageModel(words[order], frequent.column("n").to_numpy()[order], frequent.column("rest").to_numpy()[order],
                         least, tokens, distinct, shards, pairs.select("shard", "bits")), counts


def _chunk_pairs(tokens: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each token of a chunk the number of its pair, made of two positions in ``words``."""
    return _previous(tokens, bounds, np.searchsorted(words, END)).astype(np.int64) << 32 | tokens


def _ordered_pairs(pairs: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct pairs, and the order that sorts them."""
    hashes = _pair_hashes(words[pairs >> 32], words[pairs & 0xFFFFFFFF]) & _ASKED
    return hashes, np.argsort(hashes, kind="stable")


def _messages(rows: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.binary()), pa.list_(ids)]
    columns = list(zip(*rows)) or [()] * 4
    lists = [pa.array([], ids) if x is None else x for x in columns[3]]
    offsets = pa.array([None if x is None else n for x, n in zip(columns[3], np.cumsum([0, *map(len, lists)]).tolist())]
                       + [sum(map(len, lists))], pa.int32())
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, k) for c, k in zip(columns[:3], kinds)),
         pa.ListArray.from_arrays(offsets, pa.concat_arrays([pa.array([], ids), *lists]))], ["shard", "chunk", "parts", "ids"])


def _ask(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """Each chunk of texts as one row of its tokens, and what it asks each shard."""
    chunk = TaskContext.get().partitionId() << 36
    for part in (part for batch in batches for part in slices(batch, CHUNK_BYTES, 1)):
        hashes, bounds = text_tokens(part.column(1))
        words, tokens = np.unique(hashes, return_inverse=True)
        rare = words[_find(words, model.words) < 0]
        pairs, order = _ordered_pairs(np.unique(_chunk_pairs(tokens, bounds, words)), words)
        asked = zip(_by_shard(rare, model.shards, rare), _by_shard(pairs[order], model.shards, pairs[order]))
        rows = [(shard, chunk, [*a, *b], None) for shard, (a, b) in enumerate(asked) if a[0] or b[0]]
        rows.append((chunk % model.shards, chunk, [_pack(words), _pack(tokens.astype(np.uint32)), _pack(bounds)], part.column(0)))
        yield _messages(rows, part.column(0).type)
        chunk += 1


def _pack_words(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, n, rest = (c.to_numpy() for c in batch.columns)
        keys = keys.view(np.uint64)
        order = np.argsort(keys)
        parts = _by_shard(keys[order], shards, keys[order], n[order], rest[order])
        yield pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int32()), pa.array(parts, pa.list_(pa.binary()))], ["shard", "parts"])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and rests of the words and steps of the pairs that the chunks ask for.
    A shard's words and filter come before the questions."""
    current, packed, table, pairs = None, [], None, None
    for batch in batches:
        rows, size = [], 0
        shards, chunks = (batch.column(i).to_pylist() for i in (0, 1))
        for shard, chunk, parts, ids in zip(shards, chunks, batch.column(2), batch.column(3)):
            if shard != current:
                current, packed, table, pairs = shard, [], None, None
            if size >= ANSWER_BYTES:
                yield _messages(rows, batch.column(3).type.value_type)
                rows, size = [], 0
            parts = parts.as_py()
            if ids.is_valid:
                rows.append((-1, chunk, parts, ids.values))
                size += sum(map(len, parts))
            elif chunk == _WORDS:
                packed.append(parts)
            elif chunk == _FILTER:
                pairs = PairFilter(np.frombuffer(parts[0], np.uint8))
            else:
                if table is None:
                    table = [np.concatenate([np.zeros(0, kind), *[_unpack(p[i], kind) for p in packed]]) for i, kind in enumerate((np.uint64, np.int64, np.float64))]
                    order, packed = np.argsort(table[0]), []
                    table = [x[order] for x in table]
                words, asked = (_unpack(p, np.uint64) for p in parts)
                at = _find(words, table[0])
                n, rest = (np.where(at >= 0, np.append(x, other)[at], other) for x, other in ((table[1], 0), (table[2], 1.0)))
                steps = pairs.find(asked) if pairs else np.zeros(len(asked), np.uint8)
                rows.append((shard, chunk, [_pack(n), _pack(rest), _pack(steps)], None))
                size += 16 * len(n) + len(steps)
        yield _messages(rows, batch.column(3).type.value_type)


def _score_chunk(ids: pa.Array, parts: list[bytes], answers: list[list[bytes]], model: LanguageModel) -> pa.RecordBatch:
    words, tokens, bounds = (_unpack(p, kind) for p, kind in zip(parts, (np.uint64, np.uint32, np.int64)))
    n, rest, steps = (np.concatenate([np.zeros(0, kind), *[_unpack(a[i], kind) for a in answers]])
                      for i, kind in enumerate((np.int64, np.float64, np.uint8)))
    at = _find(words, model.words)
    counts, rests = np.zeros(len(words), np.int64), np.ones(len(words))
    counts[at >= 0], rests[at >= 0] = model.counts[at[at >= 0]], model.rests[at[at >= 0]]
    counts[at < 0], rests[at < 0] = n, rest
    pairs, pair = np.unique(_chunk_pairs(tokens, bounds, words), return_inverse=True)
    held = np.empty(len(pairs))
    held[_ordered_pairs(pairs, words)[1]] = held_count(steps)
    before, word = pairs >> 32, pairs & 0xFFFFFFFF
    base = model.base(counts)
    share = np.where(counts[before] > 0, np.maximum(held - DISCOUNT, 0) / np.maximum(counts[before], 1), 0)
    score = np.log10(share + rests[before] * base[word])
    sums = [np.add.reduceat(v, bounds[:-1]) for v in ((counts > 0).astype(np.int64)[tokens], np.log10(base)[tokens], score[pair])]
    return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])


def _score(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """Scores of the texts of each chunk, whose own row comes before its answers."""
    current, answers = None, []
    for batch in batches:
        for parts, ids in zip(batch.column(2), batch.column(3)):
            if ids.is_valid:
                if current:
                    yield _score_chunk(*current, answers, model)
                current, answers = (ids.values, parts.as_py()), []
            else:
                answers.append(parts.as_py())
    if current:
        yield _score_chunk(*current, answers, model)


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts: the id, ``n_tokens`` (words and the end),
    ``n_known`` (those in the training texts), ``base_score`` (by single words)
    and ``score`` (the model's).

    A null or empty text is just its end. Rows with repeated or null ids are
    scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(pairs=None))
    shards = model.shards
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"shard int, chunk long, parts array<binary>, ids array<{id_type}>"
    none = F.lit(None).cast(f"array<{id_type}>")
    words = counts.where(F.col("n") < model.least).select("key", "n", "rest").mapInArrow(lambda b: _pack_words(b, shards), "shard int, parts array<binary>")
    held = words.select("shard", F.lit(_WORDS).cast("long").alias("chunk"), "parts", none.alias("ids")).union(
        model.pairs.select("shard", F.lit(_FILTER).cast("long"), F.array("bits"), none))
    asked = docs.select(doc_id, text).mapInArrow(lambda b: _ask(b, shared.value), schema)
    answered = held.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "chunk").mapInArrow(_answer, schema)
    return (answered.repartition("chunk").sortWithinPartitions("chunk", "shard")
            .mapInArrow(lambda b: _score(b, shared.value), f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
            .withColumnRenamed("id", doc_id))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of four fifths of them, chosen by the ids' checksums."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model, counts = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
