"""Benchmark contamination: which words of a document repeat benchmark passages.

Every run of 13 consecutive words of a benchmark item is a pattern (an item with
fewer words is one pattern). All patterns of one length are searched together
as by Wu and Manber: the last two words under the search window are looked up in
a shift table, which mostly lets the search skip ahead by many words at once; where
the shift is zero, the patterns that end in these two words are compared word by
word. Documents are searched side by side with NumPy, long ones in sections.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored
from cohortlens.llm.words import ALPHANUMERIC, find_words, grams

WINDOW_WORDS = 13
#: A document is contaminated if one word in so many is hit, or more.
CONTAMINATED_ONE_IN = 20
#: Benchmark words searched for in one pass over the documents, which bounds what is
#: broadcast to about 50 MB. A larger benchmark takes more passes.
PASS_WORDS = 1_000_000

_SHIFT_BITS = 18
_SECTION = 1024


class Patterns(NamedTuple):
    """The patterns of one length. Pattern ``i`` is ``words[starts[i]:starts[i] + length]``;
    the patterns are in the order of ``suffixes``, the hashes of their last blocks.
    Pattern ``i`` belongs to the items ``items[owners[i]:owners[i + 1]]``."""

    length: int
    block: int
    words: np.ndarray
    starts: np.ndarray
    suffixes: np.ndarray
    shifts: np.ndarray
    owners: np.ndarray
    items: np.ndarray


def build_patterns(ids: list[str], hashes: list[np.ndarray], window: int = WINDOW_WORDS) -> tuple[list[str], list[Patterns]]:
    """Sorted distinct item ids and the search tables of all pattern lengths."""
    names = sorted(set(ids))
    number = {name: i for i, name in enumerate(names)}
    tables = []
    for length in sorted({min(window, len(h)) for h in hashes if len(h)}):
        own = [(number[i], h) for i, h in zip(ids, hashes) if min(window, len(h)) == length]
        words = np.concatenate([h for _, h in own])
        first = np.cumsum([0, *(len(h) for _, h in own)])
        starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(first[:-1], first[1:])])
        item = np.repeat([i for i, _ in own], np.diff(first) - length + 1)
        block = min(2, length)
        blocks = grams(words, block)
        shifts = np.full(1 << _SHIFT_BITS, length - block + 1, np.uint16)
        for back in range(length - block, -1, -1):
            shifts[_shift_slot(blocks[starts + length - block - back])] = back
        whole = grams(words, length)[starts]
        _, one, same = np.unique(whole, return_index=True, return_inverse=True)
        suffix = blocks[starts[one] + length - block]
        order = np.argsort(suffix, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        pairs = np.unique(np.stack([rank[same], item], 1), axis=0)
        tables.append(Patterns(length, block, words, starts[one][order], suffix[order], shifts,
                               np.searchsorted(pairs[:, 0], np.arange(len(one) + 1)), pairs[:, 1]))
    return names, tables


def _shift_slot(blocks: np.ndarray) -> np.ndarray:
    return (blocks >> np.uint64(64 - _SHIFT_BITS)).astype(np.int64)


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``low:high``, each with the position of its range."""
    counts = high - low
    owner = np.repeat(np.arange(len(low)), counts)
    return owner, np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[owner]


def find_patterns(hashes: np.ndarray, bounds: np.ndarray, table: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Start word and pattern number of every occurrence in the texts."""
    last = bounds[1:] - table.length
    text, section = _spread(np.zeros(len(last), np.int64), np.maximum(0, -(-(last + 1 - bounds[:-1]) // _SECTION)))
    at = bounds[:-1][text] + section * _SECTION
    stop = np.minimum(at + _SECTION, last[text] + 1)
    blocks = grams(hashes, table.block)
    tail = table.length - table.block
    found = []
    while len(at):
        block = blocks[at + tail]
        shift = table.shifts[_shift_slot(block)]
        test = np.flatnonzero(shift == 0)
        if len(test):
            low, high = (np.searchsorted(table.suffixes, block[test], side) for side in ("left", "right"))
            owner, pattern = _spread(low, high)
            start = at[test][owner]
            for i in range(table.length):
                same = hashes[start + i] == table.words[table.starts[pattern] + i]
                start, pattern = start[same], pattern[same]
            found.append((start, pattern))
        at = at + np.maximum(shift, 1)
        more = at < stop
        at, stop = at[more], stop[more]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _search(texts: pa.Array, before: pa.Array, names: list[str], tables: list[Patterns], keep_marks: bool) -> pa.Array:
    words = find_words(texts, ALPHANUMERIC)
    edges = np.zeros(len(words.hashes) + 1, np.int32)
    pairs = [np.zeros((0, 2), np.int64)]
    for table in tables:
        start, pattern = find_patterns(words.hashes, words.bounds, table)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + table.length, -1)
        seen = np.unique(np.stack([np.searchsorted(words.bounds, start, "right") - 1, pattern], 1), axis=0)
        owner, place = _spread(table.owners[seen[:, 1]], table.owners[seen[:, 1] + 1])
        pairs.append(np.stack([seen[owner, 0], table.items[place]], 1))
    hit = np.cumsum(edges[:-1]) > 0
    for i, marks in enumerate(before):
        if marks.is_valid:
            low, high = words.bounds[i:i + 2]
            hit[low:high] |= np.unpackbits(np.frombuffer(marks.as_py(), np.uint8), count=high - low).astype(bool)
    pairs = np.unique(np.concatenate(pairs), axis=0)
    total = np.concatenate([[0], np.cumsum(hit)])
    items = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1)), pa.int32()),
        pa.array([names[i] for i in pairs[:, 1]], pa.string()))
    marks = pa.array([np.packbits(hit[a:b]).tobytes() if keep_marks else None
                      for a, b in zip(words.bounds[:-1], words.bounds[1:])], pa.binary())
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.bounds)), pa.array(np.diff(total[words.bounds])), items, marks],
        ["n_words", "n_hit", "items", "marks"])


def _search_udf(shared: Broadcast, keep_marks: bool) -> Callable[..., Column]:
    @F.arrow_udf("n_words long, n_hit long, items array<string>, marks binary")
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        return _search(texts, before, *shared.value, keep_marks=keep_marks)

    return search


def _hash_items(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        words = find_words(texts, ALPHANUMERIC)
        return pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), pa.array(words.hashes.view(np.int64)))

    return benchmark.where(F.col(item_id).isNotNull()).select(F.col(item_id).cast("string").alias("id"), hashes(text).alias("words"))


def add_contamination(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = WINDOW_WORDS, pass_words: int = PASS_WORDS, name: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_words``, ``n_hit`` (words inside
    occurrences of benchmark passages), ``items`` (sorted ids of their items) and
    ``contaminated``.

    A null text has no words; benchmark rows without id or words match nothing.
    A document's rows and order of columns are kept, repeated ids included.
    """
    items = stored(_hash_items(benchmark, item_id, text), "benchmark")
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    passes = max(1, -(-total // pass_words))
    marks, earlier = F.lit(None).cast("binary"), F.array().cast("array<string>")
    kept = docs.columns
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        ids = part.column("id").to_pylist()
        hashes = [np.array(w.as_py(), np.int64).view(np.uint64) for w in part.column("words")]
        shared = docs.sparkSession.sparkContext.broadcast(build_patterns(ids, hashes, window))
        last = number == passes - 1
        docs = docs.withColumn("_found", _search_udf(shared, keep_marks=not last)(docs[text], marks)).withColumn("_items", F.array_union(earlier, "_found.items"))
        if not last:
            docs = stored(docs.select(*kept, "_items", F.col("_found.marks").alias("_marks")), "searched")
            marks, earlier = F.col("_marks"), F.col("_items")
    share = F.col("_found.n_hit") * CONTAMINATED_ONE_IN >= F.col("_found.n_words")
    found = F.struct("_found.n_words", "_found.n_hit", F.array_sort("_items").alias("items"),
                     ((F.col("_found.n_hit") > 0) & share).alias("contaminated"))
    return docs.select(*kept, found.alias(name))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that aren't contaminated, with all their columns."""
    return add_contamination(docs, benchmark, name="_contamination").where(
        ~F.col("_contamination.contaminated")).drop("_contamination")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = add_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.col("contamination.items")
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit",
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        "contamination.contaminated")
