"""Word counts stay exact when pairs have nearly the same hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cohortlens.llm.language_model import _ASKED, _build_shards, _pair_hashes

MASK = (1 << 64) - 1


def _word_after(before: int, value: int) -> int:
    """The word hash that gives its pair the hash ``value``: the hash's steps taken back."""
    x = value ^ (value >> 31) ^ (value >> 62)
    x = x * pow(0x94D049BB133111EB, -1, 1 << 64) & MASK
    x = x ^ (x >> 27) ^ (x >> 54)
    x = x * pow(0xBF58476D1CE4E5B9, -1, 1 << 64) & MASK
    x = x ^ (x >> 30) ^ (x >> 60)
    return (x - before * 0x9E3779B97F4A7C15) & MASK


def test_pairs_that_the_filter_cannot_tell_apart_are_counted_apart():
    before = np.array([5, 5], np.uint64)
    words = np.array([_word_after(5, 0x123456789ABC0001), _word_after(5, 0x123456789ABC0002)], np.uint64)
    hashes = _pair_hashes(before, words)
    assert hashes[0] != hashes[1] and hashes[0] & _ASKED == hashes[1] & _ASKED
    parts = [before.tobytes(), words.tobytes(), np.array([3, 4], np.uint32).tobytes()]
    batch = pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([parts], pa.list_(pa.binary()))], ["shard", "parts"])
    (built,) = _build_shards(iter([batch]))
    keys, counts = (np.frombuffer(p.as_py(), kind) for p, kind in zip(built.column(2)[0], (np.uint64, np.float64)))
    counts = dict(zip(keys.tolist(), counts.astype(float).tolist()))
    assert [counts[w] for w in words.tolist()] == [3, 4]
