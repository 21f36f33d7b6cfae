"""Word hashes of whole Arrow text columns, computed with NumPy.

The operators that count or compare words work on 64-bit word hashes. Text is
read straight from the Arrow buffers in windows of one mebibyte, so memory
does not grow with the length of a text, and no Python object is made per
word. Two word definitions are offered: words between ASCII white space, and
words of letters and digits. A-Z is lower-cased in both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of words that are separated by ASCII white space.
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

class Words(NamedTuple):
    """The words of a text column in order. Text ``i`` has the words
    ``bounds[i]:bounds[i + 1]``; word ``j`` covers the bytes
    ``data[begins[j]:ends[j]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    data: np.ndarray


_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_POWERS: dict[str, np.ndarray] = {}


def _powers() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        for name, base in (("up", _MULTIPLIER), ("down", inverse)):
            factors = np.full(WINDOW, base, dtype=np.uint64)
            factors[0] = 1
            _POWERS[name] = np.multiply.accumulate(factors)
    return _POWERS["up"], _POWERS["down"]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(texts: pa.Array | pa.RecordBatch, size: int, column: int = 0) -> Iterator[pa.Array | pa.RecordBatch]:
    """The texts, or the rows of a batch with texts in ``column``, cut after every ``size`` bytes of text."""
    lengths = pc.binary_length(texts.column(column) if isinstance(texts, pa.RecordBatch) else texts)
    part = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, stop in zip(cuts[:-1], cuts[1:]):
        if stop > start:
            yield texts.slice(start, stop - start)


def find_words(column: pa.Array, word_bytes: np.ndarray = BETWEEN_SPACES, prefix: int = 0) -> Words:
    """Find and hash all words of a text column. With ``prefix`` a word's hash
    covers its first so many characters only."""
    data, offsets = text_buffers(column)
    size = len(data)
    up, down = _powers()
    found = []
    at = 0
    while at < size:
        end = min(size, at + WINDOW)
        window = data[at:end]
        inside = word_bytes[window]
        cut = offsets[slice(*np.searchsorted(offsets, (at, end)))] - at
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[cut] = inside[cut]
        if end < size and inside[-1] and word_bytes[data[end]] and offsets[np.searchsorted(offsets, end)] != end:
            keep = int(np.flatnonzero(opens)[-1])
            if keep == 0:
                end, value = _long_word(data, offsets, word_bytes, at, prefix)
                found.append((value, np.array([at]), np.array([end])))
                at = end
                continue
            end = at + keep
            window, inside, opens, cut = window[:keep], inside[:keep], opens[:keep], cut[cut < keep]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        before = cut[cut > 0] - 1
        closes[before] = inside[before]
        begin, stop = np.flatnonzero(opens), np.flatnonzero(closes)
        total = np.cumsum(_BYTE_VALUES[_LOWER[window]] * up[:len(window)], dtype=np.uint64)
        last = stop
        if prefix and len(begin):
            heads = np.flatnonzero((window & 0xC0) != 0x80)
            after = np.searchsorted(heads, begin) + prefix
            limit = np.where(after < len(heads), heads[np.minimum(after, len(heads) - 1)], len(window))
            last = np.minimum(stop, limit - 1)
        value = total[last]
        value[begin > 0] -= total[begin[begin > 0] - 1]
        found.append((mix(value * down[begin]), begin + at, stop + at + 1))
        at = end
    if not found:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    hashes, begins, ends = (np.concatenate(part) for part in zip(*found))
    return Words(hashes, np.searchsorted(begins, offsets), begins, ends, data)


def _long_word(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, at: int,
               prefix: int = 0) -> tuple[int, np.ndarray]:
    """End and hash of a word that fills a whole window."""
    stop = int(offsets[np.searchsorted(offsets, at, side="right")])
    end = at + WINDOW
    while end < stop:
        breaks = np.flatnonzero(~word_bytes[data[end:min(stop, end + WINDOW)]])
        if len(breaks):
            end += int(breaks[0])
            break
        end = min(stop, end + WINDOW)
    word = _LOWER[data[at:end]]
    if prefix:
        heads = np.flatnonzero((word[:4 * prefix + 4] & 0xC0) != 0x80)
        return end, find_words(pa.array([word[:heads[prefix]].tobytes().decode()]), word_bytes).hashes
    digest = hashlib.blake2b(word.tobytes(), digest_size=8).digest()
    return end, np.frombuffer(digest, np.uint64).copy()


def hash_word(text: str) -> int:
    """The hash of one word."""
    return int(find_words(pa.array([text]), np.ones(256, dtype=bool)).hashes[0])


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words; shorter input gives none.
    Runs across two texts must be left out by the caller."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    if n == 1:
        return hashes
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = (total + hashes[i:i + count]) * np.uint64(_MULTIPLIER) + np.uint64(i + 1)
    return mix(total)
