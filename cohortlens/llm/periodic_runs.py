"""Stretches of text that repeat themselves word for word, such as looping model output.

A run is a stretch of words with a period that fits into it several times. Runs are found
while a suffix automaton reads the words. The suffixes of what was read lie on one path of
the automaton's link tree, and a link-cut tree keeps that path in segments of suffixes that
last ended at the same word. A new word recolours the segments on its path: if a
segment last ended ``d`` words ago and its longest suffix has ``d`` words or more, the text
ends in a square of period ``d``, which is then extended to the whole run.

Only stretches that could hold a run go through the automaton. A run repeats every
group of ``min_words * (1 - 1 / exponent)`` words in it but the last, so words that
lie between no two equal groups can't belong to one.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import grams

MIN_WORDS = 24
EXPONENT = 3

_RUN = "array<struct<start: long, length: long, period: long>>"


class _LastEnds:
    """The link tree as a link-cut tree. Each path segment is a splay tree of suffixes, ordered by
    their lengths, whose root knows where they last ended."""

    def __init__(self, size: int):
        none = array("i", [-1]) * size
        self.left, self.right, self.above, self.end = none[:], none[:], none[:], none[:]

    def _to_root(self, x: int) -> None:
        left, right, above, end = self.left, self.right, self.above, self.end
        while True:
            p = above[x]
            if p < 0 or (left[p] != x and right[p] != x):
                return
            g = above[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == x):
                self._rotate(p, g)
            elif inner:
                self._rotate(x, p)
                p = g
            if not inner or above[x] == p:
                self._rotate(x, p)

    def _rotate(self, x: int, p: int) -> None:
        """Lift ``x`` above its parent ``p``."""
        left, right, above = self.left, self.right, self.above
        g = above[p]
        if g >= 0:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child >= 0:
            above[child] = p
        above[p], above[x] = x, g
        self.end[x] = self.end[p]

    def insert_above(self, x: int, new: int) -> None:
        """Put ``new`` between ``x`` and its parent in the link tree."""
        self._to_root(x)
        shorter = self.left[x]
        self.left[new] = shorter
        if shorter >= 0:
            self.above[shorter] = new
        self.left[x], self.above[new] = new, x

    def recolour(self, x: int, now: int) -> Iterator[tuple[int, int]]:
        """Let all suffixes from ``x`` to the root end at ``now``. Yields the longest suffix
        of every segment on the way and where it ended before."""
        longer, at = -1, x
        while at >= 0:
            self._to_root(at)
            cut = self.right[at]
            if cut >= 0:
                self.end[cut] = self.end[at]
            if self.end[at] >= 0:
                yield at, self.end[at]
            self.right[at] = longer
            longer, at = at, self.above[at]
        self.end[longer] = now


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, exponent: int = EXPONENT) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least ``min_words`` words and ``exponent``
    periods (3 or more) in one stretch of word numbers."""
    words = words.tolist()
    size = 2 * len(words) + 1
    ends = _LastEnds(size)
    length, link = array("i", [0]) * size, array("i", [-1]) * size
    # Most states are left by a single word; the others keep a table.
    only, target = array("q", [-1]) * size, array("i", [-1]) * size
    more: dict[int, dict[int, int]] = {}
    states, last = 1, 0
    found, reached = [], {}
    for i, word in enumerate(words):
        new = states
        states += 1
        length[new] = i + 1
        p = last
        to = -1
        while p >= 0:
            if only[p] == word:
                to = target[p]
                break
            if p in more:
                to = more[p].get(word, -1)
                if to >= 0:
                    break
                more[p][word] = new
            elif only[p] < 0:
                only[p], target[p] = word, new
            else:
                more[p] = {word: new}
            p = link[p]
        if p < 0:
            to = 0
        elif length[to] != length[p] + 1:
            old, to = to, states
            states += 1
            length[to], link[to], only[to], target[to] = length[p] + 1, link[old], only[old], target[old]
            if old in more:
                more[to] = more[old].copy()
            ends.insert_above(old, to)
            link[old] = to
            while p >= 0:
                if only[p] == word and target[p] == old:
                    target[p] = to
                elif p in more and more[p].get(word) == old:
                    more[p][word] = to
                else:
                    break
                p = link[p]
        link[new] = ends.above[new] = to
        last = new
        for suffix, before in ends.recolour(new, i):
            period = i - before
            if length[suffix] >= (exponent - 1) * period and reached.get(period, -1) < i:
                stop = i + 1
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                reached[period] = stop - 1
                start = before - length[suffix] + 1
                if stop - start >= min_words:
                    found.append((start, stop - start, period))
    return sorted(found)


def _stretches(words: np.ndarray, min_words: int, exponent: int) -> Iterator[tuple[int, int]]:
    """Ranges of words that may hold runs: those between equal groups of words."""
    group = min_words - min_words // exponent
    hashes = grams(words.astype(np.uint64), group)
    order = np.argsort(hashes, kind="stable")
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    if len(again):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, order[again], 1)
        np.add.at(depth, order[again + 1] + group, -1)
        inside = np.diff(np.cumsum(depth) > 0, prepend=False).nonzero()[0].tolist()
        for start, stop in zip(inside[::2], inside[1::2]):
            if stop - start >= min_words:
                yield start, stop


def text_runs(text: bytes, min_words: int = MIN_WORDS, exponent: int = EXPONENT) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of one text, and its words without the repetitions."""
    words = text.split()
    if len(words) < min_words:
        return [], b" ".join(words)
    numbers = np.fromiter(map(defaultdict(count().__next__).__getitem__, words), np.int64, len(words))
    runs = [(start + begin, length, period) for begin, end in _stretches(numbers, min_words, exponent)
            for start, length, period in find_runs(numbers[begin:end], min_words, exponent)]
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words)


def with_runs(docs: DataFrame, text: str | Column = "text", min_words: int = MIN_WORDS, exponent: int = EXPONENT) -> DataFrame:
    """All rows and columns of ``docs`` with ``runs``, by start and period, and ``collapsed``:
    the words joined by one space, without those that only repeat their run's first period.

    Words are what ASCII white space separates, numbered from 0. A run has at least ``min_words`` words
    and ``exponent`` periods, which must be 3 or more. A null text has no words. Columns of
    these names are replaced.
    """
    if exponent < 3:
        raise ValueError("runs of fewer than three periods can't be told from shorter squares inside them")

    @F.arrow_udf(f"struct<runs: {_RUN}, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for value in texts:
            buffer = value.as_buffer()
            found, kept = text_runs(buffer.to_pybytes() if buffer else b"", min_words, exponent)
            runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
            collapsed.append(kept)
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    found = search(text)
    return docs.withColumns({"runs": found["runs"], "collapsed": found["collapsed"]})


def summarise_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of its runs, the one that repeats its period most often, and
    checksums of all runs and of the collapsed text."""
    top = F.reduce("runs", F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return with_runs(docs.select(doc_id, text), text).select(
        doc_id, F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(doc_id, "n_runs", "top.start", "top.length", "top.period",
             F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
