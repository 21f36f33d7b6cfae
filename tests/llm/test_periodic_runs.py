"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.periodic_runs import find_runs, summarise_runs, text_runs, with_runs


def plain_runs(words, min_words, exponent):
    """All maximal stretches of each period, without those whose smallest period is another."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(min_words, exponent * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((*k, p) for k, p in found.items())


def sequences():
    block = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 8)).map(lambda x: x[0] * x[1])
    return st.lists(block, min_size=1, max_size=8).map(lambda blocks: sum(blocks, []))


@settings(max_examples=400, deadline=None)
@given(sequences(), st.integers(3, 5), st.integers(1, 24))
def test_equals_search_by_period(words, exponent, min_words):
    assert find_runs(np.array(words), min_words, exponent) == plain_runs(words, min_words, exponent)


@settings(max_examples=200, deadline=None)
@given(sequences())
def test_whole_texts(words):
    runs, collapsed = text_runs(" ".join("abc"[w] for w in words).encode(), 12, 3)
    assert runs == plain_runs(words, 12, 3)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    assert collapsed.decode() == " ".join("abc"[w] for i, w in enumerate(words) if i not in dropped)


def test_long_loop():
    runs, collapsed = text_runs(b"intro " + b"one two three four " * 50_000)
    assert runs == [(1, 200_000, 4)]
    assert collapsed == b"intro one two three four"


def test_summary_of_odd_rows(spark):
    loop = "start\t" + "a b  c\n" * 9
    rows = [(1, loop, 5), (1, loop, 5), (2, None, 5), (3, "", 5), (4, " \n", None), (None, "é b", 5), (5, "x\u00a0y " * 30, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    assert with_runs(df).count() == len(rows)
    found = {r.doc_id: r for r in summarise_runs(df).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(found[1])[1:] == (1, 1, 27, 3, 9000, digest("1,27,3\n"), digest("start a b c"))
    for i in (2, 3, 4):
        assert tuple(found[i])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert found[None].collapsed_sha256 == digest("é b")
    assert (found[5].period, found[5].length) == (1, 30)  # a no-break space separates no words


def test_most_repeated_run_comes_first(spark):
    text = "a b c d e f g h " * 3 + "x y " * 15 + "m n " * 15
    row = summarise_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (3, 24, 30, 2)


def test_empty_table_and_small_exponent(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert summarise_runs(df).count() == 0
    with pytest.raises(ValueError):
        with_runs(df, exponent=2)
