"""Personal data: strict patterns against plain ones, and what the trees add. All data is made up for the tests."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.personal_data import KINDS, Verdict, accepted_numbers, find_personal_data, propose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4111 1111 1111 1111"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    spans = []
    for i, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), i, m.end()))
    return sorted(spans)


ODD = [
    None, "", "no data", "a@b", "a@b@c.de", "x@y.z-+q@r.s x@y.z@r.s.", "é.b@ä.c ü@x.y", "1.2.3.4.5.6.7.8 0001.2.3.256 0255.1.1.1",
    f"é {CARD}", "4111-1111-1111-1112", "+49 (0)30 1234-567 +1", "+1 (555) 010-9999 4111111111111111", "1 2 3 4 5 6 7 8 9 0 1 2",
    "99999999999999999999.1.1.1", "a@b.c," * 300, "😀 1.1.1.1 😀 +123456789",
]


def test_strict_finds_equal_plain_patterns(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(2, ODD[2], "x")], "doc_id long, text string, found string")
    rows = propose(df).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        assert sorted(tuple(s) for s in row.found) == plain_spans(ODD[row.id]), ODD[row.id]


def test_trees_add_what_stands_next_to_other_numbers(spark):
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "6011000000000004"]
    texts = [f"pay {cards[i % 4]} now, call +1 (555) 010-{1000 + i} today" for i in range(200)]
    texts += [f"number {1234567890123450 + i} is no card" for i in range(200) if not luhn(str(1234567890123450 + i))]
    joined = f"reach +1 (555) 010-4321 {cards[0]} there"
    df = spark.createDataFrame(list(enumerate(texts + [joined])), "doc_id long, text string")
    assert plain_spans(joined) == []
    found = {r.doc_id: r for r in find_personal_data(df).collect()}
    named = {(KINDS[s.kind], joined[s.start:s.end]) for s in found[len(texts)].spans}
    assert named == {("phone", "+1 (555) 010-4321"), ("card", cards[0])}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in found[i].spans] == plain_spans(text)


def test_threshold_keeps_precision():
    verdicts = [Verdict(2, 1, 0.9, 95, 0), Verdict(2, 2, 0.8, 1, 1), Verdict(2, 3, 0.7, 0, 50), Verdict(3, 4, 0.99, 2, 0)]
    assert accepted_numbers(verdicts, 0.95) == [1, 2]
    assert accepted_numbers(verdicts, 0.5) == [1, 2, 3, 4]
    assert accepted_numbers([], 0.5) == []


@pytest.mark.parametrize("text", ["a" * 2_000_000, "1" * 2_000_000, "a@b.cd " * 100_000, "a@" + "b." * 500_000])
def test_very_long_texts_take_seconds(spark, text):
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    row = propose(df).select(F.size("found"), F.element_at("found", -1)["end"] if "@b.cd" in text else F.lit(0)).first()
    assert tuple(row) == ((100_000, 699_999) if "@b.cd" in text else (int("@" in text), 0))
    assert time.monotonic() - began < 60


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
