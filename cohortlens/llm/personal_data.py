"""Personal data in texts: fixed patterns, and further spans chosen by boosted trees.

Email addresses, IP addresses, card and phone numbers that match a strict pattern and pass
its check are always found. The patterns miss what stands next to other numbers or is
written unusually, so loose generators propose more spans, which may overlap. Where a
proposal is exactly what a strict pattern matched, the check's outcome is its label. Boosted trees
learn from these labels how format and surroundings tell personal data from other text, and
judge the proposals that no check has decided.

Every proposal is described by one small whole number. The trees are fit on how often
each number occurs with which label, over all documents, so neither the training rows nor
the verdicts grow with the input. Documents that are kept away from training calibrate the
threshold of each kind.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.labelled import held_out
from cohortlens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the marks for where a match may begin keep the search linear
# in long words. They change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# What a match of a strict pattern would take in before and after a proposal.
_GOES_ON = {
    "email": (r"[A-Za-z0-9._%+-]$", r"^\.?[A-Za-z0-9-]"),
    "ip": (r"[0-9]\.?$", r"^[0-9]"),
    "card": (r"[0-9][ -]?$", r"^[ -]?[0-9]"),
    "phone": (r"\+$", r"^[ ().-]*[0-9]"),
}

# Phone numbers must not be parts of longer numbers that go on after a dot or dash.
_END = r"(?![.-]?[0-9])"
_CODE = r"\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?"
GENERATORS = [
    ("email", r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[\p{L}0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\p{L}0-9-]++)++"),
    ("ip", r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{12,19}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,7}(?![0-9])"),
    ("phone", _CODE + r"(?:[ .-]?[0-9]{2,4}){2}" + _END),
    ("phone", _CODE + r"(?:[ .-]?[0-9]{2,4}){3}" + _END),
    ("phone", r"(?<![0-9+(])(?<![0-9][.-])(?<!\+[0-9]{1,3}[ .-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}" + _END),
]

#: Share of real personal data that the spans added for a kind must reach on documents outside the training.
PRECISION = 0.95

#: What a proposal's number is made of, and how many values each part has.
FEATURES = {"kind": 4, "digits": 21, "groups": 8, "check": 2, "before": 4, "after": 4, "context": 3}

_PERSONAL = r"(?i)(?:phone|tel|call|fax|mobil|card|visa|mail|contact|address)\W*$"
_OTHER = r"(?i)(?:token|key|password|secret|hash|serial|order|version|id)\W*$"
_PART = 128


def _matches(df: DataFrame, patterns: list[str]) -> DataFrame:
    """Add columns ``matches0``, ``matches1`` and so on: all matches of each pattern in ``text``, with their range
    in characters and what surrounds them.

    The texts between the matches give the positions. They are added up part by part, so that a
    text with very many matches takes little longer for each.
    """
    def total(values: str, first: Column, last: Column) -> Column:
        return F.reduce(F.sequence(first, last), F.lit(0), lambda sum_, i: sum_ + F.get(values, i))

    def add(name: str, value) -> None:
        nonlocal df
        df = df.withColumns({f"{name}{n}": value(n, pattern) for n, pattern in enumerate(patterns)})

    part = lambda i: F.floor(i / _PART).cast("int")
    last = lambda n: F.greatest(F.size(f"sizes{n}") - 1, F.lit(0))
    add("hits", lambda n, pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    add("gaps", lambda n, pattern: F.split("text", pattern, -1))
    add("sizes", lambda n, _: F.transform(f"hits{n}", lambda hit, i: F.length(hit) + F.length(F.get(f"gaps{n}", i))))
    add("parts", lambda n, _: F.transform(F.sequence(F.lit(0), part(last(n))), lambda at: total(
        f"sizes{n}", at * _PART, F.least(at * _PART + _PART - 1, last(n)))))
    add("starts", lambda n, _: F.transform(f"parts{n}", lambda own, i: total(f"parts{n}", F.lit(0), i) - own))
    # Spark may merge a step that is used once into the next. The starts are looped over, not looked up, to be computed once then too.
    add("ends", lambda n, _: F.flatten(F.transform(f"starts{n}", lambda start, at: F.transform(
        F.sequence(at * _PART, F.least(at * _PART + _PART - 1, last(n))), lambda i: start + total(f"sizes{n}", at * _PART, i)))))
    add("matches", lambda n, _: F.transform(f"hits{n}", lambda hit, i: F.struct(
        (F.get(f"ends{n}", i) - F.length(hit)).alias("start"), F.get(f"ends{n}", i).alias("end"), hit.alias("text"),
        F.right(F.get(f"gaps{n}", i), F.lit(16)).alias("before"), F.left(F.get(f"gaps{n}", i + 1), F.lit(16)).alias("after"))))
    return df


def _distinct(values: str) -> Column:
    """A sorted array without its repeated values, in linear time for structs too."""
    return F.filter(values, lambda value, i: (i == 0) | (value != F.get(values, i - 1)))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes(kind: str, text: Column) -> Column:
    """Whether a match of a strict pattern passes the check of its kind."""
    size = F.length(_digits(text))
    if kind == "ip":
        return F.forall(F.split(text, r"[^0-9]+"), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
            F.split(text, r"[^0-9]+"), lambda part: F.coalesce(F.right(part, F.lit(9)).cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return F.when(size.between(12, 19), F.call_function("luhn_check", _digits(text))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _outcome(kind: str, match: Column) -> Column:
    """The check's outcome if the strict pattern matches the whole proposal and goes on neither before nor after it."""
    before, after = _GOES_ON[kind]
    alone = match["text"].rlike(f"^(?:{PATTERNS[kind]})$") & ~match["before"].rlike(before) & ~match["after"].rlike(after)
    return F.when(alone, _passes(kind, match["text"]).cast("int"))


def _number(kind: str, match: Column) -> Column:
    """The features of a proposal, packed into one number."""
    side = lambda c: F.when(c.rlike(r"^\s*$"), 0).when(c.rlike(r"\p{L}"), 1).when(c.rlike("[0-9]"), 2).otherwise(3)
    strict = match["text"].rlike(f"^{PATTERNS['email']}$") if kind == "email" else _passes(kind, match["text"])
    digits = F.lit(0) if kind == "email" else F.least(F.length(_digits(match["text"])), F.lit(20))
    parts = {
        "kind": F.lit(KINDS.index(kind)), "digits": digits,
        "groups": F.least(F.size(F.split(match["text"], r"[ .()\[\]@-]+")), F.lit(7)), "check": strict.cast("int"),
        "before": side(F.right(match["before"], F.lit(1))), "after": side(F.left(match["after"], F.lit(1))),
        "context": F.when(match["before"].rlike(_PERSONAL), 1).when(match["before"].rlike(_OTHER), 2).otherwise(0)}
    return reduce(lambda number, name: number * FEATURES[name] + parts[name], FEATURES, F.lit(0)).cast("int")


def propose(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its id, the spans ``found`` by the strict patterns (``start``, ``kind`` as a position
    in ``KINDS``, ``end``), and ``proposed`` ones with the ``number`` of their features and a ``label``
    where a check decides on just that span. A null text is empty."""
    marked = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(F.col(doc_id).alias("id"), F.when(marked.rlike("[0-9@]|[(\\[]at[)\\]]"), marked).otherwise("").alias("text"))
    span = "start int, kind int, end int"
    df = _matches(df, [*PATTERNS.values(), *[pattern for _, pattern in GENERATORS]])

    def spans(n: int, kind: str, **more) -> Column:
        return F.transform(f"matches{n}", lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
            *[value(kind, m).alias(name) for name, value in more.items()]))

    strict = [spans(n, kind, passes=lambda kind, m: _passes(kind, m["text"])) for n, kind in enumerate(KINDS)]
    proposed = [spans(n, kind, number=_number, label=_outcome) for n, (kind, _) in enumerate(GENERATORS, len(KINDS))]
    df = df.select("id", F.concat(*strict).alias("_strict"), F.array_sort(F.concat(*proposed)).alias("_proposed"))
    return df.select(
        "id", F.transform(F.filter("_strict", lambda s: s["passes"]), lambda s: s.dropFields("passes")).cast(f"array<struct<{span}>>").alias("found"),
        _distinct("_proposed").cast(f"array<struct<{span}, number int, label int>>").alias("proposed"))


class Verdict(NamedTuple):
    """A kind of proposal: the number of its features, its score, and what the checks said outside the training."""

    kind: int
    number: int
    score: float
    right: int
    wrong: int


def accepted_numbers(verdicts: list[Verdict], precision: float = PRECISION) -> list[int]:
    """The feature numbers at or above their kind's threshold: the lowest score from which on at least
    ``precision`` of the checked proposals are real, counting one more that is not."""
    accepted = []
    for kind in range(len(KINDS)):
        rows = sorted((v for v in verdicts if v.kind == kind), key=lambda v: -v.score)
        right, total, threshold = 0, 1, None
        for i, v in enumerate(rows):
            right, total = right + v.right, total + v.right + v.wrong
            if (i + 1 == len(rows) or rows[i + 1].score < v.score) and right >= precision * total:
                threshold = v.score
        accepted += [v.number for v in rows if threshold is not None and v.score >= threshold]
    return accepted


def fit_choice(proposals: DataFrame, doc_id: str = "id", precision: float = PRECISION) -> list[int]:
    """Fit the trees on all labelled proposals outside the held-out documents, and return the feature
    numbers of proposals to accept. Without labels of both kinds none is accepted."""
    away = F.coalesce(held_out(doc_id), F.lit(False))
    counts = stored(
        proposals.select(away.alias("away"), F.explode("proposed").alias("p")).groupBy("p.number").agg(*[
            F.count_if((F.col("p.label") == label) & (F.col("away") == apart)).alias(name)
            for name, label, apart in (("real", 1, False), ("other", 0, False), ("right", 1, True), ("wrong", 0, True))]
        ).coalesce(1), "proposal-counts")
    rest = F.col("number")
    parts = {}
    for name, values in reversed(FEATURES.items()):
        parts[name] = rest % values
        rest = F.floor(rest / values)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(counts.withColumns(parts))
    examples = rows.select("features", F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("real").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.col("other").cast("double").alias("weight"))))).where("weight > 0")
    if examples.select("label").distinct().count() < 2:
        return []
    trees = GBTClassifier(weightCol="weight", maxIter=10, maxDepth=4, maxBins=32, seed=1).fit(examples)
    scored = trees.transform(rows).select(
        F.col("kind").cast("int"), "number", vector_to_array("probability")[1].alias("score"), "right", "wrong")
    return accepted_numbers([Verdict(*row) for row in scored.collect()], precision)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", precision: float = PRECISION) -> DataFrame:
    """One row for each document: its id, the spans ``found`` by the strict patterns, and all ``spans``, those of the
    trees included. Spans have ``start``, ``kind`` (a position in ``KINDS``) and ``end`` (exclusive),
    in characters, and are sorted. Repeated rows stay; a null or empty text has no spans."""
    proposals = stored(propose(docs, doc_id, text), "personal-data")
    numbers = fit_choice(proposals, precision=precision)
    added = F.transform(F.filter("proposed", lambda p: p["number"].isin(numbers) if numbers else F.lit(False)),
                        lambda p: p.dropFields("number", "label"))
    spans = proposals.select("id", F.array_sort("found").alias("found"), F.array_sort(F.concat("found", added)).alias("spans"))
    return spans.select(F.col("id").alias(doc_id), "found", _distinct("spans").alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole document table: counts of the strict finds, their checksum, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    number = lambda i: F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *[number(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
                        F.sha2(span_list("found"), 256).alias("base_sha256"), span_list("spans").alias("spans"))
