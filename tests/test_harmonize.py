"""Name resolution, variable profiles, code domains and the salted top-k,
against brute-force answers computed in pandas."""

from __future__ import annotations

import os
import random

import pandas as pd

from cohortlens.operators.harmonize import NOT_FOUND, top_k_values
from cohortlens.plans import grad_survey


def _brute_top_k(pairs, k):
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    return ranked[:k]


def test_top_k_values_matches_brute_force_across_salt_buckets(spark):
    rng = random.Random(7)
    rows = []
    for g in range(3):
        for v in range(rng.randint(1, 40)):
            rows.append((g, f"v{rng.randint(0, 60):02d}", rng.choice([1, 1, 2, 3, 5, 8])))
    counts = spark.createDataFrame(rows, "g int, value string, n long") \
        .groupBy("g", "value").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n")
    local = counts.toPandas()
    for buckets in [1, 3, 16]:
        got = {r.g: [(x.value, x.n) for x in r.top_values]
               for r in top_k_values(counts, ["g"], "value", "n", 5, salt_buckets=buckets).collect()}
        for g, part in local.groupby("g"):
            assert got[g] == _brute_top_k(list(zip(part.value, part.n)), 5), (g, buckets)


def _grad_frame(odd_dir):
    return pd.read_parquet(os.path.join(odd_dir, "grad_survey.parquet"))


def _resolve(frame, aliases):
    for alias in aliases:
        hits = [c for c in frame.columns if c == alias] + \
               [c for c in frame.columns if c != alias and c.lower() == alias.lower()]
        for c in hits:
            if frame[c].notna().any():
                return c
    return None


def test_variable_audit_matches_brute_force(spark, odd_dir):
    got = {(r.year, r.variable): (r.n_rows, r.resolved, [(x.value, x.n) for x in r.top_values])
           for r in grad_survey.variable_audit(spark, odd_dir).collect()}
    frame = _grad_frame(odd_dir)
    want = {}
    for wave, part in frame.groupby("wave"):
        for var, aliases in grad_survey.VARIABLES.items():
            col = _resolve(part, aliases)
            top = []
            if col is not None:
                counts = part[col].dropna().astype(str).value_counts()
                top = _brute_top_k(list(counts.items()), 5)
            want[(int(wave), var)] = (len(part), col or NOT_FOUND, top)
    assert got == want


def test_code_domains_matches_brute_force(spark, odd_dir):
    got = {(r.year, r.variable): (r.n_distinct, list(r.values))
           for r in grad_survey.code_domains(spark, odd_dir).collect()}
    frame = _grad_frame(odd_dir)
    want = {}
    for wave, part in frame.groupby("wave"):
        for var in grad_survey.CODED_VARIABLES:
            col = _resolve(part, grad_survey.VARIABLES[var])
            values = sorted(set(part[col].dropna().astype(str))) if col else []
            want[(int(wave), var)] = (len(values), values)
    assert got == want
