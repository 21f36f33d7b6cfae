"""Weighted shares, suppression, medians and margins against hand-worked and
brute-force answers."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.operators.estimates import (
    group_ratio,
    margin_row,
    plain_median,
    weighted_lower_median,
    weighted_share,
)
from cohortlens.operators.suppression import min_cell, parent_gate, population_gate


def test_weighted_share_counts_null_flag_in_denominator(spark):
    df = spark.createDataFrame([("F", 2.0), ("M", 6.0), ("F", 1.0), (None, 1.0)], "sex string, w double")
    out = weighted_share(df.withColumn("g", F.lit(1)), ["g"], F.col("sex") == "F", "w",
                         flagged_n="women_n", total_weight="total_wt").collect()[0]
    assert (out["n"], out["women_n"], out["total_wt"], out["pct_women"]) == (4, 2, 10.0, 30.0)


def test_weighted_share_null_when_no_positive_weight(spark):
    df = spark.createDataFrame([("F", 0.0), ("M", 0.0)], "sex string, w double").withColumn("g", F.lit(1))
    assert weighted_share(df, ["g"], F.col("sex") == "F", "w").collect()[0]["pct_women"] is None


def test_parent_gate_counts_unknown_cells_before_they_are_dropped(spark):
    cells = spark.createDataFrame([(1, "a", 15), (1, "b", 14), (1, "Unknown", 1), (2, "a", 29)],
                                  "parent int, band string, n long")
    gated = parent_gate(cells, ["parent"], "n", 30).where(F.col("band") != "Unknown")
    out = min_cell(gated, "n", 15).collect()
    assert [(r.parent, r.band) for r in out] == [(1, "a")]


def test_population_gate_drops_small_waves(spark):
    rows = [(2019, i) for i in range(49)] + [(2021, i) for i in range(50)]
    df = spark.createDataFrame(rows, "year int, i int")
    out = population_gate(df, ["year"], 50).select("year").distinct().collect()
    assert [r.year for r in out] == [2021]


def test_medians_of_two_values(spark):
    df = spark.createDataFrame([(1, 10.0, 1.0), (1, 20.0, 1.0)], "g int, v double, w double")
    assert plain_median(df, ["g"], "v").collect()[0]["median"] == 15.0
    assert weighted_lower_median(df, ["g"], "v", "w").collect()[0]["median"] == 10.0


def test_weighted_median_keeps_null_group_keys(spark):
    # Made-up values for the test; two rows have no group key.
    df = spark.createDataFrame([(None, 5.0, 1.0), (None, 7.0, 3.0), ("a", 1.0, 1.0)],
                               "g string, v double, w double")
    out = {r.g: (r.median, r.n) for r in weighted_lower_median(df, ["g"], "v", "w").collect()}
    assert out == {None: (7.0, 2), "a": (1.0, 1)}


def test_weighted_median_heavy_tail(spark):
    df = spark.createDataFrame([(1, 10.0, 1.0), (1, 20.0, 1.0), (1, 30.0, 5.0)], "g int, v double, w double")
    assert weighted_lower_median(df, ["g"], "v", "w").collect()[0]["median"] == 30.0


def _brute_median(pairs):
    pairs = sorted(pairs)
    total = sum(Decimal(str(w)) for _, w in pairs)
    cum = Decimal(0)
    for v, w in pairs:
        cum += Decimal(str(w))
        if cum * 2 >= total:
            return v
    return None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-5000, 300000), st.integers(1, 500)),
                min_size=1, max_size=60))
def test_weighted_median_matches_brute_force(spark, rows):
    data = [(g, float(v), w / 10.0) for g, v, w in rows]
    df = spark.createDataFrame(data, "g int, v double, w double").repartition(3)
    got = {r.g: (r.median, r.n) for r in weighted_lower_median(df, ["g"], "v", "w").collect()}
    for g in {r[0] for r in data}:
        pairs = [(v, w) for gg, v, w in data if gg == g]
        assert got[g] == (_brute_median(pairs), len(pairs))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 1, 2, None]), st.integers(-3000, 400000)),
                min_size=1, max_size=80))
def test_plain_median_matches_brute_force(spark, rows):
    data = [(g, float(v)) for g, v in rows]
    df = spark.createDataFrame(data, "g int, v double").repartition(4)
    got = {r.g: (r.median, r.n) for r in plain_median(df, ["g"], "v").collect()}
    assert set(got) == {g for g, _ in data}
    for g in got:
        values = [v for gg, v in data if gg == g]
        assert got[g] == (float(np.median(values)), len(values))


def test_plain_median_of_repeated_values_and_wide_range(spark):
    data = [(1, 5.0)] * 7 + [(1, 1e9), (1, -2.5), (1, 0.0)] + [(2, 0.001), (2, 1e12)]
    got = {r.g: r.median for r in plain_median(spark.createDataFrame(data, "g int, v double"),
                                                ["g"], "v").collect()}
    assert got == {1: 5.0, 2: (0.001 + 1e12) / 2}


def test_approximate_median_rank_error_is_bounded(spark):
    rnd = random.Random(7)
    data = [(1, float(rnd.randint(20000, 400000)), rnd.uniform(0.5, 900.0)) for _ in range(4000)]
    df = spark.createDataFrame(data, "g int, v double, w double")
    got = weighted_lower_median(df, ["g"], "v", "w", tolerance=0.01).collect()[0]["median"]
    total = sum(w for _, _, w in data)
    below = sum(w for _, v, w in data if v < got) / total
    through = sum(w for _, v, w in data if v <= got) / total
    assert below - 0.01 <= 0.5 <= through + 0.01


def test_shares_do_not_depend_on_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 4), rnd.random() < 0.4, round(rnd.uniform(1, 900), 2)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, f boolean, w double")
    a = sorted(weighted_share(df.repartition(1), ["g"], "f", "w", total_weight="t").collect())
    b = sorted(weighted_share(df.repartition(13), ["g"], "f", "w", total_weight="t").collect())
    assert a == b


def test_scaling_weights_changes_no_share(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 3), rnd.random() < 0.3, float(rnd.randint(1, 999))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, f boolean, w double")
    a = {r.g: r.pct_women for r in weighted_share(df, ["g"], "f", "w").collect()}
    b = {r.g: r.pct_women for r in weighted_share(df.withColumn("w", F.col("w") * 4), ["g"], "f", "w").collect()}
    assert a == b


def test_group_ratio_needs_one_of_each_label(spark):
    df = spark.createDataFrame([(1, "Women", 130000.0), (1, "Men", 150000.0),
                                (2, "Women", 1.0), (2, "Men", 2.0), (2, "Men", 3.0)],
                               "year int, sex string, m double")
    out = group_ratio(df, ["year"], "sex", "m", "Women", "Men", ratio="r", digits=3, require_pair=True)
    got = {(r.year, r.sex): r.r for r in out.collect()}
    assert got[(1, "Women")] == got[(1, "Men")] == 0.867
    assert got[(2, "Women")] is None


def test_margin_row_is_n_weighted_mean_of_published_shares(spark):
    cells = spark.createDataFrame([(2019, "a", 43, 34.0), (2019, "b", 53, 36.6), (2019, "c", 10, None)],
                                  "year int, race string, n long, pct double")
    m = margin_row(cells, ["year"], "n", "pct", "race", "All").collect()[0]
    assert (m["n"], m["pct"]) == (96, 35.4)


def test_margin_of_error_equals_kish_formula(spark):
    rnd = random.Random(9)
    rows = [(1, rnd.random() < 0.3, rnd.uniform(1, 50)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g int, f boolean, w double")
    r = weighted_share(df, ["g"], "f", "w", moe=True).collect()[0]
    sw = sum(w for _, _, w in rows)
    p = sum(w for _, f, w in rows if f) / sw
    n_eff = sw * sw / sum(w * w for _, _, w in rows)
    assert abs(r.n_eff - n_eff) < 1e-6 * n_eff
    assert abs(r.moe_pp - 196 * (p * (1 - p) / n_eff) ** 0.5) <= 0.0051
