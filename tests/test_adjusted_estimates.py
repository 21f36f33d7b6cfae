"""Estimates that are fitted or protected: against NumPy, by hand and by the rules they must keep."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.calibrate import adjusted_difference, column_ratio, first_column
from cohortlens.plans import completions, doctorate_survey, grad_survey, jobs
from cohortlens.streaming.completions import completions_stream_totals


def test_scaled_table_equals_scaling_rows_and_columns_in_turn(spark):
    random = np.random.default_rng(4)
    table, totals = random.lognormal(0, 2, (6, 2)), random.uniform(1, 90, 6)
    target = 0.2 * totals.sum()
    cells = [(float(a), float(b), float(t)) for (a, b), t in zip(table, totals)]
    df = spark.createDataFrame([(cells, float(target))], "cells array<struct<a: double, b: double, total: double>>, target double")
    found = df.withColumn("r", column_ratio("cells", "target")).select(
        F.transform("cells", lambda c: first_column(c, F.col("r")))).first()[0]
    for _ in range(2000):
        table *= (totals / table.sum(1))[:, None]
        table *= np.array([target, totals.sum() - target]) / table.sum(0)
    assert np.allclose(found, table[:, 0], rtol=1e-9)


def _numpy_gap(flag, value, weight, factors):
    columns = [np.ones(len(flag)), flag]
    for f in factors:
        columns += [(np.array([str(x) for x in f]) == v).astype(float) for v in sorted({str(x) for x in f})]
    root = np.sqrt(weight)
    return np.linalg.lstsq(np.column_stack(columns) * root[:, None], value * root, rcond=None)[0][1]


def test_adjusted_difference_equals_least_squares(spark):
    random = np.random.default_rng(8)
    n = 400
    flag, weight = random.integers(0, 2, n), random.uniform(0.1, 50, n)
    a, b = random.integers(0, 4, n), random.integers(0, 3, n)
    value = 10 - 0.2 * flag + 0.3 * a + 0.1 * b * flag + random.normal(0, 0.1, n)
    rows = [("x", int(f), float(v), float(w), int(p) if p else None, f"s{q}" if q else None) for f, v, w, p, q in zip(flag, value, weight, a, b)]
    rows += [("one sex", 1, float(v), 1.0, 1, "s") for v in value[:9]]
    rows += [("mixed up", i % 2, float(value[i]), 1.0, i % 2, "s") for i in range(10)]
    df = spark.createDataFrame(rows, "k string, f int, v double, w double, p int, q string")
    found = {r.k: r for r in adjusted_difference(df, ["k"], "f", "v", "w", ["p", "q"]).collect()}
    assert np.isclose(found["x"].adjusted, _numpy_gap(flag, value, weight, [a, b]), atol=1e-9)
    assert np.isclose(found["x"].raw, _numpy_gap(flag, value, weight, []), atol=1e-9)
    assert (found["x"].n, found["x"].n_flagged) == (n, flag.sum())
    assert tuple(found["one sex"]) == ("one sex", 9, 9, None, None)
    assert found["mixed up"].adjusted is None and found["mixed up"].raw is not None


def test_adjusted_pay_gap_equals_least_squares(spark, sf_small):
    rows = doctorate_survey.prepared_of(spark.read.parquet(os.path.join(sf_small, "doctorate_survey.parquet"))).toPandas()
    rows = rows[(rows.field_num == 1) & (rows.LFSTAT == 1) & (rows.SALARYP > 0) & (rows.SALARYP < 9999998) & rows.SEX.str.upper().isin(["F", "M"])]
    found = {r.year: r for r in doctorate_survey.adjusted_pay_gap(spark, sf_small).collect()}
    assert set(found) == {y for y, g in rows.groupby("year") if len(g) >= 50}
    for year, r in found.items():
        g = rows[rows.year == year]
        gap = _numpy_gap(g.is_woman.to_numpy(float), np.log(g.SALARYP.to_numpy()), g.wt.to_numpy(),
                         [g[c].to_numpy(object) for c in ("agegr_num", "occ_num", "race_num", "EMSECDT")])
        assert np.isclose(r.adjusted_gap_pct, 100 * np.expm1(gap), atol=1e-6)
        assert (r.n, r.n_women) == (len(g), g.is_woman.sum())


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_no_withheld_cell_follows_from_a_total(spark, folder, request, scratch):
    path = request.getfixturevalue(folder)
    rows = jobs.protected_release_job(spark, path, scratch).toPandas()
    for _, band in rows.groupby(["year", "age_bracket"]):
        hidden = (band.status != "published").sum()
        assert hidden != 1 or len(band) == 1
    plain = {(r.year, r.race, r.age_bracket): (r.n, r.pct_women) for r in grad_survey.share_by_group_and_age(spark, path).collect()}
    public = spark.read.parquet(f"{scratch}/protected_release/public").collect()
    assert public and all(plain[r.year, r.race, r.age_bracket] == (r.n, r.pct_women) for r in public)
    assert len(public) == (rows.status == "published").sum()


def test_secondary_cell_is_the_smallest_published_one(spark):
    # Made-up respondents: in one band Asian has too few, and Black and White tie.
    people = [("5", "30", 20), ("4", "30", 20), ("3", "30", 5), ("3", "40", 40), ("5", "40", 40), ("4", "40", 41)]
    rows = [(i, 2019, "F", "1", race, age, "1") for race, age, n in people for i in range(n)]
    df = spark.createDataFrame(rows, "resp_id long, wave int, SEX string, N2OCPRMG string, RACETHM string, AGEGR string, WTSURVY string")
    found = {(r.race, r.age_bracket): r.status for r in grad_survey.protected_cells_of(df).collect()}
    assert found == {("Asian", "25-34"): "small", ("Black", "25-34"): "secondary", ("White", "25-34"): "published",
                     ("Asian", "35-44"): "published", ("Black", "35-44"): "published", ("White", "35-44"): "published"}


def test_last_vintage_is_the_current_state(spark, sf_small):
    vintages = completions.completions_vintages(spark, sf_small).toPandas().sort_values("as_of")
    last = vintages.groupby(["year", "track"]).tail(1)
    now = completions_stream_totals(spark, sf_small).collect()
    assert {(r.year, r.track): (r.CTOTALT, r.CTOTALW, r.pct_women) for r in now} == {
        (r.year, r.track): (r.CTOTALT, r.CTOTALW, r.pct_women) for r in last.itertuples()}


def test_moves_of_a_small_panel(spark, scratch):
    # Made-up panel: 1 stays then leaves, 2 skips a wave, 3 moves to another occupation, 4 stops working.
    rows = [(1, 2019, "1", "1", "2"), (1, 2021, "1", "1", "3"), (1, 2023, "3", None, "3"), (2, 2019, "1", "1", "5"), (2, 2023, "1", "1", "5"),
            (3, 2019, "1", "1", "1"), (3, 2021, " 1 ", None, "1"), (4, 2019, "1", "1", "1"), (4, 2021, None, "1", "1"), (5, 2019, "2", "1", "1")]
    df = spark.createDataFrame([(i, w, f"{w}.csv", "F", "30", s, o, wt) for i, w, s, o, wt in rows],
                               "resp_id long, wave int, source_file string, SEX string, AGEGR string, LFSTAT string, N2OCPRMG string, WTSURVY string")
    df.union(df.limit(1)).write.parquet(f"{scratch}/in/grad_survey.parquet")
    found = sorted(map(tuple, jobs.career_moves_job(spark, f"{scratch}/in", scratch).collect()))
    assert found == [(2019, 2021, "Women", "25-34", 4, 3, 50.0, 25.0, 25.0), (2021, 2023, "Women", "25-34", 1, 1, 0.0, 0.0, 100.0)]
    followed = spark.read.parquet(f"{scratch}/career_moves/followed")
    assert followed.groupBy("resp_id", "year").count().where("count > 1").count() == 0 and followed.count() == 4
