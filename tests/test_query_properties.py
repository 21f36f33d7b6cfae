"""Queries without an exact SQL statement: approximate answers within their
stated error, trend lines against NumPy, reshaped tables against their flat
sources, and the wave load replacing and resuming waves."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import completions, doctorate_survey, grad_survey
from cohortlens.plans.disclosures import share_by_year_pivot_wide


def _salary_groups(odd_dir):
    """Salary rows of the pay-gap analyses, per (wave, sex code), in pandas."""
    doc = pd.read_parquet(os.path.join(odd_dir, "doctorate_survey.parquet"))
    order = {f: i for i, f in enumerate(doctorate_survey.FORMAT_PREFERENCE)}
    chosen = doc.assign(_r=doc.source_format.map(order)).groupby("wave")._r.transform("min")
    doc = doc[doc.source_format.map(order) == chosen]
    rows = doc[(doc.NDGMEMG == 1) & (doc.LFSTAT == 1) & doc.SALARYP.notna() & (doc.SALARYP < 9_999_990)]
    rows = rows[rows.groupby("wave").resp_id.transform("size") >= 50]
    rows = rows[rows.SEX.notna()].assign(w=rows.WTSURVY.fillna(1.0))
    return {(int(k[0]), k[1]): g for k, g in rows.groupby(["wave", "SEX"])}


def _cum_share(group, value):
    total = group.w.sum()
    return group.loc[group.SALARYP <= value, "w"].sum() / total


def test_approx_weighted_pay_gap_is_within_its_rank_error(spark, odd_dir):
    groups = _salary_groups(odd_dir)
    exact = {(r.year, r.sex, r.n): r.median_salary for r in doctorate_survey.weighted_pay_gap(spark, odd_dir).collect()}
    approx = doctorate_survey.approx_weighted_pay_gap(spark, odd_dir).collect()
    assert len(approx) == len(groups)
    for r in approx:
        assert (r.year, r.sex, r.n) in exact
        group = next(g for (y, s), g in groups.items()
                     if y == r.year and ("Women" if s.upper() == "F" else "Men") == r.sex and len(g) == r.n)
        share = _cum_share(group, r.median_salary)
        assert r.median_salary == exact[(r.year, r.sex, r.n)] or 0.5 - 1e-9 <= share <= 0.51 + 1e-9


def test_approx_institutions_within_five_percent(spark, sf_small):
    exact = {(r.year, r.track, r.award_label): r.n_institutions
             for r in completions.institutions_by_track(spark, sf_small).collect()}
    approx = {(r.year, r.track, r.award_label): r.n_institutions
              for r in completions.approx_institutions_by_track(spark, sf_small).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, k


def test_parity_projection_matches_numpy(spark, odd_dir):
    trend = completions.track_trend(spark, odd_dir).where(
        (F.col("award_label") == "Bachelor's") & F.col("pct_women").isNotNull()).toPandas()
    got = {r.track: r for r in completions.parity_projection(spark, odd_dir).collect()}
    want_tracks = {t for t, g in trend.groupby("track") if len(g) >= 3}
    assert set(got) == want_tracks
    for track in want_tracks:
        g = trend[trend.track == track].sort_values("year")
        slope, intercept = np.polyfit(g.year.astype(float), g.pct_women, 1)
        r = got[track]
        assert r.n_points == len(g)
        assert r.slope == pytest.approx(slope, abs=1e-6) and r.intercept == pytest.approx(intercept, rel=1e-6)
        last = g.iloc[-1]
        if slope <= 0 or last.pct_women >= 50:
            assert r.parity_year is None
        else:
            assert r.parity_year == max(int(last.year), int(np.ceil((50 - intercept) / slope)))


def test_wave_load_replaces_a_reloaded_wave_and_keeps_the_others(spark, sf_tiny):
    grad = spark.read.parquet(os.path.join(sf_tiny, "grad_survey.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="cohortlens-waves-"), "waves")
    first = grad_survey.load_waves(grad, path)
    assert first.count() == grad.count()
    # Reloading 2021 with fewer rows replaces that wave only.
    part = grad.where((F.col("wave") == 2021) & (F.col("resp_id") % 2 == 0))
    again = grad_survey.load_waves(part, path)
    assert {r.wave: r["count"] for r in again.groupBy("wave").count().collect()} == {2021: part.count()}
    per_wave = {r.wave: r["count"] for r in spark.read.parquet(path).groupBy("wave").count().collect()}
    expected = {r.wave: r["count"] for r in grad.groupBy("wave").count().collect()}
    expected[2021] = part.count()
    assert per_wave == expected
    # Loading everything again restores every wave exactly once.
    assert grad_survey.load_waves(grad, path).count() == grad.count()


def test_doctorate_delivery_without_optional_answers_uses_defaults(spark, sf_tiny):
    doc = spark.read.parquet(os.path.join(sf_tiny, "doctorate_survey.parquet"))
    lean = doc.drop("PDIX", "TENI", "EMSECDT", "WTSURVY").withColumnRenamed("SEX", "sex")
    post = {(r.year, r.postdoc_status): r.n for r in doctorate_survey.postdoc_share_of(lean).collect()}
    assert post and all(s == "Not in postdoc" for _, s in post)  # no postdoc answer reads as N
    assert doctorate_survey.tenure_funnel_of(lean).count() == 0  # no sector: nobody at a college
    full = {(r.year, r.age_bracket): r.n for r in doctorate_survey.doctorate_share_by_age_of(doc).collect()}
    got = {(r.year, r.age_bracket): r.n for r in doctorate_survey.doctorate_share_by_age_of(lean).collect()}
    assert got == full  # header case is ignored and a missing weight counts as 1


def test_graduate_delivery_without_sex_question_publishes_nothing(spark, sf_tiny):
    grad = spark.read.parquet(os.path.join(sf_tiny, "grad_survey.parquet"))
    no_sex = grad.drop("SEX", "GENDER", "SEX_2023")
    assert grad_survey.share_by_age_of(no_sex).count() == 0
    assert grad_survey.share_by_group_and_age_of(no_sex, group_min=1, cell_min=1).count() == 0
    assert grad_survey.share_by_age_of(grad).count() > 0


@pytest.mark.parametrize("fn,minimum", [
    (doctorate_survey.doctorate_share_by_age, doctorate_survey.BAND_MIN_ROWS),
    (doctorate_survey.doctorate_share_by_group, doctorate_survey.RACE_MIN_ROWS),
    (doctorate_survey.field_comparison, doctorate_survey.FIELD_MIN_ROWS),
    (doctorate_survey.doctorate_share_by_occupation, doctorate_survey.OCCUPATION_MIN_ROWS),
    (grad_survey.share_by_group_and_age, grad_survey.CELL_MIN_ROWS),
])
def test_no_published_cell_is_under_its_threshold(spark, odd_dir, fn, minimum):
    rows = fn(spark, odd_dir).collect()
    assert rows and min(r.n for r in rows) >= minimum
