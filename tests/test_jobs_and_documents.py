"""Whole jobs publish their tables and can be rerun; documents agree with the
flat tables they nest."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.plans import completions, disclosures, documents, grad_survey, jobs


def test_run_all_jobs_succeeds_and_reruns_identically(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="cohortlens-out-")
    first = jobs.run_all_jobs(spark, sf_tiny, out).collect()
    assert [r.job for r in first] == jobs.JOB_ORDER and all(r.succeeded for r in first)
    for folder in ["labour_grid/occupation_share", "completions/completions_clean",
                   "enrollment/enrollment_by_field", "grad_survey/share_by_age",
                   "doctorate_survey/weighted_pay_gap", "disclosures/reported_series",
                   "chart_documents/track_trend_document"]:
        assert os.path.isdir(os.path.join(out, folder)), folder
    before = spark.read.parquet(f"{out}/completions/completions_by_track").collect()
    jobs.completions_job(spark, sf_tiny, out).collect()
    after = spark.read.parquet(f"{out}/completions/completions_by_track").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_failing_job_does_not_stop_the_others(spark):
    missing = tempfile.mkdtemp(prefix="cohortlens-empty-")
    out = tempfile.mkdtemp(prefix="cohortlens-out-")
    rows = jobs.run_all_jobs(spark, missing, out).collect()
    assert len(rows) == len(jobs.JOB_ORDER) and not any(r.succeeded for r in rows)
    assert jobs.main([missing, out]) == 1


def test_completions_job_returns_national_table(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="cohortlens-out-")
    got = jobs.completions_job(spark, sf_tiny, out)
    want = completions.completions_by_track(spark, sf_tiny)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_share_matrix_document_matches_matrix(spark, sf_small):
    doc = documents.share_matrix_document(spark, sf_small).collect()[0]
    rows = grad_survey.share_matrix(spark, sf_small).collect()
    for r in rows:
        cell = doc.data[str(r.year)]
        assert cell.pct[r.race_ord - 1][r.band_ord - 1] == r.pct_women
        assert cell.n[r.race_ord - 1][r.band_ord - 1] == r.n


def test_track_trend_document_matches_trend(spark, sf_small):
    doc = documents.track_trend_document(spark, sf_small).collect()[0]
    trend = completions.track_trend(spark, sf_small).collect()
    for track in documents.CHART_TRACKS:
        for degree in completions.DEGREE_ORDER:
            pts = sorted((r.year, r.pct_women) for r in trend if r.track == track and r.award_label == degree)
            s = doc.data[track][degree]
            assert list(s.years) == [p[0] for p in pts] and list(s.values) == [p[1] for p in pts]
    assert list(doc.years) == sorted({r.year for r in trend})


def test_reporting_document_keeps_row_order_and_nulls(spark, odd_dir):
    doc = documents.reporting_document(spark, odd_dir).collect()[0]
    raw = spark.read.parquet(os.path.join(odd_dir, "company_disclosures.parquet")).collect()
    assert list(doc.companies) == sorted({r.company for r in raw})
    for company in doc.companies:
        rows = sorted((r for r in raw if r.company == company), key=lambda r: r.year)
        d = doc.data[company]
        assert list(d.years) == [r.year for r in rows]
        assert list(d.status) == [r.reporting_status.strip() for r in rows]
        assert [v is None for v in d.technical] == [r.women_technical_pct is None for r in rows]


def test_reported_series_excludes_unreported_values(spark, odd_dir):
    rows = disclosures.reported_series(spark, odd_dir)
    raw = spark.read.parquet(os.path.join(odd_dir, "company_disclosures.parquet"))
    expected = raw.where(F.lower(F.trim("reporting_status")) == "reported")
    n = expected.where(F.col("women_technical_pct").isNotNull()).count() + \
        expected.where(F.col("women_overall_pct").isNotNull()).count()
    assert rows.count() == n


def test_margins_cover_the_cells_of_each_published_table(spark, sf_small):
    from cohortlens.plans import doctorate_survey as doctorate

    grad, doc = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ["grad_survey", "doctorate_survey"])
    want = [("share_by_age", r.year, r.age_bracket, r.total_n, r.pct_women, r.moe_pp)
            for r in grad_survey.share_by_age_of(grad, moe=True).collect()]
    want += [("share_by_group_and_age", r.year, f"{r.race} | {r.age_bracket}", r.n, r.pct_women, r.moe_pp)
             for r in grad_survey.share_by_group_and_age_of(grad, moe=True).collect()]
    for table, fn, label in [("doctorate_share_by_age", doctorate.doctorate_share_by_age_of, "age_bracket"),
                             ("doctorate_share_by_group", doctorate.doctorate_share_by_group_of, "race"),
                             ("tenure_funnel", doctorate.tenure_funnel_of, "tenure_stage"),
                             ("postdoc_share", doctorate.postdoc_share_of, "postdoc_status"),
                             ("field_comparison", doctorate.field_comparison_of, "field")]:
        want += [(table, r.year, r[label], r.n, r.pct_women, r.moe_pp) for r in fn(doc, moe=True).collect()]
    got = doctorate.margin_of_error_of(grad, doc).collect()
    assert sorted((r.table, r.year, r.cell, r.n, r.pct_women, r.moe_pp) for r in got) == sorted(want)
