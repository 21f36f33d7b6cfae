"""Changes over time, last known values, densified grids and pivots."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.reshape import domain_grid, expand_per_key, mean_pivot, strict_cells
from cohortlens.operators.trends import (
    first_last_change,
    linear_trend,
    peak_flag,
    previous_step,
    two_wave_change,
)
from cohortlens.plans.disclosures import reporting_status_of


def test_two_wave_change_drops_keys_missing_a_wave(spark):
    df = spark.createDataFrame([("a", 2019, 36.9), ("a", 2023, 28.8), ("b", 2019, 10.0), ("c", 2023, 5.0)],
                               "k string, y int, v double")
    out = two_wave_change(df, ["k"], "y", "v", 2019, 2023).collect()
    assert [(r.k, r.change_pp, r.direction) for r in out] == [("a", -8.1, "v worse")]


def test_first_last_change_skips_nulls_and_needs_two_points(spark):
    df = spark.createDataFrame([(1, 2017, None), (1, 2018, 20.0), (1, 2020, 25.5), (2, 2019, 5.0)],
                               "k int, y int, v double")
    out = first_last_change(df, ["k"], "y", "v").collect()
    assert [(r.k, r.first_year, r.last_year, r.change_pp) for r in out] == [(1, 2018, 2020, 5.5)]


def test_previous_step_uses_previous_available_year(spark):
    df = spark.createDataFrame([("t", 2019, 10.0), ("t", 2021, 12.25), ("t", 2022, None)],
                               "k string, year int, v double")
    out = sorted(previous_step(df, ["k"], "year", "v").collect())
    assert [(r.year, r.prev_year, r.change_pp) for r in out] == [(2021, 2019, 2.2), (2022, 2021, None)]


def test_linear_trend_matches_least_squares(spark):
    xs, ys = [2019, 2020, 2021, 2022], [20.0, 22.5, 23.0, 26.0]
    df = spark.createDataFrame([("t", x, y) for x, y in zip(xs, ys)], "k string, x int, y double")
    r = linear_trend(df, ["k"], "x", "y").collect()[0]
    slope, intercept = np.polyfit(xs, ys, 1)
    assert r.slope == pytest.approx(slope) and r.intercept == pytest.approx(intercept)
    reach = (50 - intercept) / slope
    assert r.parity_year == int(np.ceil(reach))
    assert r.avg_annual_change == pytest.approx(2.0)


def test_peak_flag_marks_earliest_of_ties_and_none_when_all_null(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 2, 7.0), (1, 3, 7.0), (2, 1, None), (2, 2, None)],
                               "g int, o int, v double")
    out = {(r.g, r.o): r.is_peak for r in peak_flag(df, ["g"], "o", "v").collect()}
    assert out == {(1, 1): False, (1, 2): True, (1, 3): False, (2, 1): False, (2, 2): False}


def test_domain_grid_and_expansion_have_product_size(spark):
    grid = domain_grid(spark, [("y", None, [2019, 2023]), ("r", "ro", list("abc")), ("b", "bo", list("xyz"))])
    assert grid.count() == 18
    keys = spark.createDataFrame([(1,), (2,)], "k int")
    assert expand_per_key(keys, "band", "ord", list("pqrs")).count() == 8


def test_strict_cells_raise_on_duplicate_positions(spark):
    cells = spark.createDataFrame([(1, "a", 3), (1, "a", 4)], "y int, r string, n long")
    with pytest.raises(Exception):
        strict_cells(cells, ["y", "r"], "n", "duplicate cell").collect()


def test_mean_pivot_averages_duplicates(spark):
    df = spark.createDataFrame([("a", 2020, 1.0), ("a", 2020, 3.0), ("a", 2021, None), ("b", 2021, 5.0)],
                               "k string, y int, v double")
    out = {r.k: (r["2020"], r["2021"]) for r in mean_pivot(df, ["k"], "y", "v").collect()}
    assert out == {"a": (2.0, None), "b": (None, 5.0)}


def test_last_known_and_carried_values(spark):
    # Made-up disclosure rows for one company.
    rows = [("Co", 2023, 40.0, 44.8, "reported"), ("Co", 2024, 41.0, 45.0, "still_reporting"),
            ("Co", 2025, None, None, " Still_Reporting")]
    df = spark.createDataFrame(rows, "company string, year int, women_overall_pct double, "
                                     "women_technical_pct double, reporting_status string")
    r = reporting_status_of(df).collect()[0]
    assert r.last_technical == 45.0 and r.status_2025 == "Continuing"
    assert r.last_reported_year == 2023 and r.first_gap_year == 2024
    assert r.carried_technical_2025 == 44.8


def test_enrollment_change_uses_all_grad_share_without_doctoral_counts(spark):
    from cohortlens.plans.enrollment import enrollment_change_of

    # Made-up enrolment rows for the test, without any doctoral column.
    df = spark.createDataFrame(
        [(1, 106, 2019, "gss2019_Code.xlsx", 30.0, 100.0), (2, 106, None, "gss2021_Code.xlsx", 45.0, 100.0),
         (3, 118, 2019, "gss2019_Code.xlsx", 10.0, 40.0)],
        "institution_id bigint, gss_code int, year int, source_file string, "
        "ft_wmen_all_races_v double, ft_tot_all_races_v double")
    out = enrollment_change_of(df).collect()
    assert [(r.gss_code, r.first_year, r.last_year, r.change_pp) for r in out] == [(106, 2019, 2021, 15.0)]


def test_disclosure_gap_lengths_match_brute_force(spark, odd_dir):
    import os

    import pandas as pd

    from cohortlens.plans import disclosures

    disc = pd.read_parquet(os.path.join(odd_dir, "company_disclosures.parquet"))
    disc["rep"] = disc.reporting_status.str.strip().str.lower() == "reported"
    want = {}
    for company, g in disc.groupby("company"):
        last_rep = int(g[g.rep].year.max()) if g.rep.any() else None
        last = int(g.year.max())
        after = len(g) if last_rep is None else int((g.year > last_rep).sum())
        want[company] = (last_rep, last, after, None if last_rep is None else last - last_rep)
    got = {r.company: (r.last_reported_year, r.last_year, r.unreported_rows, r.years_without_report)
           for r in disclosures.disclosure_gap_lengths(spark, odd_dir).collect()}
    assert want and got == want
