"""Column functions on hand-made values, including the awkward ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.functions import (
    change_class,
    cip_family,
    cip_prefix,
    lookup,
    number,
    number_or,
    plain_decimal,
    prefix_track,
    round_half_even,
    share_pct,
    whole_number,
)
from cohortlens.plans import completions, grad_survey


def _col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_plain_decimal_rejects_dashes_blanks_and_separators(spark):
    got = _col(spark, ["–", "-", "", "1,234", "1d", " 12 ", "NaN", "1e3", None, ".5"], plain_decimal)
    assert got == [None, None, None, None, None, 12.0, None, None, None, 0.5]


def test_number_accepts_exponents_but_not_words(spark):
    got = _col(spark, [" 1e3", "NaN", "inf", "L", "", " 86000", "12.50"], number)
    assert got == [1000.0, None, None, None, None, 86000.0, 12.5]


def test_number_or_defaults_junk_to_one(spark):
    assert _col(spark, ["NaN", "", None, "2.5"], lambda c: number_or(c, 1.0)) == [1.0, 1.0, 1.0, 2.5]


def test_whole_number_only_for_integral_values(spark):
    assert _col(spark, ["1", "1.0", "1.5", "L", " 7 "], whole_number) == [1, 1, None, None, 7]


def test_round_half_even_matches_numpy_rule(spark):
    import numpy as np
    values = [0.05, 0.15, 0.25, 0.35, 2.675, -0.25, 12.25, 1.45, 37.5 * 38 / 100]
    got = _col(spark, values, lambda c: round_half_even(c, 1), "double")
    assert got == [float(np.round(v, 1)) for v in values]


def test_allocation_rounding_example(spark):
    df = spark.createDataFrame([(38.0,), (162.0,)], "c double")
    got = [r[0] for r in df.select(round_half_even(F.col("c") * (F.lit(37.5) / 100), 1)).collect()]
    assert got == [14.2, 60.8]


def test_share_pct_guards_zero_and_negative_totals(spark):
    df = spark.createDataFrame([(1, 8), (0, 0), (1, -2), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(share_pct("n", "d")).collect()]
    assert got == [12.5, None, None, None]


def test_change_class_boundaries(spark):
    got = _col(spark, [-0.6, -0.5, 0.5, 0.6, None], change_class, "double")
    assert got == ["v worse", "-> flat", "-> flat", "^ better", None]


def test_programme_code_family_and_prefix(spark):
    codes = ["11.0701", "1.0101", "99", "123.45", "11.1", " 14.0901"]
    assert _col(spark, codes, cip_family) == ["11", "01", "99", "123", "11", "14"]
    assert _col(spark, codes, cip_prefix) == ["11.07", "01.01", "99", "123.45", "11.1", "14.09"]


def test_programme_tracks(spark):
    df = spark.createDataFrame([("11.1003",), ("14.0101",), ("11.1",), ("14",)], "code string")
    track = prefix_track(cip_prefix(F.col("code")), F.col("code"), completions.TRACKS,
                         completions.FAMILY_FALLBACK, completions.DEFAULT_TRACK)
    got = [r[0] for r in df.select(track).collect()]
    assert got == ["Cybersecurity", "Engineering (Other)", "Other Computing", "Engineering (Other)"]


def test_age_band_uses_exact_codes(spark):
    got = _col(spark, ["30", "27", None, "30.0", "nan"],
               lambda c: lookup(whole_number(c), grad_survey.AGE_BANDS, grad_survey.UNKNOWN))
    assert got == ["25-34", "Unknown", "Unknown", "25-34", "Unknown"]


def test_cluster_settings_size_partitions_from_input():
    from cohortlens.session import cluster_settings

    conf = cluster_settings(100 * 1024 ** 4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)
    assert cluster_settings(1024, 16)["spark.sql.shuffle.partitions"] == "32"


def test_wide_rollup_counts_ids_and_sums_all_null_measures_to_zero(spark):
    from cohortlens.plans.enrollment import enrollment_by_field_of

    # Made-up rows for the test: one institution twice and a measure that is always null.
    df = spark.createDataFrame(
        [(7, 106, 2020, "gss2020_Code.xlsx", None, 3.0), (7, 106, 2020, "gss2020_Code.xlsx", None, 4.0),
         (None, 106, 2020, "gss2020_Code.xlsx", None, 1.0)],
        "institution_id bigint, gss_code int, year int, source_file string, "
        "ft_wmen_all_races_v double, ft_tot_all_races_v double")
    r = enrollment_by_field_of(df).collect()[0]
    assert (r.n_institutions, r.ft_wmen_all_races_v, r.ft_tot_all_races_v, r.pct_women_all_grad) == (2, 0.0, 8.0, 0.0)
