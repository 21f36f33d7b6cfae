"""Nested chart documents and series tables built from the published tables.

Each document is one row of arrays and maps with fixed category orders and
an explicit null policy. The heavy work (the tables underneath) is
distributed; the final nesting aggregates a few hundred small rows into the
single document row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import round_half_even, strip_edges
from cohortlens.operators.joins import materialize
from cohortlens.operators.reshape import (
    by_order_field,
    expand_per_key,
    mean_pivot,
    ordered_array,
    rounded_or_zero,
)
from cohortlens.plans import completions, disclosures, grad_survey, labour_grid
from cohortlens.sources import read_table

# Occupations and tracks shown in the charts, in display order.
CHART_OCCUPATIONS = ["Software Developers", "CS & Math (all)", "Computer Systems Analysts",
                     "Database Administrators", "Information Security Analysts",
                     "Computer Programmers", "Network & Systems Admins"]
CHART_TRACKS = ["Computer Science", "Cybersecurity", "Computer Engineering",
                "Electrical Engineering", "Information & Data Science", "IT & General Computing"]


def _sorted_years(df: DataFrame, col: str = "year") -> Column:
    return F.sort_array(F.collect_set(F.col(col).cast("int")))


def _literal_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _ordered_map(key: Column, value: Column, order: Column) -> Column:
    """Aggregate: a map from ``key`` to ``value`` whose entries follow ``order``."""
    entries = by_order_field(F.collect_list(F.struct(order.alias("o"), key.alias("k"), value.alias("v"))))
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e.getField("k"), e.getField("v"))))


def age_profile_document_of(grid: DataFrame) -> DataFrame:
    """Occupation, then year (as text), to the seven estimated counts of women
    in band order; missing values are 0."""
    values = labour_grid.first_row_counts(grid)
    years = labour_grid.allocated_headcount_of(grid).select("year").distinct()
    dense = expand_per_key(years, "occupation", "occ_ord", CHART_OCCUPATIONS)
    dense = expand_per_key(dense, "age_bracket", "band_ord", labour_grid.BANDS)
    cells = dense.join(values, ["year", "occupation", "age_bracket"], "left") \
        .withColumn("v", rounded_or_zero(F.col("women_count_k_approx"), 1))
    per_year = cells.groupBy("occupation", "occ_ord", "year").agg(
        ordered_array(F.col("v"), F.col("band_ord")).alias("values"))
    per_occ = per_year.groupBy("occupation", "occ_ord").agg(
        _ordered_map(F.col("year").cast("string"), F.col("values"), F.col("year")).alias("by_year"))
    data = per_occ.agg(_ordered_map(F.col("occupation"), F.col("by_year"), F.col("occ_ord")).alias("data"))
    all_years = years.agg(_sorted_years(years).alias("years"))
    return _one_row(all_years, data).select(
        "years", _literal_array(labour_grid.BAND_LABELS).alias("age_labels"),
        _literal_array(CHART_OCCUPATIONS).alias("occupations"),
        F.coalesce(F.col("data"), F.create_map().cast("map<string,map<string,array<double>>>")).alias("data"))


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side (joined on a constant key)."""
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")


def share_matrix_document_of(grad: DataFrame, waves=grad_survey.MATRIX_WAVES) -> DataFrame:
    """Wave (as text) to 6 x 6 arrays of share and count, rows by race and
    columns by band; suppressed or absent cells stay null."""
    m = grad_survey.share_matrix_of(grad, waves)
    rows = m.groupBy("year", "race", "race_ord").agg(
        ordered_array(F.col("pct_women"), F.col("band_ord")).alias("pct_row"),
        ordered_array(F.col("n"), F.col("band_ord")).alias("n_row"))
    per_year = rows.groupBy("year").agg(
        ordered_array(F.col("pct_row"), F.col("race_ord")).alias("pct"),
        ordered_array(F.col("n_row"), F.col("race_ord")).alias("n"))
    data = per_year.agg(_ordered_map(F.col("year").cast("string"),
                                     F.struct("pct", "n"), F.col("year")).alias("data"))
    return data.select(
        F.array(*[F.lit(int(y)) for y in waves]).alias("years"),
        _literal_array(grad_survey.BAND_ORDER).alias("age_labels"),
        _literal_array(grad_survey.MATRIX_RACES).alias("race_labels"),
        F.col("data").cast("map<string,struct<pct:array<array<double>>,n:array<array<bigint>>>>"))


def reporting_document_of(disc: DataFrame) -> DataFrame:
    """Company to parallel arrays of years, technical and overall shares (one
    decimal, nulls kept) and trimmed statuses, in year order."""
    per_company = disc.groupBy("company").agg(
        ordered_array(F.col("year").cast("int"), F.col("year")).alias("years"),
        ordered_array(round_half_even(F.col("women_technical_pct"), 1), F.col("year")).alias("technical"),
        ordered_array(round_half_even(F.col("women_overall_pct"), 1), F.col("year")).alias("overall"),
        ordered_array(strip_edges(F.col("reporting_status")), F.col("year")).alias("status"))
    return per_company.agg(
        F.sort_array(F.collect_list("company")).alias("companies"),
        _ordered_map(F.col("company"), F.struct("years", "technical", "overall", "status"),
                     F.col("company")).alias("data"))


def track_trend_document_of(raw: DataFrame) -> DataFrame:
    """Track, then degree, to year-ordered shares of women; a pair without
    rows gives two empty arrays."""
    series = completions.track_trend_of(raw).groupBy("track", "award_label").agg(
        ordered_array(F.col("year").cast("int"), F.col("year")).alias("years"),
        ordered_array(F.col("pct_women"), F.col("year")).alias("values"))
    # One row with every series, a few dozen, from which the document is laid out.
    row = series.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("years")))).alias("all_years"),
                     F.collect_list(F.struct("track", "award_label", "years", "values")).alias("series"))
    pairs = expand_per_key(expand_per_key(row, "track", "t_ord", CHART_TRACKS),
                           "award_label", "d_ord", completions.DEGREE_ORDER)
    found = F.get(F.filter("series", lambda s: (s["track"] == F.col("track"))
                           & (s["award_label"] == F.col("award_label"))), F.lit(0))
    cells = pairs.withColumn("f", found).select(
        "all_years", "track", "t_ord", "award_label", "d_ord",
        F.struct(F.coalesce(F.col("f.years"), F.array().cast("array<int>")).alias("years"),
                 F.coalesce(F.col("f.values"), F.array().cast("array<double>")).alias("values")).alias("s"))
    per_track = cells.groupBy("all_years", "track", "t_ord").agg(
        _ordered_map(F.col("award_label"), F.col("s"), F.col("d_ord")).alias("by_degree"))
    data = per_track.groupBy(F.col("all_years").alias("years")).agg(
        _ordered_map(F.col("track"), F.col("by_degree"), F.col("t_ord")).alias("data"))
    return data.select(
        "years", _literal_array(CHART_TRACKS).alias("tracks"),
        _literal_array(completions.DEGREE_ORDER).alias("degrees"), "data")


def selected_series_of(raw: DataFrame, grid: DataFrame) -> DataFrame:
    """Year-ordered share series for the chart tracks (bachelor's) and the
    chart occupations; null values are kept."""
    tracks = completions.track_trend_of(raw).where(
        (F.col("award_label") == completions.AWARD_LABELS[completions.BACHELORS])
        & F.col("track").isin(*CHART_TRACKS)).select(
        F.lit("track").alias("kind"), F.col("track").alias("series"), "year", F.col("pct_women").alias("value"))
    occs = labour_grid.occupation_share_of(grid).where(F.col("occupation").isin(*CHART_OCCUPATIONS)).select(
        F.lit("occupation").alias("kind"), F.col("occupation").alias("series"), "year",
        F.col("pct_women").alias("value"))
    return tracks.unionByName(occs)


def share_by_year_pivot_of(raw: DataFrame, grid: DataFrame) -> DataFrame:
    """Series by year tables of the share of women, one column per year:
    occupations from the by-sex sheets and bachelor's tracks; duplicates
    within a cell are averaged. The small share tables are stored first, as a
    pivot reads its input twice."""
    occupations, _ = materialize(labour_grid.occupation_share_of(grid).select(
        F.col("occupation").alias("series"), "year", "pct_women"))
    tracks, _ = materialize(completions.bachelors_by_track_of(raw).select(
        F.col("track").alias("series"), "year", "pct_women"))
    occ = mean_pivot(occupations, ["series"], "year", "pct_women").withColumn("kind", F.lit("occupation"))
    trk = mean_pivot(tracks, ["series"], "year", "pct_women").withColumn("kind", F.lit("track"))
    out = occ.unionByName(trk, allowMissingColumns=True)
    years = sorted(c for c in out.columns if c not in ("kind", "series"))
    return out.select("kind", "series", *years)


# ---- table-reading entry points -------------------------------------------

def age_profile_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_profile_document_of(read_table(spark, data_dir, labour_grid.TABLE))


def share_matrix_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_matrix_document_of(read_table(spark, data_dir, grad_survey.TABLE))


def reporting_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_document_of(read_table(spark, data_dir, disclosures.TABLE))


def track_trend_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_trend_document_of(read_table(spark, data_dir, completions.TABLE))


def selected_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return selected_series_of(read_table(spark, data_dir, completions.TABLE),
                              read_table(spark, data_dir, labour_grid.TABLE))


def share_by_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_by_year_pivot_of(read_table(spark, data_dir, completions.TABLE),
                                  read_table(spark, data_dir, labour_grid.TABLE))
