"""Company workforce disclosures: yearly published shares of women overall and
in technical roles, with a reporting status.

Statuses are trimmed and lower-cased before use. The per-company results are
single aggregations with conditional ``max_by``/``min`` terms, so the table
is read once and shuffled once by company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import strip_edges
from cohortlens.operators.reshape import mean_pivot
from cohortlens.sources import read_table

TABLE = "company_disclosures"
REPORTED = "reported"
STILL_REPORTING = "still_reporting"
STATUS_YEAR = 2025
MEASURES = [("technical", "women_technical_pct"), ("overall", "women_overall_pct")]


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.lower(strip_edges(F.col("reporting_status"))))


def reported_series_of(disc: DataFrame) -> DataFrame:
    """Published points per company and measure whose status is reported."""
    d = with_status(disc).where(F.col("status") == REPORTED)
    long = d.select("company", "year", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(c).alias("value")) for m, c in MEASURES])).alias("p"))
    return long.select("company", "p.measure", F.col("year").cast("int"), "p.value") \
        .where(F.col("value").isNotNull())


def _latest(value: str):
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col("year")))


def reporting_status_of(disc: DataFrame) -> DataFrame:
    """Per company: 2025 status, last known values, the last reported row and
    the first later year that is not reported."""
    d = with_status(disc)
    is_rep = F.col("status") == REPORTED
    d = d.withColumn("_last_rep", F.max(F.when(is_rep, F.col("year"))).over(Window.partitionBy("company")))
    y2025 = F.col("year") == STATUS_YEAR
    out = d.groupBy("company").agg(
        F.max(F.when(y2025, F.col("status"))).alias("_s2025"),
        _latest("women_overall_pct").alias("last_overall"),
        _latest("women_technical_pct").alias("last_technical"),
        F.max(F.when(is_rep, F.col("year"))).alias("last_reported_year"),
        F.max_by(F.struct("women_overall_pct", "women_technical_pct"),
                 F.when(is_rep, F.col("year"))).alias("_rep"),
        F.min(F.when(~is_rep & (F.col("year") > F.col("_last_rep")), F.col("year"))).alias("first_gap_year"),
        F.max(F.when(y2025 & ~is_rep, F.col("women_technical_pct"))).alias("_own_2025"))
    status = F.when(F.col("_s2025") == STILL_REPORTING, F.lit("Continuing")).otherwise(F.lit("Stopped"))
    return out.select(
        "company", status.alias("status_2025"), "last_overall", "last_technical",
        F.col("last_reported_year").cast("int"),
        F.col("_rep.women_overall_pct").alias("last_reported_overall"),
        F.col("_rep.women_technical_pct").alias("last_reported_technical"),
        F.col("first_gap_year").cast("int"),
        F.coalesce(F.col("_own_2025"), F.col("_rep.women_technical_pct")).alias("carried_technical_2025"))


def disclosure_gap_lengths_of(disc: DataFrame) -> DataFrame:
    """Per company, how long it has gone without reporting: the last year
    with status reported, the company's last year in the table, the number of
    rows after the last reported year (none of them reported) and the span in
    calendar years between the two (0 when the last year is reported). A
    company that never reported has no last reported year and no span; all
    its rows count as unreported.

    The window runs per company over at most one row per company and year.
    """
    d = with_status(disc)
    is_rep = F.col("status") == REPORTED
    d = d.withColumn("_last_rep", F.max(F.when(is_rep, F.col("year"))).over(Window.partitionBy("company")))
    after = F.col("_last_rep").isNull() | (F.col("year") > F.col("_last_rep"))
    out = d.groupBy("company").agg(
        F.max("_last_rep").alias("last_reported_year"), F.max("year").alias("last_year"),
        F.count_if(after).alias("unreported_rows"))
    return out.select("company", F.col("last_reported_year").cast("int"), F.col("last_year").cast("int"),
                      F.col("unreported_rows").cast("bigint"),
                      (F.col("last_year") - F.col("last_reported_year")).cast("int").alias("years_without_report"))


def companies_by_status_of(disc: DataFrame) -> DataFrame:
    """Number of companies continuing and stopped in 2025."""
    return reporting_status_of(disc).groupBy("status_2025").agg(F.count(F.lit(1)).alias("n_companies"))


def share_by_year_pivot_wide_of(disc: DataFrame) -> DataFrame:
    """Company by year table of the technical share, one column per year,
    duplicates averaged."""
    return mean_pivot(disc, ["company"], "year", "women_technical_pct")


def company_disclosures_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The disclosure table from its delivered CSV file (header row; company,
    year, the two published shares, status and source). Values are parsed
    behind pattern checks, so a malformed share becomes null instead of
    failing the read; statuses stay as delivered."""
    from cohortlens.functions import number, whole_number

    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    return raw.select(
        "company", whole_number("year").alias("year"),
        number("women_overall_pct").alias("women_overall_pct"),
        number("women_technical_pct").alias("women_technical_pct"),
        "reporting_status", "source")


# ---- table-reading entry points -------------------------------------------

def _disc(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def reported_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reported_series_of(_disc(spark, data_dir))


def reporting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_status_of(_disc(spark, data_dir))


def disclosure_gap_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return disclosure_gap_lengths_of(_disc(spark, data_dir))


def companies_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_by_status_of(_disc(spark, data_dir))


def share_by_year_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_by_year_pivot_wide_of(_disc(spark, data_dir))
