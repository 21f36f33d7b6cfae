"""Headline numbers of the newest wave of each published survey and labour table.

Each table contributes the rows of its own newest year (the newest year is
taken per table, as waves differ between surveys). The tables underneath are
small group results, so the union and the per-table window run over a few
hundred rows; the raw rows are only scanned by the analyses themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.plans import doctorate_survey, grad_survey, labour_grid
from cohortlens.sources import read_table

# Occupation whose age distribution is reported.
PROFILE_OCCUPATION = "Software Developers"
# Tables of doctorate shares that are reported.
SHARE_TABLES = ["doctorate_share_by_age", "tenure_funnel", "doctorate_share_by_group"]


def _part(source: str, table: str | None, df: DataFrame, label: str, value: str, n: str | None) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.lit(table).alias("table") if table else F.col("table"),
                     F.col("year").cast("int").alias("year"), F.col(label).cast("string").alias("label"),
                     F.col(value).cast("double").alias("value"),
                     (F.col(n).cast("bigint") if n else F.lit(None).cast("bigint")).alias("n"))


def key_findings_of(grad: DataFrame, doc: DataFrame, grid: DataFrame) -> DataFrame:
    """Long table (source, table, year, label, value, n) of the newest year of:
    the graduate share of women by age band; the doctorate share by age band,
    weighted median salary by sex (and the women-to-men ratio as its own
    row), share by tenure stage and share by race; and the headcount by age
    band of software developers. Values are as published by each table."""
    prep = doctorate_survey.prepared_of(doc)
    shares = doctorate_survey.share_cells_from_prepared(prep).where(F.col("table").isin(*SHARE_TABLES))
    # The salaries of a wave, a few rows, and then their ratio.
    salaries = F.collect_list(F.struct(F.lit("weighted_pay_gap").alias("table"), F.col("sex").alias("label"),
                                       F.col("median_salary").cast("double").alias("value"), F.col("n").cast("bigint").alias("n")))
    ratio = F.struct(F.lit("salary_ratio").alias("table"), F.lit("Women / Men").alias("label"),
                     F.max("salary_ratio").alias("value"), F.lit(None).cast("bigint").alias("n"))
    gap = doctorate_survey.pay_gap_from_prepared(prep).groupBy("year").agg(
        F.concat(salaries, F.array(ratio)).alias("rows"))
    gap = gap.select("year", F.inline("rows")).where("table <> 'salary_ratio' or value is not null")
    ages = labour_grid.occupation_by_age_of(grid).where(
        (F.col("occupation") == PROFILE_OCCUPATION) & (F.col("age_bracket") != "total"))
    parts = [
        _part("graduate", "share_by_age", grad_survey.share_by_age_of(grad), "age_bracket", "pct_women",
              "total_n"),
        _part("doctorate", None, shares, "label", "pct_women", "n"),
        _part("doctorate", None, gap, "label", "value", "n"),
        _part("labour", "software_developers_by_age", ages, "age_bracket", "count_k", None),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    newest = F.max("year").over(Window.partitionBy("table"))
    return rows.withColumn("_newest", newest).where(F.col("year") == F.col("_newest")).drop("_newest")


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_findings_of(read_table(spark, data_dir, grad_survey.TABLE),
                           read_table(spark, data_dir, doctorate_survey.TABLE),
                           read_table(spark, data_dir, labour_grid.TABLE))
