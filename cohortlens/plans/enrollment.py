"""Graduate enrolment: one wide row per institution, field and year with a
count column per degree level, time status, sex and race (``*_v``).

Waves are stacked by column name, the year is filled from the file name
where the column is empty, and all count columns are summed per field and
year in a single aggregate (one partial sum per column inside each task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import lookup, share_pct
from cohortlens.operators.trends import first_last_change
from cohortlens.sources import read_table

TABLE = "enrollment_wide"

# Field codes and labels; other codes are Other.
FIELD_LABELS = {106: "Computer science", 118: "Computer engineering", 119: "Electrical engineering",
                712: "Mathematics", 723: "Statistics", 803: "Chemistry", 804: "Physics",
                102: "Biochemistry", 410: "Psychology", 414: "Sociology"}
COMPUTING_FIELDS = [106, 118, 119]
# Shares of women: output name, women column, total column.
SHARES = [
    ("pct_women_all_grad", "ft_wmen_all_races_v", "ft_tot_all_races_v"),
    ("pct_women_masters", "ma_ft_wmen_all_races_v", "ma_ft_tot_all_races_v"),
    ("pct_women_doctoral", "dr_ft_wmen_all_races_v", "dr_ft_tot_all_races_v"),
    ("pct_women_first_time", "ft_frst_wmen_all_races_v", "ft_frst_tot_all_races_v"),
]
RACE_BREAKDOWN = ["ft_wmen_black_v", "ft_wmen_indian_v", "ft_wmen_asian_v", "ft_wmen_pacific_v",
                  "ft_wmen_white_v", "ft_wmen_hisp_v", "ft_wmen_multi_v"]
LEAD_COLUMNS = ["gss_code", "year", "n_institutions", "ft_wmen_all_races_v", "ft_tot_all_races_v",
                *[s[0] for s in SHARES], "field_label"]


def count_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.endswith("_v")]


def with_year(df: DataFrame) -> DataFrame:
    """The year column, else the four digits in the delivered file name."""
    from_name = F.regexp_extract("source_file", r"(\d{4})", 1).try_cast("int")
    year = F.coalesce(F.col("year").cast("int"), from_name) if "year" in df.columns else from_name
    return df.withColumn("year", year)


def enrollment_by_field_of(wide: DataFrame) -> DataFrame:
    """Per field and year: every count column summed (0 when all null), the
    number of rows with an institution id and four shares of women."""
    measures = count_columns(wide)
    rows = with_year(wide).where(F.col("gss_code").isNotNull())
    sums = rows.groupBy("gss_code", "year").agg(
        F.count("institution_id").alias("n_institutions"),
        *[F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in measures])
    shares = [share_pct(w, t, positive_only=False).alias(name) if w in measures and t in measures
              else F.lit(None).cast("double").alias(name) for name, w, t in SHARES]
    out = sums.select("*", *shares, lookup(F.col("gss_code"), FIELD_LABELS, "Other").alias("field_label"))
    lead = [F.col("gss_code").cast("int"), F.col("year").cast("int"), F.col("n_institutions").cast("bigint")]
    lead += [F.col(c) if c in measures else F.lit(0.0).alias(c) for c in LEAD_COLUMNS[3:5]]
    lead += [F.col(c) for c in LEAD_COLUMNS[5:]]
    rest = [c for c in measures if c not in LEAD_COLUMNS]
    return out.select(*lead, *rest)


def enrollment_subset_of(wide: DataFrame) -> DataFrame:
    """Race breakdown of full-time women in the computing fields per year.
    The multiracial column is taken as named; a wave that reports only the
    non-Hispanic multiracial column shows 0 here."""
    by_field = enrollment_by_field_of(wide).where(F.col("gss_code").isin(*COMPUTING_FIELDS))
    cols = [F.col(c) if c in by_field.columns else F.lit(0.0).alias(c) for c in RACE_BREAKDOWN]
    return by_field.select("gss_code", "field_label", "year", "n_institutions", *cols, "ft_tot_all_races_v")


def change_measure(wide: DataFrame) -> str:
    """The share followed by ``enrollment_change_of``: the doctoral share, or
    the all-graduate share when the deliveries have no doctoral counts."""
    columns = {name: (women, total) for name, women, total in SHARES}["pct_women_doctoral"]
    return "pct_women_doctoral" if all(c in wide.columns for c in columns) else "pct_women_all_grad"


def enrollment_change_of(wide: DataFrame) -> DataFrame:
    """Per computing field, the change in the doctoral share of women from the
    first to the last year with a value (the all-graduate share when the
    doctoral columns are not delivered at all)."""
    by_field = enrollment_by_field_of(wide).where(F.col("gss_code").isin(*COMPUTING_FIELDS))
    out = first_last_change(by_field, ["gss_code", "field_label"], "year", change_measure(wide))
    return out.select("gss_code", "field_label", "first_year", "first_value", "last_year",
                      "last_value", "change_pp")


def enrollment_column_drift_of(wide: DataFrame) -> DataFrame:
    """Per wave, count columns that are null in every row (renamed or absent
    measures), with the wave's row count. One aggregate of non-null counts."""
    measures = count_columns(wide)
    counts = with_year(wide).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(c) for c in measures])
    long = counts.select("year", "n_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nn")) for c in measures])).alias("m"))
    return long.where(F.col("m.nn") == 0).select(F.col("year").cast("int"), "m.column_name",
                                                 F.col("n_rows").cast("bigint"))


def enrollment_postdoc_share_of(wide: DataFrame) -> DataFrame:
    """Share of women among postdocs per field and year. Missing cells add nothing
    to the sums, so a share can exceed 100."""
    women, total = "pd_wmen_all_races_v", "pd_tot_all_races_v"
    sums = enrollment_by_field_of(wide.select("gss_code", "year", "source_file", "institution_id", women, total))
    return sums.select("gss_code", "year", "field_label", women, total,
                       share_pct(women, total, positive_only=False).alias("pct_women_postdoc"))


# ---- table-reading entry points -------------------------------------------

def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def enrollment_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment_by_field_of(_wide(spark, data_dir))


def enrollment_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment_subset_of(_wide(spark, data_dir))


def enrollment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment_change_of(_wide(spark, data_dir))


def enrollment_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment_column_drift_of(_wide(spark, data_dir))


def enrollment_postdoc_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment_postdoc_share_of(_wide(spark, data_dir))
