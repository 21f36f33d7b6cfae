"""Labour totals and the graduate survey together: headcounts that meet the totals of the one and
follow the pattern of the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import lookup
from cohortlens.operators.calibrate import column_ratio, first_column
from cohortlens.operators.estimates import exact_weight
from cohortlens.plans import grad_survey, labour_grid
from cohortlens.sources import read_table

#: The survey's age band for each band of the labour sheets.
SURVEY_BANDS = dict(zip(labour_grid.BANDS, [grad_survey.BAND_ORDER[0], *grad_survey.BAND_ORDER]))
#: An occupation that holds the others.
OVERLAPPING = "CS & Math (all)"


def calibrated_headcount_of(grid: DataFrame, grad: DataFrame) -> DataFrame:
    """Women and men (thousands) in tech occupations per year and age band.

    The labour sheets give the headcount of each band and the women of all bands; the survey gives how women and men
    spread over the bands. The survey's weights are scaled by one factor for each band and one for each sex, so that all labour
    totals are met. Years that lack a source, or in which a total or one of the survey's
    cells isn't above 0, have no rows.
    """
    labour = labour_grid.allocated_headcount_of(grid).where(
        F.col("women_count_k_approx").isNotNull() & (F.col("occupation") != OVERLAPPING)).select(
        "year", "count_k", "women_count_k_approx", lookup(F.col("age_bracket"), SURVEY_BANDS).alias("age_bracket")
    ).where(F.col("age_bracket").isNotNull())
    labour = labour.groupBy("year", "age_bracket").agg(F.sum("count_k").alias("total"), F.sum("women_count_k_approx").alias("women"))
    people = grad_survey.grad_respondents_harmonised_of(grad).where(
        (F.col("occupation") == grad_survey.COMPUTING_OCCUPATION) & F.col("sex").isNotNull())
    weight = lambda sex: F.sum(F.when(F.col("sex") == sex, exact_weight("weight"))).cast("double")
    people = people.groupBy("year", "age_bracket").agg(weight("F").alias("a"), weight("M").alias("b"))
    tables = labour.join(people, ["year", "age_bracket"]).groupBy("year").agg(
        F.sort_array(F.collect_list(F.struct("age_bracket", "a", "b", "total"))).alias("cells"), F.sum("women").alias("women"), F.sum("total").alias("all"))
    whole = (F.size("cells") == len(grad_survey.BAND_ORDER)) & F.forall("cells", lambda c: F.coalesce(
        F.least(c["a"], c["b"], c["total"]) > 0, F.lit(False)) & c["a"].isNotNull() & c["b"].isNotNull())
    fitted = tables.where(whole & (F.col("women") > 0) & (F.col("women") < F.col("all"))).withColumn("ratio", column_ratio("cells", "women"))
    rows = fitted.select("year", "ratio", F.explode("cells").alias("c"))
    return rows.select(F.col("year").cast("int"), "c.age_bracket", first_column(F.col("c"), F.col("ratio")).alias("women_k"), "c.total").select(
        "year", "age_bracket", "women_k", (F.col("total") - F.col("women_k")).alias("men_k"),
        (F.lit(100.0) * F.col("women_k") / F.col("total")).alias("pct_women"))


def calibrated_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrated_headcount_of(read_table(spark, data_dir, labour_grid.TABLE), read_table(spark, data_dir, grad_survey.TABLE))
