"""Streaming weighted share of women in computing per wave and age band.

A stateful streaming aggregation keeps, per (wave, band), the row counts and
the exact decimal weight sums in the state store; every trigger republishes
the small result table. Restarting from the checkpoint resumes the sums
without counting any row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import share_pct
from cohortlens.operators.estimates import WEIGHT_SUM_TYPE, exact_weight
from cohortlens.plans import grad_survey
from cohortlens.sources.sinks import write_parquet
from cohortlens.streaming.sources import stream_home, stream_table

JOB = "grad_survey_shares"


def running_sums(stream: DataFrame) -> DataFrame:
    """Running counts and weight sums of computing respondents per wave and band."""
    r = grad_survey.respondents(stream)
    r = r.where((F.col("occ") == grad_survey.COMPUTING_OCCUPATION)
                & (F.col("age_bracket") != grad_survey.UNKNOWN))
    woman = F.coalesce(F.upper(F.col("sex_raw")) == "F", F.lit(False))
    w = exact_weight("w")
    return r.groupBy("year", "age_bracket").agg(
        F.count(F.lit(1)).alias("total_n"),
        F.count_if(woman).alias("women_n"),
        F.sum(w).alias("_wt"),
        F.sum(F.when(woman, w).otherwise(F.lit(0).cast(WEIGHT_SUM_TYPE))).alias("_ww"))


def publish(batch: DataFrame, path: str) -> None:
    out = batch.select("year", "age_bracket", "total_n", "women_n",
                       F.col("_wt").cast("double").alias("total_wt"),
                       share_pct("_ww", "_wt").alias("pct_women"))
    write_parquet(out, path)


def run(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> str:
    home = stream_home(spark, JOB, data_dir)
    sums = running_sums(stream_table(spark, data_dir, grad_survey.TABLE, max_files_per_trigger))
    query = (sums.writeStream.outputMode("complete")
             .foreachBatch(lambda df, bid: publish(df, f"{home}/shares"))
             .option("checkpointLocation", f"{home}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return home


def grad_survey_stream_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share table after streaming every respondent row delivered so far."""
    home = run(spark, data_dir)
    return spark.read.parquet(f"{home}/shares")
