"""Named input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of part files).

    Nothing is read until an action runs; the queries select only the
    columns they need, so Spark prunes the scan and pushes filters into it.
    """
    return spark.read.parquet(table_path(data_dir, name))
