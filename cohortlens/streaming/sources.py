"""Streaming readers over delivered Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import input_tag, work_dir
from cohortlens.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``<data_dir>/<name>.parquet``.

    A folder of part files is streamed as it is (new files are new
    deliveries); a single file is picked out of its folder with a file-name
    filter. The schema comes from the current files, as streaming sources
    need one up front.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, if there is none yet, in the file system that Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(place)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder in the file system that Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


def stream_home(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of a streaming job's checkpoint and tables for one input folder."""
    return f"{work_dir(spark)}/streams/{job}/{input_tag(data_dir)}"
