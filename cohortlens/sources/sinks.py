"""Writers for published tables and documents.

Every writer replaces its own target folder and returns the path. A Parquet table
is computed in full before the old one is touched, so a failing query leaves the
old table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import work_dir


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), whole: bool = False) -> str:
    """Write a table as Parquet; with ``partition_by`` one folder per value.

    Only the partitions present in ``df`` are replaced, unless ``whole`` asks for
    the whole table to be. A table that is replaced as a whole is first written to
    the shared work folder, and that copy is deleted once the table is complete. After a stop
    in between, the copy is what is left of it.
    """
    if partition_by and not whole:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
        return path
    spark = df.sparkSession
    staged = f"{work_dir(spark)}/staged-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(staged)
    (spark.read.schema(df.schema).parquet(staged).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path))
    place = spark._jvm.org.apache.hadoop.fs.Path(staged)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a small published table as CSV with a header; nulls are empty.

    ``single_file`` coalesces to one part file, which is only meant for the
    small summary tables that the analyses publish.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("nullValue", "") \
        .option("emptyValue", "").csv(path)
    return path


def write_json_document(df: DataFrame, path: str) -> str:
    """Write each row as one JSON object per line, keeping null fields."""
    doc = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)
    return path
