"""Intermediate tables in the session's shared folder, and bounded tables on the driver."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import work_dir

_FOLDERS: set[str] = set()


def new_folder(df: DataFrame, name: str) -> str:
    """A path for a table of this run below the shared checkpoint folder."""
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    _FOLDERS.add(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run got from ``new_folder`` and no longer needs."""
    if path not in _FOLDERS:
        raise ValueError(f"{path} was not made by this run")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    _FOLDERS.discard(path)


def stored(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps
    neither recompute it nor depend on executors that may be lost."""
    path = new_folder(df, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slot_table(counts: DataFrame, slots: int, columns: list[str]) -> list[np.ndarray]:
    """Dense arrays of the summed ``columns`` by ``slot``. At most ``slots`` rows
    reach the driver, whatever the input."""
    rows = counts.groupBy("slot").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    at = rows.column("slot").to_numpy()
    out = []
    for name in columns:
        dense = np.zeros(slots)
        dense[at] = rows.column(name).to_numpy()
        out.append(dense)
    return out
