"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Tie the neighbours of each node ``u`` to the smallest among them and ``u``:
    those above ``u``, or with ``upward`` false those up to ``u``."""
    if upward:
        ends = links.union(links.select("v", "u"))
    else:
        ends = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = ends.groupBy(F.col("u").alias("center")).agg(F.min("v").alias("m")).withColumn("m", F.least("m", "center"))
    tied = ends.join(least, ends["u"] == least["center"])
    if upward:
        return tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return tied.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        least.select("center", "m")).where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every id in ``links``
    (columns ``u`` and ``v``, in any order and repeated at will).

    Alternates the two star steps until nothing changes, which takes few rounds
    even for long chains. Each round is written to the shared folder.
    """
    edges = stored(links.where("u <> v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = stored(_stars(_stars(edges, upward=True), upward=False), "links")
    least = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return least.union(least.select("component", "component")).distinct()
