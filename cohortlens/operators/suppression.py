"""Primary small-cell suppression.

Thresholds count unweighted rows. These rules hide thin cells; they are not a
disclosure-control guarantee (totals minus published cells can reveal hidden
counts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import join_small


def min_cell(cells: DataFrame, n: str, k: int) -> DataFrame:
    """Keep cells with at least ``k`` rows."""
    return cells.where(F.col(n) >= k)


def parent_gate(cells: DataFrame, parent_keys: Sequence[str], n: str, k: int) -> DataFrame:
    """Keep the cells of parents whose cells add up to at least ``k`` rows.

    Runs on the aggregated cell table (a window over a few rows per parent),
    so it must be applied before cells are dropped for other reasons.
    """
    total = F.sum(n).over(Window.partitionBy(*parent_keys))
    return cells.withColumn("_parent_n", total).where(F.col("_parent_n") >= k).drop("_parent_n")


def population_gate(rows: DataFrame, wave_keys: Sequence[str], k: int) -> DataFrame:
    """Keep the rows of waves with at least ``k`` rows.

    The waves that pass are one small aggregate (one row per wave), joined
    back to the rows with its size checked, so the rows are not shuffled.
    When the rows are aggregated by wave and group anyway, ``parent_gate`` on
    the aggregate does the same without any join.
    """
    passing = rows.groupBy(*wave_keys).count().where(F.col("count") >= k).select(*wave_keys)
    return join_small(rows, passing, wave_keys, "left_semi")
