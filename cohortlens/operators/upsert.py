"""Current-state merges: the latest delivery of each key replaces earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is largest by ``order`` (nulls lowest),
    then by the remaining columns, so ties and exact repeats resolve the same
    way on every run.

    Written as a ``max`` over a struct rather than a ranking window: the
    aggregate combines rows inside each task before the shuffle, so a key
    holding a large share of the rows never lands whole in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]) \
        .select(*df.columns)


def merge_latest(current: DataFrame, incoming: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Merge new deliveries into a current-state table. Rerunning with the same
    or older deliveries returns the same table."""
    return latest_per_key(current.unionByName(incoming.select(*current.columns)), keys, order)
