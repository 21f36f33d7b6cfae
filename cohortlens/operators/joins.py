"""Joins against a side that is expected to be small, with its size checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import work_dir

# Rows up to which a checked side is broadcast. A side of group results with
# a few numeric columns stays well under the broadcast memory limit.
MAX_BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS, rows_at_most: int | None = None,
               null_safe: bool = False, bounded: bool = False) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it has at
    most ``max_rows`` rows.

    ``small`` is materialised once with a reliable checkpoint in the shared
    checkpoint folder (so a lost executor does not recompute it, and its rows
    are counted without running its plan twice). Under the limit every task
    of ``big`` probes a broadcast copy and ``big`` is never shuffled; above it
    both sides are joined by shuffle, which adaptive execution may still turn
    into a broadcast or split when skewed.

    A caller that has already materialised ``small`` (or a table it was
    filtered from) passes the row count as ``rows_at_most``; one whose side is
    bounded by construction (a few rows per wave, say) passes ``bounded`` and
    the side is broadcast without a check. With ``null_safe`` a null key
    matches a null key (as in a grouping), so groups with null keys are not
    lost.
    """
    rows = 0 if bounded else rows_at_most
    if rows is None:
        small, rows = materialize(small)
    on = list(on)
    if null_safe:
        renamed = {k: f"_small_{k}" for k in on}
        small = small.select(*[F.col(c).alias(renamed.get(c, c)) for c in small.columns])
    side = F.broadcast(small) if rows <= max_rows else small
    if not null_safe:
        return big.join(side, on, how)
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in on]
    joined = big.join(side, cond, how)
    return joined if how in ("left_semi", "semi", "left_anti", "anti") else joined.drop(*renamed.values())


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` into the shared checkpoint folder and count its rows.
    Meant for small intermediate results that several branches reuse."""
    work_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    return df, df.count()
