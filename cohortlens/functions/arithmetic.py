"""Rounding, shares and change labels with the numeric rules of the tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.cleaning import as_column


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Round half to even on the scaled value: ``rint(x * 10^d) / 10^d``.

    This is the rule of NumPy's ``round``; Spark's ``round`` rounds half up
    and ``bround`` works on the exact decimal expansion, and both disagree with
    it on some ties.
    """
    scale = float(10 ** digits)
    return F.rint(as_column(c).cast("double") * F.lit(scale)) / F.lit(scale)


def share_pct(num: Column | str, den: Column | str, digits: int | None = 1,
              positive_only: bool = True) -> Column:
    """Percentage ``100 * num / den``, rounded half to even.

    The result is null when the denominator is not positive (or, with
    ``positive_only=False``, when it is zero) instead of raising or giving
    infinity.
    """
    n = as_column(num).cast("double")
    d = as_column(den).cast("double")
    guard = d > 0 if positive_only else d != 0
    value = F.lit(100.0) * n / d
    if digits is not None:
        value = round_half_even(value, digits)
    return F.when(guard, value)


def complement(c: Column | str, whole: float = 100.0, digits: int | None = 1) -> Column:
    """``whole - c`` (the other group's share), null with its input."""
    value = F.lit(float(whole)) - as_column(c)
    return round_half_even(value, digits) if digits is not None else value


def change_class(change: Column | str, tolerance: float = 0.5,
                 worse: str = "v worse", better: str = "^ better",
                 flat: str = "-> flat") -> Column:
    """Label a change: below ``-tolerance`` worse, above ``tolerance`` better."""
    c = as_column(change)
    return (F.when(c < -tolerance, F.lit(worse))
            .when(c > tolerance, F.lit(better))
            .when(c.isNotNull(), F.lit(flat)))
