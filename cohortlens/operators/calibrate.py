"""Fitting estimates to known totals, and differences between groups at equal characteristics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Halvings of the range that holds the factor between two columns; enough for full double precision.
_STEPS = 60


def column_ratio(cells: Column | str, target: Column | str) -> Column:
    """Natural logarithm of the factor between the two columns of a table that is scaled to known totals.

    ``cells`` is an array with one struct for each row of the table: its entries ``a`` and ``b`` (above 0) and the row's
    ``total``. Scaling rows and columns in turn leads to one factor for each row and column. Once
    the rows meet their totals, only the ratio of the column factors is free, and the sum of the first column grows with it. So
    the ratio at which that sum is ``target`` is found by halving a range that must hold it. The
    target must lie between 0 and the sum of all row totals.
    """
    cells, target = (F.col(c) if isinstance(c, str) else c for c in (cells, target))
    whole = F.reduce(cells, F.lit(0.0), lambda sum_, c: sum_ + c["total"])
    odds = F.log(target / (whole - target))
    lean = F.transform(cells, lambda c: F.log(c["b"] / c["a"]))
    start = F.struct((F.array_min(lean) + odds).alias("low"), (F.array_max(lean) + odds).alias("high"))

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        enough = F.reduce(cells, F.lit(0.0), lambda sum_, c: sum_ + first_column(c, middle)) >= target
        return F.struct(F.when(enough, bounds["low"]).otherwise(middle).alias("low"),
                        F.when(enough, middle).otherwise(bounds["high"]).alias("high"))

    return F.reduce(F.sequence(F.lit(1), F.lit(_STEPS)), start, halve, lambda bounds: (bounds["low"] + bounds["high"]) / 2)


def first_column(cell: Column, ratio: Column) -> Column:
    """The fitted first entry of a row; the second is the rest of the row's total."""
    return cell["total"] / (1 + cell["b"] / cell["a"] * F.exp(-ratio))


def adjusted_difference(rows: DataFrame, keys: Sequence[str], flag: str, value: str, weight: str, factors: Sequence[str],
                        n: str = "n", flagged_n: str = "n_flagged") -> DataFrame:
    """Per group, how much higher ``value`` is where ``flag`` (0 or 1) is set: ``raw`` compares the weighted means,
    ``adjusted`` is the flag's term of a weighted least-squares fit that also has a term for every value of every
    factor. Null is a value of its own. A difference that the rows don't determine is null.

    The fit needs only weighted sums for each pair of terms. Spark adds them up, first for each combination of flag and
    factors, so what reaches the driver is bounded by the code books, not by the number of rows.
    """
    keys = list(keys)
    term = lambda i, f: F.concat(F.lit(f"{i}:"), F.coalesce(F.col(f).cast("string"), F.lit("")), F.when(F.col(f).isNull(), "null").otherwise(""))
    cells = rows.groupBy(*keys, flag, *factors).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w"), F.sum(F.col(weight) * F.col(value)).alias("_wv"))
    terms = F.array_compact(F.array(F.lit(_ALL), F.when(F.col(flag) == 1, _FLAG), *[term(i, f) for i, f in enumerate(factors)]))
    pairs = cells.withColumn("_terms", terms).withColumn("_one", F.explode("_terms")).withColumn("_other", F.explode("_terms"))
    sums = pairs.groupBy(*keys, "_one", "_other").agg(F.sum("_n").alias("_n"), F.sum("_w").alias("_w"), F.sum("_wv").alias("_wv"))
    groups: dict[tuple, list] = {}
    for *key, one, other, count, w, wv in sums.collect():
        groups.setdefault(tuple(key), []).append((one, other, count, w, wv))
    kinds = ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.sparkSession.createDataFrame([(*key, *_differences(g)) for key, g in groups.items()],
                                             f"{kinds}, `{n}` bigint, `{flagged_n}` bigint, raw double, adjusted double")


#: The constant and the flag among the terms; the others start with their factor's number.
_ALL, _FLAG = "all", "flag"


def _differences(sums: list[tuple]) -> tuple[int, int, float | None, float | None]:
    """Row counts and both differences of a group from the sums over its pairs of terms."""
    names = sorted({one for one, *_ in sums} - {_FLAG}, key=lambda name: name != _ALL)
    at = {name: i for i, name in enumerate([*names, _FLAG])}
    weights, values, counts = np.zeros((len(at), len(at))), np.zeros(len(at)), {_FLAG: 0}
    for one, other, count, w, wv in sums:
        weights[at[one], at[other]] = w
        if one == other:
            values[at[one]], counts[one] = wv, count
    if _FLAG not in {one for one, *_ in sums}:
        return counts[_ALL], 0, None, None
    total = weights[0, 0]
    weights, values = weights / total, values / total
    return counts[_ALL], counts[_FLAG], *(_flag_term(weights, values, others) for others in (1, len(names)))


def _flag_term(weights: np.ndarray, values: np.ndarray, others: int) -> float | None:
    """The last term beside the first ``others``: what they don't explain of it, against the values."""
    explained = np.linalg.lstsq(weights[:others, :others], weights[:others, -1], rcond=1e-12)[0]
    own = weights[-1, -1] - explained @ weights[:others, -1]
    return float((values[-1] - explained @ values[:others]) / own) if own > 1e-9 * weights[-1, -1] else None
