"""Reshaping: dense grids over fixed domains, strict and mean pivots, unpivots
and nested documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import round_half_even


def domain_grid(spark: SparkSession, dims: Sequence[tuple[str, str | None, Sequence]]) -> DataFrame:
    """All combinations of fixed category lists, one column per dimension and
    an optional 1-based ordinal column: ``[(name, ordinal_name, values), ...]``.

    The lists are parameters of a report (a few dozen cells), so the grid is
    built by exploding literal arrays, never by joining data.
    """
    df = spark.range(1).select()
    for name, ord_name, values in dims:
        arr = F.array(*[F.struct(F.lit(v).alias("v"), F.lit(i + 1).alias("o"))
                        for i, v in enumerate(values)])
        df = df.select("*", F.explode(arr).alias("_d")) \
            .select(*[c for c in df.columns], F.col("_d.v").alias(name),
                    *([F.col("_d.o").alias(ord_name)] if ord_name else []))
    return df


def expand_per_key(keys_df: DataFrame, name: str, ord_name: str | None,
                   values: Sequence, labels: Sequence | None = None,
                   label_name: str | None = None) -> DataFrame:
    """Attach every value of a fixed list to every key row (a generator, not a
    join): ``len(values)`` output rows per input row."""
    items = []
    for i, v in enumerate(values):
        fields = [F.lit(v).alias("v"), F.lit(i + 1).alias("o")]
        if labels is not None:
            fields.append(F.lit(labels[i]).alias("l"))
        items.append(F.struct(*fields))
    out = keys_df.select("*", F.explode(F.array(*items)).alias("_d"))
    cols = [c for c in keys_df.columns] + [F.col("_d.v").alias(name)]
    if ord_name:
        cols.append(F.col("_d.o").alias(ord_name))
    if labels is not None and label_name:
        cols.append(F.col("_d.l").alias(label_name))
    return out.select(*cols)


def strict_cells(cells: DataFrame, position: Sequence[str], guarded: str, message: str) -> DataFrame:
    """Fail the query when two rows claim the same position; otherwise return
    the cells unchanged. The check is a window over the (small) cell table."""
    count = F.count(F.lit(1)).over(Window.partitionBy(*position))
    return cells.withColumn(guarded, F.when(count > 1, F.raise_error(F.lit(message)))
                            .otherwise(F.col(guarded)))


def mean_pivot(df: DataFrame, row_keys: Sequence[str], pivot_col: str, value: str,
               pivot_values: Sequence | None = None) -> DataFrame:
    """Row keys by pivot values, each cell the mean of its values (duplicates
    averaged, all-null rows dropped). Listing ``pivot_values`` avoids the
    extra job Spark runs to discover them."""
    grouped = df.groupBy(*row_keys)
    pivoted = grouped.pivot(pivot_col, list(pivot_values) if pivot_values is not None else None)
    out = pivoted.agg(F.avg(value))
    value_cols = [c for c in out.columns if c not in row_keys]
    if value_cols:
        out = out.where(F.greatest(*[F.col(f"`{c}`").isNotNull() for c in value_cols])) \
            if len(value_cols) > 1 else out.where(F.col(f"`{value_cols[0]}`").isNotNull())
    return out


def unpivot_cells(df: DataFrame, ids: Sequence[str], array_col: str, positions: Sequence[tuple[int, str]],
                  name: str, value_name: str) -> DataFrame:
    """One row per listed array position ``(index, label)``; an index beyond
    the array's end gives null (the row is still emitted)."""
    items = [F.struct(F.lit(label).alias("k"), F.try_element_at(F.col(array_col), F.lit(i + 1)).alias("v"))
             for i, label in positions]
    return df.select(*ids, F.explode(F.array(*items)).alias("_kv")) \
        .select(*ids, F.col("_kv.k").alias(name), F.col("_kv.v").alias(value_name))


def by_order_field(entries: Column) -> Column:
    """Sort an array of structs by their ``o`` field only (the other fields
    may be maps, which have no ordering)."""
    return F.array_sort(entries, lambda a, b: F.when(a.getField("o") < b.getField("o"), -1)
                        .when(a.getField("o") > b.getField("o"), 1).otherwise(0))


def ordered_array(value: Column, order: Column) -> Column:
    """Aggregate: the values of a group as an array sorted by ``order`` (nulls
    in the values are kept)."""
    return F.transform(by_order_field(F.collect_list(F.struct(order.alias("o"), value.alias("v")))),
                       lambda x: x.getField("v"))


def rounded_or_zero(c: Column, digits: int = 1) -> Column:
    """A value rounded half to even, with missing values as 0 (the null policy
    of documents that chart counts)."""
    return F.coalesce(round_half_even(c, digits), F.lit(0.0))
