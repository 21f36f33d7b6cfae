"""Harmonise drifting deliveries: name resolution, defaults, latest wave,
profiles and code domains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOT_FOUND = "NOT FOUND"


def alias_candidates(columns: Sequence[str], aliases: Sequence[str]) -> list[str]:
    """Columns that an alias list can resolve to, in resolution order: each
    alias exactly, then case-insensitively. Resolved at plan time."""
    found: list[str] = []
    for alias in aliases:
        hits = [c for c in columns if c == alias] + \
               [c for c in columns if c != alias and c.lower() == alias.lower()]
        for h in hits:
            if h not in found:
                found.append(h)
    return found


def first_present(df: DataFrame, aliases: Sequence[str]) -> Column:
    """The first non-null value among the columns an alias list resolves to
    (null when none exists). For deliveries where one alias is set per row."""
    cands = alias_candidates(df.columns, aliases)
    if not cands:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.col(f"`{c}`") for c in cands]) if len(cands) > 1 else F.col(f"`{cands[0]}`")


def with_defaults(df: DataFrame, defaults: Mapping[str, tuple[object, str]]) -> DataFrame:
    """Add each absent column as a typed constant ``{name: (value, type)}``."""
    missing = {name: F.lit(v).cast(t) for name, (v, t) in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def require_variables(df: DataFrame, variables: Mapping[str, Sequence[str]],
                      needed: Sequence[str]) -> DataFrame:
    """The rows of ``df``, or none when a needed logical variable has no
    column at all, so an analysis of a delivery that lacks, say, the sex
    question publishes nothing instead of a share of zero. Checked at plan
    time; the rows are not read."""
    missing = [v for v in needed if not alias_candidates(df.columns, variables[v])]
    return df.where(F.lit(False)) if missing else df


def upper_headers(df: DataFrame, lower: Sequence[str] = ()) -> DataFrame:
    """Upper-case every column name, except the names listed in ``lower``
    (matched ignoring case), which are lower-cased."""
    keep = {c.lower() for c in lower}
    return df.toDF(*[c.lower() if c.lower() in keep else c.upper() for c in df.columns])


def latest_wave(df: DataFrame, wave: str) -> DataFrame:
    """Rows of the newest wave of the whole table (a one-row aggregate, then a
    broadcast semi-join, so the filter is applied while scanning)."""
    newest = df.agg(F.max(wave).alias(wave))
    return df.join(F.broadcast(newest), wave, "left_semi").select(*df.columns)


def resolve_per_wave(df: DataFrame, wave: str, variables: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per wave and logical variable, the column it resolves to: the first
    candidate (in alias order) holding any value in that wave, else NOT FOUND.

    One aggregate of non-null counts per wave; the result has one row per
    (wave, variable).
    """
    cands = {var: alias_candidates(df.columns, al) for var, al in variables.items()}
    all_cols = sorted({c for cs in cands.values() for c in cs})
    counts = df.groupBy(wave).agg(F.count(F.lit(1)).alias("n_rows"),
                                  *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}")
                                    for i, c in enumerate(all_cols)])
    idx = {c: i for i, c in enumerate(all_cols)}
    rows = []
    for var, cs in cands.items():
        pick = None
        for c in cs:
            cond = F.col(f"_nn_{idx[c]}") > 0
            pick = F.when(cond, F.lit(c)) if pick is None else pick.when(cond, F.lit(c))
        pick = F.lit(NOT_FOUND) if pick is None else pick.otherwise(F.lit(NOT_FOUND))
        rows.append(F.struct(F.lit(var).alias("variable"), pick.alias("resolved")))
    return counts.select(wave, "n_rows", F.explode(F.array(*rows)).alias("r")) \
        .select(wave, "n_rows", "r.variable", "r.resolved")


def long_values(df: DataFrame, wave: str, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given text columns to ``(wave, column, value)``, non-null only."""
    if not columns:
        return df.sparkSession.createDataFrame([], f"{wave} int, column string, value string")
    long = df.select(wave, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in columns])).alias("kv"))
    return long.select(wave, "kv.column", "kv.value").where(F.col("value").isNotNull())


def top_k_values(counts: DataFrame, keys: Sequence[str], value: str, n: str, k: int,
                 salt_buckets: int = 1024) -> DataFrame:
    """The ``k`` most frequent values per group (count descending, then value
    ascending), as ``array<struct<value, n>>``.

    A high-cardinality column would put every distinct value of a group into
    one window task. The values are first spread over ``salt_buckets`` by a
    hash of the value, ranked inside each bucket, and only the ``k`` best of
    every bucket meet in the final ranking - exact, since the global top
    ``k`` are each in their bucket's top ``k``. A column whose values are
    nearly unique (weights, salaries) has about as many counts as rows, so
    the buckets are many: each first-stage window sorts a 1/``salt_buckets``
    share of a column's values and the final one at most ``salt_buckets * k``
    rows.
    """
    keys = list(keys)
    order = [F.col(n).desc(), F.col(value).asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(salt_buckets)))
    local = salted.withColumn("_r", F.row_number().over(
        Window.partitionBy(*keys, "_salt").orderBy(*order))).where(F.col("_r") <= k)
    best = local.withColumn("_r", F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order))).where(F.col("_r") <= k)
    return best.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("_r").alias("r"), F.struct(
            F.col(value).alias("value"), F.col(n).alias("n")).alias("v")))),
            lambda x: x.getField("v")).alias("top_values"))
