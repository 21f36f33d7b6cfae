"""Survey estimates: weighted shares, medians, group ratios and margins.

Weights are summed as ``decimal(38,10)``. Decimal sums are exact, so the
result does not depend on how rows are split into partitions or in what
order partial sums meet; double sums would change in the last bits and
could flip a rounded share or a median boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import as_column, round_half_even, share_pct
from cohortlens.operators.joins import join_small, materialize

WEIGHT_SUM_TYPE = "decimal(38,10)"


def exact_weight(weight: Column | str) -> Column:
    """A weight as an exact decimal, ready to be summed."""
    return as_column(weight).try_cast(WEIGHT_SUM_TYPE)


def weighted_share(df: DataFrame, keys: Sequence[str], flag: Column | str,
                   weight: Column | str, *, n: str = "n", flagged_n: str | None = None,
                   total_weight: str | None = None, pct: str = "pct_women",
                   digits: int = 1, moe: bool = False, z: float = 1.96) -> DataFrame:
    """Per group: row count, optional flagged count and total weight, and the
    weighted share of flagged rows ``sum(w | flag) / sum(w) * 100``.

    A null flag counts as not flagged; the share is null unless the total
    weight is positive. One shuffle on ``keys``, with partial sums per task.

    With ``moe`` two columns are added: the effective sample size
    ``(sum w)^2 / sum w^2`` (Kish) and the margin of error of the share in
    percentage points, ``z * sqrt(p (1 - p) / n_eff) * 100`` - a design-effect
    approximation for weighted shares, not a replicate-weight estimate.
    """
    w = exact_weight(weight)
    f = F.coalesce(as_column(flag), F.lit(False))
    aggs = [F.count(F.lit(1)).alias(n)]
    if flagged_n:
        aggs.append(F.count_if(f).alias(flagged_n))
    aggs += [F.sum(F.when(f, w).otherwise(F.lit(0).cast(WEIGHT_SUM_TYPE))).alias("_w_flag"),
             F.sum(w).alias("_w_total")]
    if moe:
        wd = as_column(weight).cast("double")
        aggs.append(F.sum(wd * wd).alias("_w_sq"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, n]
    if flagged_n:
        cols.append(flagged_n)
    if total_weight:
        cols.append(F.col("_w_total").cast("double").alias(total_weight))
    cols.append(share_pct("_w_flag", "_w_total", digits).alias(pct))
    if moe:
        tot = F.col("_w_total").cast("double")
        p = F.when(tot > 0, F.col("_w_flag").cast("double") / tot)
        n_eff = F.when(F.col("_w_sq") > 0, tot * tot / F.col("_w_sq"))
        cols.append(n_eff.alias("n_eff"))
        cols.append(round_half_even(F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n_eff) * F.lit(100.0), 2)
                    .alias("moe_pp"))
    return out.select(*cols)


def weighted_mean(df: DataFrame, keys: Sequence[str], value: Column | str,
                  weight: Column | str, *, n: str = "n", mean: str = "mean") -> DataFrame:
    """Per group: row count and ``sum(w * v) / sum(w)``, null unless the total
    weight is positive."""
    w = exact_weight(weight)
    v = as_column(value).try_cast(WEIGHT_SUM_TYPE)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n),
                                F.sum(w * v).alias("_wv"), F.sum(w).alias("_w"))
    return out.select(*keys, n, F.when(F.col("_w") > 0,
                                        F.col("_wv").cast("double") / F.col("_w").cast("double"))
                      .alias(mean))


def plain_median(df: DataFrame, keys: Sequence[str], value: Column | str, *,
                 n: str = "n", median: str = "median", buckets_per_unit: int = 64,
                 few_groups: bool = False) -> DataFrame:
    """Exact unweighted median per group: the middle value, or the mean of the
    two middle values when the count is even. Null values are ignored and
    null group keys form groups of their own.

    Like ``weighted_lower_median`` it works in two passes, so no task holds
    all values of a group (a built-in exact median keeps one count per
    distinct value of a group in one task):
    1. rows are counted per (group, log-scale value bucket) and a window over
       the bucket rows finds the buckets holding the two middle ranks;
    2. only the rows of those buckets are counted per distinct value and
       ranked in value order.

    The second pass joins the rows to the table of middle buckets (at most
    two rows per group). It is checkpointed and counted before it is
    broadcast, unless the caller states with ``few_groups`` that the groups
    are bounded by construction (for example two labels per wave); then it
    is broadcast directly and the query runs as one job.
    """
    keys = list(keys)
    base = df.select(*keys, as_column(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    base = base.withColumn("_b", _value_bucket(F.col("_v"), buckets_per_unit))
    per_bucket = base.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    ordered = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = (per_bucket
                  .withColumn("_cum", F.sum("_bn").over(ordered))
                  .withColumn("_n", F.sum("_bn").over(Window.partitionBy(*keys)))
                  .withColumn("_lo", F.floor((F.col("_n") + 1) / 2))
                  .withColumn("_hi", F.floor(F.col("_n") / 2) + 1)
                  .withColumn("_before", F.col("_cum") - F.col("_bn")))

    def holds(rank: str) -> Column:
        return (F.col("_before") < F.col(rank)) & (F.col("_cum") >= F.col(rank))

    targets = per_bucket.where(holds("_lo") | holds("_hi")).select(*keys, "_b", "_before", "_n", "_lo", "_hi")
    inside = join_small(base, targets, [*keys, "_b"], null_safe=True, bounded=few_groups) \
        .groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_vn"), F.first("_before").alias("_before"),
                                        F.first("_n").alias("_n"), F.first("_lo").alias("_lo"),
                                        F.first("_hi").alias("_hi"))
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_pos", F.col("_before") + F.sum("_vn").over(within))
    ends = inside.groupBy(*keys).agg(
        F.min(F.when(F.col("_pos") >= F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.min(F.when(F.col("_pos") >= F.col("_hi"), F.col("_v"))).alias("_vhi"),
        F.first("_n").alias(n))
    mid = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.lit(0.5)
    return ends.select(*keys, mid.alias(median), F.col(n).cast("long").alias(n))


def _value_bucket(v: Column, per_unit: int) -> Column:
    """Order-preserving log-scale bucket of a value."""
    pos = F.floor(F.log1p(F.abs(v)) * F.lit(float(per_unit))).cast("long")
    return F.when(v >= 0, pos).otherwise(-pos - F.lit(1))


def weighted_lower_median(df: DataFrame, keys: Sequence[str], value: Column | str,
                          weight: Column | str, *, n: str = "n", median: str = "median",
                          buckets_per_unit: int = 64, tolerance: float | None = None) -> DataFrame:
    """Weighted lower median per group: the smallest value whose cumulative
    weight, in value order, reaches half of the group's total weight.

    Works in two passes so that no task has to sort a whole group:
    1. weights are totalled per (group, log-scale value bucket) and a window
       over those few bucket rows finds the bucket holding the midpoint;
    2. only the rows of that bucket are totalled per distinct value and
       scanned in order.

    Null group keys form groups of their own, as in ``groupBy``.

    With ``tolerance`` set (a share of the group's weight, e.g. 0.01), a
    group whose midpoint bucket holds at most that share answers with the
    bucket's largest value, whose rank lies within the tolerance of one half
    (as does a bucket of one distinct value, exactly); only the other groups
    take the second pass, and when there are none the rows are read only
    once.
    """
    keys = list(keys)
    v = as_column(value).cast("double")
    base = df.select(*keys, v.alias("_v"), exact_weight(weight).alias("_w")) \
        .where(F.col("_v").isNotNull())
    base = base.withColumn("_b", _value_bucket(F.col("_v"), buckets_per_unit))
    per_bucket = base.groupBy(*keys, "_b").agg(
        F.sum("_w").alias("_bw"), F.count(F.lit(1)).alias("_bn"), F.min("_v").alias("_bmin"),
        F.max("_v").alias("_bmax"))
    ordered = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    per_bucket = (per_bucket
                  .withColumn("_cum", F.sum("_bw").over(ordered))
                  .withColumn("_tot", F.sum("_bw").over(whole))
                  .withColumn("_n", F.sum("_bn").over(whole)))
    crossing = (per_bucket.where(F.col("_cum") * 2 >= F.col("_tot"))
                .groupBy(*keys)
                .agg(F.min_by(F.struct("_b", "_bw", "_bmin", "_bmax", "_cum", "_tot", "_n"), "_b").alias("s"))
                .select(*keys, "s.*"))
    # One row per group, materialised once: both branches below read it and
    # the second pass joins to it with its size checked.
    crossing, groups = materialize(crossing)
    quick = None
    if tolerance is not None:
        # A midpoint bucket light enough, or holding a single distinct value
        # (which is then the median exactly), answers at once. Counting the
        # checkpointed group rows is cheap; when every group is answered, the
        # rows are not read a second time.
        done = (F.col("_bmin") == F.col("_bmax")) | (F.col("_bw") <= F.col("_tot") * F.lit(tolerance))
        quick = crossing.where(done).select(*keys, F.col("_bmax").alias(median), F.col("_n").alias(n))
        crossing = crossing.where(~done)
        groups = crossing.count()
        if groups == 0:
            return quick.select(*keys, F.col(median).cast("double").alias(median),
                                F.col(n).cast("long").alias(n))
    # Second pass: the rows of the midpoint bucket only.
    target = crossing.select(*keys, "_b", (F.col("_cum") - F.col("_bw")).alias("_before"), "_tot", "_n")
    inside = join_small(base, target, [*keys, "_b"], rows_at_most=groups, null_safe=True) \
        .groupBy(*keys, "_v").agg(F.sum("_w").alias("_vw"), F.first("_before").alias("_before"),
                                  F.first("_tot").alias("_tot"), F.first("_n").alias("_n"))
    within = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.col("_before") + F.sum("_vw").over(within))
    exact = (inside.where(F.col("_cum") * 2 >= F.col("_tot"))
             .groupBy(*keys).agg(F.min("_v").alias(median), F.first("_n").alias(n)))
    if quick is not None:
        exact = exact.unionByName(quick)
    return exact.select(*keys, F.col(median).cast("double").alias(median), F.col(n).cast("long").alias(n))


def group_ratio(df: DataFrame, wave_keys: Sequence[str], label: str, value: str,
                num_label: str, den_label: str, *, ratio: str = "ratio",
                digits: int | None = None, require_pair: bool = False,
                positive_den: bool = False) -> DataFrame:
    """Attach ``value[num_label] / value[den_label]`` of the same wave to every
    row of that wave.

    ``require_pair`` keeps the ratio only when the wave has exactly two rows,
    one of each label; ``positive_den`` needs a denominator above 0. The
    window runs over the small table of group results, never raw rows.
    """
    wave = Window.partitionBy(*wave_keys)
    num = F.max(F.when(F.col(label) == num_label, F.col(value))).over(wave)
    den = F.max(F.when(F.col(label) == den_label, F.col(value))).over(wave)
    r = F.when(den != 0, num / den)
    if positive_den:
        r = F.when(den > 0, r)
    if require_pair:
        ok = ((F.count(F.lit(1)).over(wave) == 2)
              & (F.sum(F.when(F.col(label) == num_label, 1).otherwise(0)).over(wave) == 1)
              & (F.sum(F.when(F.col(label) == den_label, 1).otherwise(0)).over(wave) == 1))
        r = F.when(ok, r)
    if digits is not None:
        r = round_half_even(r, digits)
    return df.withColumn(ratio, r)


def margin_row(cells: DataFrame, keys: Sequence[str], n: str, pct: str,
               label_col: str, label: str, digits: int = 1) -> DataFrame:
    """One extra row per ``keys``: summed ``n`` and the ``n``-weighted mean of
    published shares (an average of rounded shares, not the survey total)."""
    published = cells.where(F.col(pct).isNotNull() & F.col(n).isNotNull())
    out = published.groupBy(*keys).agg(
        F.sum(n).alias(n),
        F.sum(F.col(pct) * F.col(n)).alias("_pn"))
    return out.select(*keys, F.lit(label).alias(label_col), F.col(n),
                      F.when(F.col(n) > 0, round_half_even(F.col("_pn") / F.col(n), digits)).alias(pct))
