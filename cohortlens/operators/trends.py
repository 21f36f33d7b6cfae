"""Changes over time: endpoints, two-wave differences, year-over-year steps,
straight-line trends, peaks and the last known value of a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions import change_class, round_half_even


def first_last_change(df: DataFrame, keys: Sequence[str], time: str, value: str,
                      digits: int = 1, min_points: int = 2) -> DataFrame:
    """Per series, the first and last points with a non-null value and the
    change between them; series with fewer than ``min_points`` such points
    give no row."""
    pts = df.where(F.col(value).isNotNull())
    out = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(time).alias("first_year"), F.min_by(value, time).alias("first_value"),
        F.max(time).alias("last_year"), F.max_by(value, time).alias("last_value"))
    return out.where(F.col("_n") >= min_points).select(
        *keys, "first_year", "first_value", "last_year", "last_value",
        round_half_even(F.col("last_value") - F.col("first_value"), digits).alias("change_pp"))


def two_wave_change(df: DataFrame, keys: Sequence[str], wave: str, value: str,
                    earlier, later, digits: int = 1, tolerance: float = 0.5) -> DataFrame:
    """Keys with a non-null value in both waves: both values, the rounded
    change and a direction label. One conditional aggregation, no self-join."""
    e_name, l_name = f"{value}_{earlier}", f"{value}_{later}"
    pts = df.where(F.col(wave).isin(earlier, later) & F.col(value).isNotNull())
    out = pts.groupBy(*keys).agg(
        F.max(F.when(F.col(wave) == earlier, F.col(value))).alias(e_name),
        F.max(F.when(F.col(wave) == later, F.col(value))).alias(l_name))
    out = out.where(F.col(e_name).isNotNull() & F.col(l_name).isNotNull())
    change = round_half_even(F.col(l_name) - F.col(e_name), digits)
    return out.select(*keys, e_name, l_name, change.alias("change_pp"),
                      change_class(change, tolerance).alias("direction"))


def previous_step(df: DataFrame, keys: Sequence[str], time: str, value: str,
                  digits: int = 1) -> DataFrame:
    """Each point but the first of its series, with the previous time and the
    rounded change from the previous value (null when either is null)."""
    w = Window.partitionBy(*keys).orderBy(time)
    out = df.withColumn("prev_year", F.lag(time).over(w)) \
        .withColumn("_prev", F.lag(value).over(w))
    return out.where(F.col("prev_year").isNotNull()).select(
        *keys, time, "prev_year", value,
        round_half_even(F.col(value) - F.col("_prev"), digits).alias("change_pp"))


def linear_trend(df: DataFrame, keys: Sequence[str], x: str, y: str,
                 target: float = 50.0, min_points: int = 3) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per series and the first whole
    ``x`` at or after the last observed one where the line reaches ``target``.

    The crossing is null when the slope is not positive or the last value
    already reaches the target.
    """
    pts = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    out = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"),
        F.min(x).alias("_x0"), F.min_by(y, x).alias("_y0"),
        F.max(x).alias("_x1"), F.max_by(y, x).alias("_y1"))
    out = out.where(F.col("n_points") >= min_points)
    reach = (F.lit(target) - F.col("intercept")) / F.col("slope")
    crossing = F.greatest(F.col("_x1").cast("double"), F.ceil(reach).cast("double"))
    parity = F.when((F.col("slope") > 0) & (F.col("_y1") < target), crossing.cast("int"))
    avg_change = F.when(F.col("_x1") != F.col("_x0"),
                        (F.col("_y1") - F.col("_y0")) / (F.col("_x1") - F.col("_x0")))
    return out.select(*keys, "n_points", "slope", "intercept",
                      avg_change.alias("avg_annual_change"), parity.alias("parity_year"))


def peak_flag(df: DataFrame, keys: Sequence[str], ordinal: str, value: str,
              flag: str = "is_peak") -> DataFrame:
    """Mark the row with the largest non-null value per group (earliest
    ordinal on ties); every row is false when all values are null."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last(), F.col(ordinal).asc())
    rn = F.row_number().over(w)
    return df.withColumn(flag, (rn == 1) & F.col(value).isNotNull())
