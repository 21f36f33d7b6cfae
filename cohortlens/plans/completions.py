"""Degree completions per institution, programme code, award level and year.

Programme codes arrive dirty (lost leading zeros, leading spaces, grand-total
code ``99``, nulls). The conformed rows keep computing (family 11) and
engineering (family 14) awards at four levels and recode each programme to a
track. National tables are sums over all delivered rows, so every table is a
scan, a partial aggregate inside each task and one small shuffle; the hot
Computer Science code is absorbed by the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import cip_family, cip_prefix, lookup, prefix_track, share_pct, strip_edges
from cohortlens.operators.reshape import expand_per_key
from cohortlens.operators.trends import first_last_change, linear_trend, previous_step
from cohortlens.operators.upsert import latest_per_key
from cohortlens.session import input_tag, output_root
from cohortlens.sources import read_table
from cohortlens.sources.sinks import write_parquet

TABLE = "completions"
DIRECTORY = "institution_directory"

KEPT_FAMILIES = ["11", "14"]
# Award levels kept and their labels, in degree order.
AWARD_LABELS = {3: "Associate's", 5: "Bachelor's", 7: "Master's", 17: "Doctorate"}
DEGREE_ORDER = ["Associate's", "Bachelor's", "Master's", "Doctorate"]
BACHELORS = 5
# Four-digit programme prefixes and their tracks.
TRACKS = {
    "11.07": "Computer Science",
    "11.10": "Cybersecurity",
    "11.04": "Information & Data Science",
    "11.01": "IT & General Computing",
    "11.08": "Software & Media Applications",
    "11.09": "Networking & Systems",
    "11.02": "Computer Programming",
    "11.03": "Other Computing",
    "11.05": "Other Computing",
    "11.06": "Other Computing",
    "11.99": "Other Computing",
    "14.09": "Computer Engineering",
    "14.10": "Electrical Engineering",
}
# Codes outside the prefix map: engineering when the code starts with 14.
FAMILY_FALLBACK = [("14", "Engineering (Other)")]
DEFAULT_TRACK = "Other Computing"
# Tracks shown in the bachelor's table.
NAMED_TRACKS = ["Computer Science", "Cybersecurity", "Information & Data Science",
                "IT & General Computing", "Software & Media Applications",
                "Networking & Systems", "Computer Programming", "Computer Engineering"]
LADDER_TRACKS = ["Computer Science", "Cybersecurity"]
COUNTS = ["CTOTALT", "CTOTALW", "CTOTALM"]

# Validation reasons, in the order they are checked.
REJECT_REASONS = ["missing_cipcode", "total_row", "bad_cipcode", "missing_total",
                  "negative_count", "sum_mismatch"]
KEY = ["unitid", "year", "cipcode", "majornum", "awlevel"]
REVISION_ORDER = ["loaded_at", "ctotalt", "ctotalw", "ctotalm"]


def conform(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conformed rows of families 11 and 14 at the four award levels, with
    family, award label, track, four-digit prefix and year. Every delivered
    row is kept (repeats and revisions included); null counts become 0. Columns to
    ``keep`` are passed on as they are."""
    code = F.col("cipcode")
    trimmed = strip_edges(code)
    rows = raw.where(code.isNotNull()).select(
        F.col("unitid").cast("bigint").alias("UNITID"),
        code.alias("CIPCODE"),
        F.col("awlevel").cast("int").alias("AWLEVEL"),
        *[F.coalesce(F.col(c.lower()).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in COUNTS],
        cip_family(code).alias("CIP2"),
        trimmed.alias("_code"),
        F.col("year").cast("int").alias("year"), *keep)
    rows = rows.where(F.col("CIP2").isin(*KEPT_FAMILIES)
                      & F.col("AWLEVEL").isin(*AWARD_LABELS.keys()))
    rows = rows.withColumn("cip4", cip_prefix(F.col("CIPCODE")))
    return rows.select(
        "UNITID", "CIPCODE", "AWLEVEL", *COUNTS, "CIP2",
        lookup(F.col("AWLEVEL"), AWARD_LABELS).alias("award_label"),
        prefix_track(F.col("cip4"), F.col("_code"), TRACKS, FAMILY_FALLBACK, DEFAULT_TRACK).alias("track"),
        "cip4", "year", *keep)


def _sum_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    out = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return out.select(*keys, *COUNTS, share_pct("CTOTALW", "CTOTALT", positive_only=False).alias("pct_women"))


def completions_clean_of(raw: DataFrame) -> DataFrame:
    return conform(raw)


def completions_by_track_of(raw: DataFrame) -> DataFrame:
    """National sums per year, track, prefix and award level, with the share
    of women (null when the total is 0)."""
    return _sum_counts(conform(raw), ["year", "track", "cip4", "AWLEVEL", "award_label"])


def bachelors_by_track_of(raw: DataFrame) -> DataFrame:
    """The bachelor's rows of the national table for the named tracks."""
    rows = conform(raw).where((F.col("AWLEVEL") == BACHELORS) & F.col("track").isin(*NAMED_TRACKS))
    return _sum_counts(rows, ["year", "track", "cip4", "AWLEVEL", "award_label"])


def track_trend_of(raw: DataFrame) -> DataFrame:
    """Sums per year, track and award level over all prefixes; the share is
    recomputed from the summed counts, never averaged."""
    return track_trend_from_clean(conform(raw))


def track_trend_from_clean(rows: DataFrame) -> DataFrame:
    """``track_trend_of`` over rows that are already conformed."""
    return _sum_counts(rows, ["year", "track", "award_label"])


def degree_ladder_of(raw: DataFrame, tracks=LADDER_TRACKS) -> DataFrame:
    """Share of women at each award level of the latest year for the ladder
    tracks, one row per track and level in degree order (null when absent)."""
    return degree_ladder_from_clean(conform(raw), tracks)


def degree_ladder_from_clean(rows: DataFrame, tracks=LADDER_TRACKS) -> DataFrame:
    """``degree_ladder_of`` over rows that are already conformed. The rows are
    summed once; the newest year and its cells come from the sums."""
    sums = _sum_counts(rows, ["year", "track", "award_label"])
    newest = F.max("year").over(Window.partitionBy())
    last = sums.withColumn("_newest", newest).where(F.col("year") == F.col("_newest")).groupBy("year").agg(
        F.collect_list(F.struct("track", "award_label", *COUNTS, "pct_women")).alias("_cells"))
    grid = expand_per_key(expand_per_key(last, "track", None, list(tracks)), "award_label", "ordinal", DEGREE_ORDER)
    cell = F.get(F.filter("_cells", lambda c: (c["track"] == F.col("track")) & (c["award_label"] == F.col("award_label"))), F.lit(0))
    return grid.withColumn("_cell", cell).select(
        F.col("year").cast("int"), "track", "award_label", F.col("ordinal").cast("int"),
        *[F.col(f"_cell.{c}") for c in [*COUNTS, "pct_women"]])


def _directory_states(directory: DataFrame) -> DataFrame:
    """Distinct (institution, state) pairs: ids trimmed and compared as
    integers, states trimmed and upper-cased."""
    return directory.select(
        strip_edges(F.col("unitid")).try_cast("bigint").alias("UNITID"),
        F.upper(strip_edges(F.col("stabbr"))).alias("STABBR")).distinct()


def completions_by_state_of(raw: DataFrame, directory: DataFrame) -> DataFrame:
    """Bachelor's sums per year, state and named track.

    Counts are first summed per (year, institution, track), which shrinks the
    rows to one per institution before the join, so an institution with a
    large share of the rows does not skew it. The directory side is joined
    without a hint: Spark broadcasts it only when its measured size is under
    the broadcast threshold and otherwise shuffles both sides.
    """
    rows = conform(raw).where((F.col("AWLEVEL") == BACHELORS) & F.col("track").isin(*NAMED_TRACKS))
    per_inst = rows.groupBy("year", "UNITID", "track").agg(*[F.sum(c).alias(c) for c in COUNTS])
    joined = per_inst.join(_directory_states(directory), "UNITID", "left")
    return _sum_counts(joined, ["year", "STABBR", "track"])


def institutions_by_track_of(raw: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct institutions with completions per year, track and level."""
    rows = conform(raw).where(F.col("CTOTALT") > 0)
    n = F.approx_count_distinct("UNITID", 0.01) if approximate else F.count_distinct("UNITID")
    return rows.groupBy("year", "track", "award_label").agg(n.cast("bigint").alias("n_institutions"))


def _bachelor_trend(raw: DataFrame) -> DataFrame:
    return track_trend_of(raw).where(F.col("award_label") == AWARD_LABELS[BACHELORS])


def year_over_year_change_of(raw: DataFrame) -> DataFrame:
    """Per track, the change in the bachelor's share from each year to the
    previous available year."""
    steps = previous_step(_bachelor_trend(raw), ["track"], "year", "pct_women")
    return steps.select("track", "year", "prev_year", "pct_women", "change_pp")


def track_change_of(raw: DataFrame) -> DataFrame:
    """Per track and award level, the share of women in the first and the last
    year with a share, and the change between them in points (rounded half to
    even at 1 decimal). Series with fewer than two such years give no row."""
    out = first_last_change(track_trend_of(raw), ["track", "award_label"], "year", "pct_women")
    return out.select("track", "award_label", F.col("first_year").cast("int"), "first_value",
                      F.col("last_year").cast("int"), "last_value", "change_pp")


def parity_projection_of(raw: DataFrame) -> DataFrame:
    """Per track: least-squares trend of the bachelor's share over years and the
    first whole year at or after the last observation where it reaches 50."""
    pts = _bachelor_trend(raw).where(F.col("pct_women").isNotNull())
    return linear_trend(pts, ["track"], "year", "pct_women", target=50.0, min_points=3)


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """All rows with the first reason, if any, that makes one unusable for the national tables."""
    code = strip_edges(F.col("cipcode"))
    counts = [F.col("ctotalt"), F.col("ctotalw"), F.col("ctotalm")]
    reason = (F.when(F.col("cipcode").isNull() | (code == ""), F.lit("missing_cipcode"))
              .when(code == "99", F.lit("total_row"))
              .when(~code.rlike(r"^[0-9]+(\.[0-9]+)?$"), F.lit("bad_cipcode"))
              .when(F.col("ctotalt").isNull(), F.lit("missing_total"))
              .when(F.greatest(*[F.coalesce(c < 0, F.lit(False)) for c in counts]), F.lit("negative_count"))
              .when(F.col("ctotalw").isNotNull() & F.col("ctotalm").isNotNull()
                    & (F.col("ctotalw") + F.col("ctotalm") != F.col("ctotalt")), F.lit("sum_mismatch")))
    return raw.withColumn("reason", reason)


def completions_rejects_of(raw: DataFrame) -> DataFrame:
    """Rows unusable for the national tables, each with its first failing reason."""
    return with_reject_reason(raw).where(F.col("reason").isNotNull())


def completions_upsert_of(raw: DataFrame) -> DataFrame:
    """Current state: per programme key, the latest delivery (largest
    ``loaded_at``, then larger counts; nulls lowest)."""
    rows = raw.where(F.col("cipcode").isNotNull()).withColumn("cipcode", strip_edges(F.col("cipcode")))
    return latest_per_key(rows, KEY, REVISION_ORDER)


def completions_revision_log_of(raw: DataFrame) -> DataFrame:
    """Per programme key delivered more than once: how many rows it received,
    how many distinct versions (loaded_at and counts), when it was first and
    last delivered, and how the total changed from the earliest delivery to
    the current one (the row ``completions_upsert_of`` keeps).

    One aggregate per key with partial combining inside each task, so a key
    delivered very often never lands whole in one task; the distinct version
    count adds one shuffle on (key, version).
    """
    rows = raw.where(F.col("cipcode").isNotNull()).withColumn("cipcode", strip_edges(F.col("cipcode")))
    version = F.struct(*[F.col(c) for c in REVISION_ORDER])
    out = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct(version).alias("n_versions"),
        F.min(version).alias("_first"),
        F.max(version).alias("_current"))
    return out.where(F.col("n_deliveries") > 1).select(
        *KEY, "n_deliveries", "n_versions",
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_current.loaded_at").alias("last_loaded_at"),
        F.col("_first.ctotalt").alias("first_ctotalt"),
        F.col("_current.ctotalt").alias("current_ctotalt"),
        (F.col("_current.ctotalt") - F.col("_first.ctotalt")).alias("change_ctotalt"))


def bachelor_totals_of(current: DataFrame) -> DataFrame:
    """National bachelor's totals per year and track over current revisions."""
    rows = conform(current).where(F.col("AWLEVEL") == BACHELORS)
    out = rows.groupBy("year", "track").agg(F.sum("CTOTALT").alias("CTOTALT"),
                                            F.sum("CTOTALW").alias("CTOTALW"))
    return out.select("year", "track", "CTOTALT", "CTOTALW",
                      share_pct("CTOTALW", "CTOTALT", positive_only=False).alias("pct_women"))


def completions_vintages_of(raw: DataFrame) -> DataFrame:
    """Bachelor's totals per year and track as they were known at the end of each month that brought
    a delivery for them, with the change since the month before.

    A programme's last delivery of a month replaces what was known of it, so it changes the totals by the
    difference to the delivery before. Adding up these changes gives every past state without
    building any of them again. Only the latest delivery of each programme and month is compared, so a
    programme that is delivered very often has few rows.
    """
    rows = raw.where((F.col("awlevel") == BACHELORS) & cip_family(F.col("cipcode")).isin(*KEPT_FAMILIES)).select(
        *KEY, *REVISION_ORDER, F.last_day(F.col("loaded_at").cast("date")).alias("as_of")
    ).withColumn("cipcode", strip_edges(F.col("cipcode")))
    known = conform(latest_per_key(rows, [*KEY, "as_of"], REVISION_ORDER), keep=("majornum", "as_of"))
    programme = Window.partitionBy("UNITID", "year", "CIPCODE", "majornum").orderBy("as_of")
    change = lambda c: (F.col(c) - F.lag(c, 1, 0).over(programme)).alias(c)
    changes = known.select("year", "track", "as_of", change("CTOTALT"), change("CTOTALW")) \
        .groupBy("year", "track", "as_of").agg(F.sum("CTOTALT").alias("_total"), F.sum("CTOTALW").alias("_women"))
    months = Window.partitionBy("year", "track").orderBy("as_of")
    states = changes.select("year", "track", "as_of", F.sum("_total").over(months).alias("CTOTALT"),
                            F.sum("_women").over(months).alias("CTOTALW"), "_total", F.row_number().over(months).alias("_month"))
    return states.select("year", "track", "as_of", "CTOTALT", "CTOTALW",
                         share_pct("CTOTALW", "CTOTALT", positive_only=False).alias("pct_women"),
                         F.when(F.col("_month") > 1, F.col("_total")).alias("change_total"))


# Delivered column names (any case) of a completions file and their types.
DELIVERED_COLUMNS = {"unitid": "bigint", "cipcode": "string", "majornum": "int", "awlevel": "int",
                     "ctotalt": "bigint", "ctotalw": "bigint", "ctotalm": "bigint"}


def completions_from_files(spark: SparkSession, root: str, glob: str = "c*_a.csv"
                           ) -> tuple[DataFrame, list[tuple[int, str, str]]]:
    """The completions table from yearly delivered CSV files under ``root``
    (``cYYYY_a.csv``): each file read with its own header, whatever its case
    and column order, codes kept as text, the year from the file name and
    ``loaded_at`` the file's modification time (when it was delivered).
    Files that cannot be read are skipped and returned as
    ``(year, path, reason)``; only the file listing reaches the driver.
    """
    from cohortlens.functions import whole_number
    from cohortlens.sources.files import discover, read_csv_wave

    variables = {c: [c.upper()] for c in DELIVERED_COLUMNS}
    frames, problems = [], []
    for f in discover(spark, root, glob).where(F.col("year").isNotNull()).collect():
        try:
            df = read_csv_wave(spark, f.path, f.year, variables)
        except Exception as exc:
            problems.append((f.year, f.path, f"unreadable: {type(exc).__name__}"))
            continue
        if df is None:
            problems.append((f.year, f.path, "no known column"))
            continue
        frames.append(df.withColumn("loaded_at", F.lit(f.modified).cast("timestamp_ntz")))
    if not frames:
        schema = ", ".join(f"{c} {t}" for c, t in DELIVERED_COLUMNS.items())
        return spark.createDataFrame([], f"{schema}, year int, loaded_at timestamp_ntz"), problems
    table = frames[0]
    for df in frames[1:]:
        table = table.unionByName(df, allowMissingColumns=True)
    cols = []
    for c, kind in DELIVERED_COLUMNS.items():
        value = F.col(c) if c in table.columns else F.lit(None).cast("string")
        cols.append((value if kind == "string" else whole_number(value, kind)).alias(c))
    return table.select(cols[0], F.col("wave").cast("int").alias("year"), *cols[1:], "loaded_at"), problems


# ---- table-reading entry points -------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def completions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return completions_clean_of(_raw(spark, data_dir))


def completions_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return completions_by_track_of(_raw(spark, data_dir))


def bachelors_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return bachelors_by_track_of(_raw(spark, data_dir))


def degree_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    return degree_ladder_of(_raw(spark, data_dir))


def completions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return completions_by_state_of(_raw(spark, data_dir), read_table(spark, data_dir, DIRECTORY))


def track_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_trend_of(_raw(spark, data_dir))


def institutions_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return institutions_by_track_of(_raw(spark, data_dir))


def approx_institutions_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return institutions_by_track_of(_raw(spark, data_dir), approximate=True)


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_over_year_change_of(_raw(spark, data_dir))


def track_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_change_of(_raw(spark, data_dir))


def parity_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return parity_projection_of(_raw(spark, data_dir))


def completions_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected rows and the accepted ones to a table each; return the rejected."""
    folder = f"{output_root(spark, out_dir)}/completions/checked-{input_tag(data_dir)}"
    rows = with_reject_reason(_raw(spark, data_dir))
    write_parquet(rows.where(F.col("reason").isNull()).drop("reason"), f"{folder}/accepted")
    return spark.read.parquet(write_parquet(rows.where(F.col("reason").isNotNull()), f"{folder}/rejected"))


def completions_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current state of everything delivered so far to its table and return it."""
    path = f"{output_root(spark, out_dir)}/completions/current-{input_tag(data_dir)}"
    return spark.read.parquet(write_parquet(completions_upsert_of(_raw(spark, data_dir)), path))


def completions_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return completions_revision_log_of(_raw(spark, data_dir))


def completions_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return completions_vintages_of(_raw(spark, data_dir))
