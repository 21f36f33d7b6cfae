"""Graduate survey (one weighted respondent per row and wave).

Column names drift between waves (sex is ``SEX``, ``GENDER`` or ``SEX_2023``;
occupation ``N2OCPRMG`` or ``NOCPRMG``) and every answer arrives as text. The
analyses resolve the logical variables, clean the codes and compute weighted
shares of women by age band, race and field, salary medians, and the change
between two waves. All of them are one scan, one partial aggregation and a
shuffle of a few hundred group rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import lookup, number, number_or, share_pct, strip_edges, whole_number
from cohortlens.operators.estimates import exact_weight, group_ratio, margin_row, plain_median, weighted_share
from cohortlens.operators.harmonize import (
    alias_candidates,
    first_present,
    latest_wave,
    long_values,
    require_variables,
    resolve_per_wave,
    top_k_values,
)
from cohortlens.operators.reshape import domain_grid, strict_cells
from cohortlens.operators.suppression import min_cell, parent_gate
from cohortlens.operators.trends import two_wave_change
from cohortlens.session import input_tag, output_root
from cohortlens.sources import read_table
from cohortlens.sources.sinks import write_parquet

TABLE = "grad_survey"

# Logical variables and the delivered column names they may appear under,
# in the order they are tried.
VARIABLES = {
    "sex": ["SEX", "SEX_2023", "GENDER"],
    "age_group": ["AGEGR"],
    "occupation": ["N2OCPRMG", "NOCPRMG"],
    "field_ba": ["NBAMEMG"],
    "race_eth": ["RACETHM"],
    "weight": ["WTSURVY"],
    "salary": ["SALARY"],
    "age": ["AGE"],
    "occupation_detail": ["N2OCBLST", "NOCPR"],
    "degree_field": ["NDGMEMG"],
    "labor_status": ["LFSTAT"],
    "sector": ["EMSECDT"],
    "work_activity": ["WAPRI"],
}
CODED_VARIABLES = ["sex", "age_group", "occupation", "field_ba", "race_eth", "labor_status"]

# Five-year age codes to bands (exact codes only; anything else is Unknown).
AGE_BANDS = {20: "Under 25", 25: "25-34", 30: "25-34", 35: "35-44", 40: "35-44",
             45: "45-54", 50: "45-54", 55: "55-64", 60: "55-64", 65: "65+", 70: "65+"}
BAND_ORDER = ["Under 25", "25-34", "35-44", "45-54", "55-64", "65+"]
UNKNOWN = "Unknown"
# Race and ethnicity codes.
RACE_LABELS = {1: "Hispanic", 2: "Am. Indian/AK Native", 3: "Asian", 4: "Black",
               5: "White", 6: "Native Hawaiian/Pac. Isl.", 7: "Multiracial"}
COMPUTING_OCCUPATION = 1
# Sex codes that count as a woman in the field and salary analyses.
WOMAN_CODES = ["F", "f", "2"]

# Suppression thresholds of the race by age table: a race group needs 30 rows
# (Unknown bands included) and each published cell 15.
GROUP_MIN_ROWS = 30
CELL_MIN_ROWS = 15

# Share matrix layout: rows by race, then the margin row, columns by band.
MATRIX_WAVES = [2019, 2023]
MATRIX_RACES = ["Asian", "Black", "Hispanic", "Multiracial", "White", "All Women"]
MARGIN_LABEL = "All Women"


def _age_band(code):
    return lookup(whole_number(code), AGE_BANDS, UNKNOWN)


def respondents(grad: DataFrame, needed: tuple[str, ...] = ("sex", "occupation")) -> DataFrame:
    """Logical columns shared by the analyses, resolved from drifting names.

    ``sex_raw`` is the delivered sex answer; ``occ`` the occupation group as
    a number; ``w`` the weight (1 when blank or junk); ``age_bracket`` the band.
    A table without any column for one of the ``needed`` variables gives no
    rows.
    """
    grad = require_variables(grad, VARIABLES, needed)
    return grad.select(
        F.col("resp_id"),
        F.col("wave").alias("year"),
        first_present(grad, VARIABLES["sex"]).alias("sex_raw"),
        number(first_present(grad, VARIABLES["occupation"])).alias("occ"),
        number_or(first_present(grad, VARIABLES["weight"]), 1.0).alias("w"),
        _age_band(first_present(grad, VARIABLES["age_group"])).alias("age_bracket"),
        first_present(grad, VARIABLES["race_eth"]).alias("race_raw"),
        first_present(grad, VARIABLES["field_ba"]).alias("field_raw"),
        first_present(grad, VARIABLES["salary"]).alias("salary_raw"),
    )


def _is_woman_strict(sex_raw):
    return F.upper(sex_raw) == "F"


def _computing(df: DataFrame) -> DataFrame:
    return df.where(F.col("occ") == COMPUTING_OCCUPATION)


def grad_respondents_harmonised_of(grad: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per respondent and wave with one schema and cleaned codes. Columns to ``keep`` are added."""
    keep = keep or {}
    r = grad.select(
        F.col("resp_id"), F.col("wave").alias("year"),
        F.upper(strip_edges(first_present(grad, VARIABLES["sex"]))).alias("_sex"),
        first_present(grad, VARIABLES["age_group"]).alias("_age"),
        first_present(grad, VARIABLES["occupation"]).alias("_occ"),
        first_present(grad, VARIABLES["field_ba"]).alias("_field"),
        first_present(grad, VARIABLES["race_eth"]).alias("_race"),
        first_present(grad, VARIABLES["weight"]).alias("_w"),
        first_present(grad, VARIABLES["salary"]).alias("_salary"), *[c.alias(name) for name, c in keep.items()])
    sex = (F.when(F.col("_sex").isin("F", "2"), F.lit("F"))
           .when(F.col("_sex").isin("M", "1"), F.lit("M")))
    return r.select(
        F.col("resp_id").cast("bigint"), F.col("year").cast("int"), sex.alias("sex"),
        _age_band("_age").alias("age_bracket"),
        whole_number("_occ").alias("occupation"), whole_number("_field").alias("field_ba"),
        whole_number("_race").alias("race_eth"), number_or("_w", 1.0).alias("weight"),
        number("_salary").alias("salary"), *keep)


def share_by_age_of(grad: DataFrame, moe: bool = False) -> DataFrame:
    """Weighted share of women among computing respondents per wave and band
    (``moe`` adds the effective sample size and margin of error)."""
    comp = _computing(respondents(grad, ("sex", "occupation", "age_group"))) \
        .where(F.col("age_bracket") != UNKNOWN)
    return weighted_share(comp.withColumn("_f", _is_woman_strict(F.col("sex_raw"))),
                          ["year", "age_bracket"], "_f", "w", n="total_n",
                          flagged_n="women_n", total_weight="total_wt", moe=moe)


def share_by_degree_field_of(grad: DataFrame) -> DataFrame:
    """Weighted share of women among all respondents per wave and the raw
    bachelor's field code."""
    r = respondents(grad, ("sex", "field_ba")).where(F.col("field_raw").isNotNull())
    r = r.withColumn("_f", F.col("sex_raw").isin(*WOMAN_CODES)) \
        .withColumnRenamed("field_raw", "field_code")
    return weighted_share(r, ["year", "field_code"], "_f", "w", n="total_n", flagged_n="women_n")


def median_pay_gap_of(grad: DataFrame) -> DataFrame:
    """Plain median salary of computing women and men per wave and the
    women-to-men ratio (unrounded)."""
    r = _computing(respondents(grad, ("sex", "occupation", "salary"))).withColumn("salary", number("salary_raw")) \
        .where(F.col("salary") > 0)
    r = r.withColumn("sex", F.when(F.coalesce(F.col("sex_raw").isin(*WOMAN_CODES), F.lit(False)),
                                   F.lit("Women")).otherwise(F.lit("Men")))
    # Two labels per wave: the table of middle buckets is bounded by the waves.
    med = plain_median(r, ["year", "sex"], "salary", n="n", median="median_salary", few_groups=True)
    return group_ratio(med, ["year"], "sex", "median_salary", "Women", "Men",
                       ratio="salary_ratio").select("year", "sex", "median_salary", "n", "salary_ratio")


def wave_change_of(grad: DataFrame, earlier: int = 2019, later: int = 2023) -> DataFrame:
    """Change in the share of women by band between two waves."""
    return wave_change_from_shares(share_by_age_of(grad), earlier, later)


def wave_change_from_shares(shares: DataFrame, earlier: int = 2019, later: int = 2023) -> DataFrame:
    """``wave_change_of`` from a finished ``share_by_age_of`` table."""
    return two_wave_change(shares, ["age_bracket"], "year", "pct_women", earlier, later)


def _race_age_cells(grad: DataFrame) -> DataFrame:
    r = _computing(respondents(grad, ("sex", "occupation", "age_group", "race_eth"))) \
        .withColumn("race", lookup(whole_number("race_raw"), RACE_LABELS)) \
        .where(F.col("race").isNotNull())
    return r.withColumn("_f", _is_woman_strict(F.col("sex_raw")))


def share_by_group_and_age_of(grad: DataFrame, group_min: int = GROUP_MIN_ROWS,
                              cell_min: int = CELL_MIN_ROWS, moe: bool = False) -> DataFrame:
    """Weighted share of women in computing per wave, race and band.

    Suppression runs in the order that fixes the numbers: race groups are
    counted with their Unknown bands first, then Unknown bands are dropped,
    then thin cells.
    """
    cells = weighted_share(_race_age_cells(grad), ["year", "race", "age_bracket"], "_f", "w", moe=moe)
    cells = parent_gate(cells, ["year", "race"], "n", group_min)
    cells = cells.where(F.col("age_bracket") != UNKNOWN)
    extra = ["n_eff", "moe_pp"] if moe else []
    return min_cell(cells, "n", cell_min).select("year", "race", "age_bracket", "n", "pct_women", *extra)


def protected_cells_of(grad: DataFrame, group_min: int = GROUP_MIN_ROWS, cell_min: int = CELL_MIN_ROWS) -> DataFrame:
    """Every race by band cell with computing respondents and whether it may be published.

    Small cells are withheld as in ``share_by_group_and_age_of``. As each band's total is published too, a band's only
    withheld cell would follow by subtraction. Such a band also withholds its smallest published
    cell (``secondary``; the first race by name on ties). Withheld cells show no numbers.
    """
    cells = weighted_share(_race_age_cells(grad), ["year", "race", "age_bracket"], "_f", "w")
    group_n = F.sum("n").over(Window.partitionBy("year", "race"))
    cells = cells.withColumn("_large", (group_n >= group_min) & (F.col("n") >= cell_min)).where(F.col("age_bracket") != UNKNOWN)
    band = Window.partitionBy("year", "age_bracket")
    place = F.struct("n", "race")
    alone = (F.count_if(~F.col("_large")).over(band) == 1) & (place == F.min(F.when(F.col("_large"), place)).over(band))
    status = F.when(~F.col("_large"), "small").when(alone, "secondary").otherwise("published")
    shown = lambda c: F.when(F.col("status") == "published", F.col(c)).alias(c)
    return cells.withColumn("status", status).select(
        F.col("year").cast("int"), "race", "age_bracket", "status", shown("n"), shown("pct_women"))


def career_moves_of(grad: DataFrame) -> DataFrame:
    """Respondents in computing with what they do in the next wave of the survey: ``stayed`` in computing, ``moved`` to
    another occupation (or an unknown one), ``not_employed``, or null for those who skip that wave.

    One shuffle by respondent brings all their waves together. Copies of a row count once;
    respondents without a sex code or age band and those of the last wave are left out.
    """
    answers = grad_respondents_harmonised_of(grad, keep={"_status": first_present(grad, VARIABLES["labor_status"])})
    employed = F.coalesce(number("_status") == 1, F.lit(False))
    state = F.when(employed & (F.col("occupation") == COMPUTING_OCCUPATION), "stayed").when(employed, "moved").otherwise("not_employed")
    rows = answers.select("resp_id", "year", "sex", "age_bracket", "weight", state.alias("_state")).repartition("resp_id")
    copy = F.row_number().over(Window.partitionBy("resp_id", "year").orderBy("sex", "age_bracket", "weight", "_state"))
    # The waves of the whole survey, a handful, decide which one comes next.
    waves = F.array(*[F.lit(r[0]).cast("int") for r in sorted(grad.where("wave IS NOT NULL").select("wave").distinct().collect())])
    panel = Window.partitionBy("resp_id").orderBy("year")
    later = F.lead(F.struct("year", "_state")).over(panel)
    rows = rows.withColumn("_copy", copy).where("_copy = 1").select(
        "*", F.array_min(F.filter(waves, lambda wave: wave > F.col("year"))).alias("next_year"), later.alias("_later"))
    return rows.where((F.col("_state") == "stayed") & F.col("next_year").isNotNull() & F.col("sex").isNotNull()
                      & (F.col("age_bracket") != UNKNOWN)).select(
        "resp_id", "year", "next_year", F.when(F.col("sex") == "F", "Women").otherwise("Men").alias("sex"), "age_bracket", "weight",
        F.when(F.col("_later.year") == F.col("next_year"), F.col("_later._state")).alias("outcome"))


def career_move_shares_of(moves: DataFrame) -> DataFrame:
    """Per wave, sex and age band: respondents in computing, how many the next wave reached, and the weighted
    percentages of what those do then. The shares are null unless the followed weight is above 0."""
    weight = exact_weight("weight")
    outcomes = {"pct_stayed": "stayed", "pct_moved": "moved", "pct_not_employed": "not_employed"}
    sums = moves.groupBy("year", "next_year", "sex", "age_bracket").agg(
        F.count(F.lit(1)).alias("n"), F.count("outcome").alias("n_followed"), F.sum(F.when(F.col("outcome").isNotNull(), weight)).alias("_all"),
        *[F.coalesce(F.sum(F.when(F.col("outcome") == o, weight)), F.lit(0)).alias(f"_{name}") for name, o in outcomes.items()])
    return sums.select("year", "next_year", "sex", "age_bracket", "n", "n_followed",
                       *[share_pct(f"_{name}", "_all").alias(name) for name in outcomes])


def share_cells_of(grad: DataFrame, moe: bool = False) -> DataFrame:
    """The cells that ``share_by_age_of`` and ``share_by_group_and_age_of``
    publish, in one table (``table``, ``year``, ``race``, ``age_bracket``, ``n``,
    ``pct_women``) and from one pass: a respondent counts in both tables."""
    race = lookup(whole_number("race_raw"), RACE_LABELS)
    places = F.array_compact(F.array(
        F.when(F.col("age_bracket") != UNKNOWN,
               F.struct(F.lit("share_by_age").alias("table"), F.lit(None).cast("string").alias("race"))),
        F.when(race.isNotNull(), F.struct(F.lit("share_by_group_and_age").alias("table"), race.alias("race")))))
    rows = _computing(respondents(grad, ("sex", "occupation", "age_group"))).select(
        "year", "age_bracket", "w", _is_woman_strict(F.col("sex_raw")).alias("_f"), F.explode(places).alias("_p"))
    cells = weighted_share(rows.select("*", "_p.*"), ["table", "year", "race", "age_bracket"], "_f", "w", moe=moe)
    group_n = F.sum("n").over(Window.partitionBy("table", "year", "race"))
    thick = (group_n >= GROUP_MIN_ROWS) & (F.col("n") >= CELL_MIN_ROWS) & (F.col("age_bracket") != UNKNOWN)
    return cells.withColumn("_shown", (F.col("table") == "share_by_age") | thick).where("_shown").drop("_shown")


def suppressed_cell_count_of(grad: DataFrame) -> DataFrame:
    """Per wave: race by band positions with respondents, published cells and
    the difference (cells withheld by suppression)."""
    observed = _race_age_cells(grad).where(F.col("age_bracket") != UNKNOWN) \
        .groupBy("year").agg(F.count_distinct("race", "age_bracket").alias("n_positions_observed"))
    published = share_by_group_and_age_of(grad).groupBy("year").agg(F.count(F.lit(1)).alias("n_published"))
    out = observed.join(published, "year", "left").fillna(0, ["n_published"])
    return out.select("year", "n_positions_observed", F.col("n_published").cast("bigint"),
                      (F.col("n_positions_observed") - F.col("n_published")).alias("n_suppressed"))


def share_matrix_of(grad: DataFrame, waves=MATRIX_WAVES, with_margin: bool = True) -> DataFrame:
    """Dense race by band matrix per wave with an All Women margin row; a null
    cell marks a suppressed or absent cell. ``with_margin=False`` gives the
    five race rows only (the static chart's matrix)."""
    cells = share_by_group_and_age_of(grad)
    races = MATRIX_RACES
    if with_margin:
        margin = margin_row(cells, ["year", "age_bracket"], "n", "pct_women", "race", MARGIN_LABEL)
        cells = cells.unionByName(margin.select("year", "race", "age_bracket", "n", "pct_women"))
    else:
        races = [r for r in MATRIX_RACES if r != MARGIN_LABEL]
    cells = strict_cells(cells, ["year", "race", "age_bracket"], "n",
                         "two cells for one position of the share matrix")
    grid = domain_grid(grad.sparkSession, [("year", None, list(waves)),
                                           ("race", "race_ord", races),
                                           ("age_bracket", "band_ord", BAND_ORDER)])
    out = grid.join(cells, ["year", "race", "age_bracket"], "left")
    return out.select(F.col("year").cast("int"), "race", F.col("race_ord").cast("int"), "age_bracket",
                      F.col("band_ord").cast("int"), F.col("n").cast("bigint"), "pct_women")


def share_matrix_change_of(grad: DataFrame, earlier: int = 2019, later: int = 2023) -> DataFrame:
    """Cell-wise change of the share matrix between two waves (unrounded)."""
    m = share_matrix_of(grad, [earlier, later])
    out = m.groupBy("race", "race_ord", "age_bracket", "band_ord").agg(
        F.max(F.when(F.col("year") == earlier, F.col("pct_women"))).alias(f"pct_{earlier}"),
        F.max(F.when(F.col("year") == later, F.col("pct_women"))).alias(f"pct_{later}"))
    return out.select("race", "race_ord", "age_bracket", "band_ord", f"pct_{earlier}", f"pct_{later}",
                      (F.col(f"pct_{later}") - F.col(f"pct_{earlier}")).alias("change_pp"))


def variable_audit_of(grad: DataFrame, top: int = 5) -> DataFrame:
    """Per wave and logical variable: rows in the wave, the column it resolved
    to (or NOT FOUND) and its most frequent non-null values."""
    resolved = resolve_per_wave(grad, "wave", VARIABLES)
    cols = sorted({c for al in VARIABLES.values() for c in alias_candidates(grad.columns, al)})
    counts = long_values(grad, "wave", cols).groupBy("wave", "column", "value").count()
    top_vals = top_k_values(counts, ["wave", "column"], "value", "count", top)
    out = resolved.join(top_vals, (resolved["wave"] == top_vals["wave"]) &
                        (resolved["resolved"] == top_vals["column"]), "left") \
        .select(resolved["wave"].alias("year"), "variable", "n_rows", "resolved", "top_values")
    empty = F.array().cast("array<struct<value:string,n:bigint>>")
    return out.select("year", "variable", F.col("n_rows").cast("bigint"), "resolved",
                      F.coalesce(F.col("top_values").cast("array<struct<value:string,n:bigint>>"),
                                 empty).alias("top_values"))


def code_domains_of(grad: DataFrame) -> DataFrame:
    """Per wave and coded variable, the sorted distinct delivered values."""
    resolved = resolve_per_wave(grad, "wave", {v: VARIABLES[v] for v in CODED_VARIABLES})
    cols = sorted({c for v in CODED_VARIABLES for c in alias_candidates(grad.columns, VARIABLES[v])})
    distinct = long_values(grad, "wave", cols).distinct()
    joined = resolved.join(distinct, (resolved["wave"] == distinct["wave"]) &
                           (resolved["resolved"] == distinct["column"]), "left")
    out = joined.groupBy(resolved["wave"].alias("year"), "variable").agg(
        F.count_distinct("value").alias("n_distinct"),
        F.sort_array(F.collect_set("value")).alias("values"))
    return out.select("year", "variable", "n_distinct", "values")


def latest_wave_rows_of(grad: DataFrame) -> DataFrame:
    """All rows of the newest wave, columns unchanged."""
    return latest_wave(grad, "wave")


def harmonised_text_of(grad: DataFrame) -> DataFrame:
    """Logical columns resolved from each wave's own names, values kept as
    delivered text."""
    return grad.select(
        F.col("resp_id").cast("bigint"), F.col("wave").cast("int"),
        *[first_present(grad, VARIABLES[v]).cast("string").alias(out) for v, out in [
            ("sex", "sex"), ("age_group", "age_group"), ("occupation", "occupation"),
            ("field_ba", "field_ba"), ("race_eth", "race_eth"), ("weight", "weight"),
            ("salary", "salary")]])


def load_waves(grad: DataFrame, path: str) -> DataFrame:
    """Write the harmonised rows to ``path`` partitioned by wave and return
    the waves just loaded. Only the waves present in ``grad`` are replaced (dynamic
    partition overwrite), so reloading a wave replaces its rows; the commit
    happens at the end of the write, so a stopped load leaves the previous
    partitions and a rerun completes it."""
    write_parquet(harmonised_text_of(grad), path, ["wave"])
    loaded = [r[0] for r in grad.select(F.col("wave").cast("int")).distinct().collect()]
    return grad.sparkSession.read.parquet(path).where(F.col("wave").isin(loaded)).select(
        "resp_id", F.col("wave").cast("int"), "sex", "age_group", "occupation", "field_ba",
        "race_eth", "weight", "salary")


def grad_survey_from_files(spark: SparkSession, root: str, glob: str = "epcg*.csv",
                           id_aliases=("RESP_ID", "REFID")) -> tuple[DataFrame, list[tuple[int, str, str]]]:
    """The graduate survey table from yearly delivered CSV files under
    ``root`` (``epcgYY.csv``; the wave comes from the file name).

    Each file is read with its own header; the columns of the logical
    variables keep their delivered names (upper-cased), so every analysis
    here runs on the result unchanged. A column a wave lacks is null there.
    A wave may come in several files; all their rows are kept. Files that
    cannot be read or hold no known column are skipped and returned as
    ``(year, path, reason)``. Only the file listing reaches the driver.
    """
    from cohortlens.sources.files import discover, read_csv_waves

    listing: dict[int, list[str]] = {}
    found = discover(spark, root, glob).where(F.col("year").isNotNull()).orderBy("file_name").collect()
    for r in found:
        listing.setdefault(r.year, []).append(r.path)
    variables = {**VARIABLES, "resp_id": list(id_aliases)}
    table, problems = read_csv_waves(spark, listing, variables, keep_names=True)
    ids = [c for c in table.columns if c in {a.upper() for a in id_aliases}]
    resp_id = F.coalesce(*[whole_number(c, "bigint") for c in ids]) if ids else F.lit(None)
    rest = [c for c in table.columns if c not in ("wave", "source_file", *ids)]
    return table.select(resp_id.cast("bigint").alias("resp_id"), F.col("wave").cast("int"),
                        "source_file", *rest), problems


# ---- table-reading entry points -------------------------------------------

def _grad(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def grad_respondents_harmonised(spark: SparkSession, data_dir: str) -> DataFrame:
    return grad_respondents_harmonised_of(_grad(spark, data_dir))


def share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_by_age_of(_grad(spark, data_dir))


def share_by_degree_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_by_degree_field_of(_grad(spark, data_dir))


def median_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_pay_gap_of(_grad(spark, data_dir))


def wave_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return wave_change_of(_grad(spark, data_dir))


def share_by_group_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_by_group_and_age_of(_grad(spark, data_dir))


def suppressed_cell_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppressed_cell_count_of(_grad(spark, data_dir))


def share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_matrix_of(_grad(spark, data_dir))


def share_matrix_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_matrix_change_of(_grad(spark, data_dir))


def variable_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return variable_audit_of(_grad(spark, data_dir))


def code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_domains_of(_grad(spark, data_dir))


def latest_wave_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_wave_rows_of(_grad(spark, data_dir))


def survey_wave_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_waves(_grad(spark, data_dir), f"{output_root(spark, out_dir)}/grad_survey/waves-{input_tag(data_dir)}")
