"""Doctorate survey (one weighted doctorate holder per row and wave).

A wave may be delivered more than once in different formats with the same
answers. Each wave keeps the rows of one delivery, chosen by a fixed format
preference; the choice is a tiny aggregate (waves x formats) broadcast back
to the scan, so no shuffle on respondent ids is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import lookup
from cohortlens.operators.harmonize import upper_headers, with_defaults
from cohortlens.plans import grad_survey
from cohortlens.operators.calibrate import adjusted_difference
from cohortlens.operators.estimates import (
    group_ratio,
    weighted_lower_median,
    weighted_mean,
    weighted_share,
)
from cohortlens.operators.suppression import min_cell, parent_gate
from cohortlens.sources import read_table

TABLE = "doctorate_survey"

# Delivered formats in order of preference when a wave arrives more than once.
FORMAT_PREFERENCE = ["csv", "zip:csv", "dta", "sas7bdat"]

# Five-year age codes to bands.
AGE_BANDS = {20: "Under 30", 25: "Under 30", 30: "30-39", 35: "30-39", 40: "40-49",
             45: "40-49", 50: "50-59", 55: "50-59", 60: "60+", 65: "60+", 70: "60+"}
BAND_ORDER = ["Under 30", "30-39", "40-49", "50-59", "60+"]
# Doctorate field groups.
FIELD_LABELS = {1: "Computer science & math", 2: "Biological/life sciences",
                3: "Physical sciences", 4: "Social sciences", 5: "Engineering",
                6: "S&E-related", 7: "Non-S&E"}
# Race and ethnicity codes.
RACE_LABELS = {1: "Hispanic", 2: "Am. Indian/AK Native", 3: "Asian", 4: "Black",
               5: "White", 6: "Native Hawaiian/Pac. Isl.", 7: "Multiracial"}
# Occupation groups.
OCCUPATION_LABELS = {1: "Computer & math scientists", 2: "Biological/life scientists",
                     3: "Physical scientists", 4: "Social scientists", 5: "Engineers",
                     6: "S&E-related", 7: "Non-S&E", 8: "Non-S&E (mgmt/other)"}
# Tenure stages.
TENURE_LABELS = {"1": "Tenured", "2": "On tenure track", "3": "Not on track", "4": "No system"}
COMPUTING_FIELD = 1
FOUR_YEAR_COLLEGE = "11"
SALARY_SENTINEL = 9_999_990

# Thresholds in unweighted rows.
BAND_MIN_ROWS = 20
SALARY_WAVE_MIN_ROWS = 50
TENURE_WAVE_MIN_ROWS = 30
RACE_MIN_ROWS = 15
FIELD_MIN_ROWS = 30
OCCUPATION_MIN_ROWS = 30


def _format_rank():
    return F.array_position(F.array(*[F.lit(f) for f in FORMAT_PREFERENCE]), F.col("source_format"))


def source_selection_of(doc: DataFrame) -> DataFrame:
    """Per wave: delivered formats, the one used, its rows and the rows of the
    formats left out. Unknown formats rank after the listed ones."""
    per_format = doc.groupBy("wave", "source_format").agg(F.count(F.lit(1)).alias("_rows"))
    rank = F.when(_format_rank() > 0, _format_rank()).otherwise(F.lit(len(FORMAT_PREFERENCE) + 1))
    per_format = per_format.withColumn("_rank", rank)
    out = per_format.groupBy("wave").agg(
        F.sort_array(F.collect_list("source_format")).alias("formats"),
        F.min_by(F.struct("source_format", "_rows"), F.struct("_rank", "source_format")).alias("_c"),
        F.sum("_rows").alias("_all"))
    return out.select(F.col("wave").cast("int").alias("year"), "formats",
                      F.col("_c.source_format").alias("chosen"),
                      F.col("_c._rows").alias("n_rows"),
                      (F.col("_all") - F.col("_c._rows")).alias("n_dropped"))


def one_delivery(doc: DataFrame) -> DataFrame:
    """Rows of the chosen delivery of each wave. The chosen table has one row
    per wave, so broadcasting it is bounded by the number of waves."""
    chosen = source_selection_of(doc).select(F.col("year").alias("wave"),
                                             F.col("chosen").alias("source_format"))
    return doc.join(F.broadcast(chosen), ["wave", "source_format"], "left_semi")


# Answers a delivery may lack, as (value, type): no weight counts as 1, no
# sector as none, and no tenure or postdoc answer as not applicable / no.
DEFAULTS = {
    "WTSURVY": (None, "double"), "SALARYP": (None, "double"), "LFSTAT": (None, "int"),
    "N2OCPRMG": (None, "int"), "RACETHMP": (None, "int"), "AGEGRP": (None, "int"),
    "SEX": (None, "string"), "EMSECDT": ("", "string"), "TENI": ("L", "string"),
    "TENSTA": (None, "string"), "PDIX": ("N", "string"),
}


def prepared_of(doc: DataFrame) -> DataFrame:
    """Respondents of one delivery per wave with the derived columns every
    analysis uses. Header case is ignored and absent answers get their
    defaults."""
    d = with_defaults(upper_headers(doc, lower=["resp_id", "wave", "source_format"]), DEFAULTS)
    d = one_delivery(d)
    return d.select(
        F.col("resp_id").cast("bigint"),
        F.col("wave").cast("int").alias("year"),
        F.when(F.upper(F.col("SEX")) == "F", 1).otherwise(0).alias("is_woman"),
        F.coalesce(F.col("WTSURVY").cast("double"), F.lit(1.0)).alias("wt"),
        F.col("NDGMEMG").cast("int").alias("field_num"),
        F.col("N2OCPRMG").cast("int").alias("occ_num"),
        F.col("RACETHMP").cast("int").alias("race_num"),
        F.col("AGEGRP").cast("int").alias("agegr_num"),
        F.col("SEX"), F.col("LFSTAT"), F.col("SALARYP"), F.col("EMSECDT"),
        F.col("PDIX"), F.col("TENI"), F.col("TENSTA"),
    ).withColumns({
        "age_bracket": lookup(F.col("agegr_num"), AGE_BANDS, "Unknown"),
        "field_label": lookup(F.col("field_num"), FIELD_LABELS, "Other"),
        "race_label": lookup(F.col("race_num"), RACE_LABELS, "Other"),
    })


PREPARED_COLUMNS = ["resp_id", "year", "is_woman", "wt", "field_num", "occ_num", "race_num",
                    "agegr_num", "age_bracket", "field_label", "race_label"]


def respondents_prepared_of(doc: DataFrame) -> DataFrame:
    """One row per respondent and wave of the chosen delivery, with the
    derived flag, weight, codes, band and labels."""
    return prepared_of(doc).select(*PREPARED_COLUMNS)


def _computing(prep: DataFrame) -> DataFrame:
    return prep.where(F.col("field_num") == COMPUTING_FIELD).withColumn("_f", F.col("is_woman") == 1)


def doctorate_share_by_age_of(doc: DataFrame, min_rows: int = BAND_MIN_ROWS, moe: bool = False) -> DataFrame:
    """Weighted share of women among computing doctorates per wave and band."""
    return share_by_age_from_prepared(prepared_of(doc), min_rows, moe)


def share_by_age_from_prepared(prep: DataFrame, min_rows: int = BAND_MIN_ROWS, moe: bool = False) -> DataFrame:
    rows = _computing(prep).withColumn("age_bracket", lookup(F.col("agegr_num"), AGE_BANDS)) \
        .where(F.col("age_bracket").isNotNull())
    cells = weighted_share(rows, ["year", "age_bracket"], "_f", "wt", moe=moe)
    return min_cell(cells, "n", min_rows)


def _salary_rows(prep: DataFrame) -> DataFrame:
    return _computing(prep).where((F.col("LFSTAT") == 1) & F.col("SALARYP").isNotNull()
                                  & (F.col("SALARYP") < SALARY_SENTINEL))


def pay_gap_from_prepared(prep: DataFrame, tolerance: float | None = None) -> DataFrame:
    """Weighted median salary per wave and delivered sex code with the ratio;
    ``tolerance`` allows the rank error of ``approx_weighted_pay_gap_of``."""
    rows = _salary_rows(prep)
    # Rows without a sex code are a group of their own until the wave gate
    # has counted them; the gate is a window over the few group rows.
    med = weighted_lower_median(rows, ["year", "SEX"], "SALARYP", "wt", n="n",
                                median="median_salary", tolerance=tolerance)
    med = parent_gate(med, ["year"], "n", SALARY_WAVE_MIN_ROWS).where(F.col("SEX").isNotNull())
    med = med.withColumn("sex", F.when(F.upper(F.col("SEX")) == "F", F.lit("Women"))
                         .otherwise(F.lit("Men")))
    out = group_ratio(med, ["year"], "sex", "median_salary", "Women", "Men", ratio="salary_ratio",
                      digits=3, require_pair=True, positive_den=True)
    return out.select("year", "sex", "median_salary", "n", "salary_ratio")


def weighted_pay_gap_of(doc: DataFrame) -> DataFrame:
    """Weighted lower median salary of employed computing doctorates per wave
    and delivered sex code, with the women-to-men ratio."""
    return pay_gap_from_prepared(prepared_of(doc), None)


def approx_weighted_pay_gap_of(doc: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """As ``weighted_pay_gap_of`` but allowed a rank error of ``tolerance`` of
    the group's weight: most groups finish after one pass over value buckets."""
    return pay_gap_from_prepared(prepared_of(doc), tolerance)


def adjusted_pay_gap_of(doc: DataFrame, min_rows: int = SALARY_WAVE_MIN_ROWS) -> DataFrame:
    """By how many percent the salaries of employed computing doctorates who are women lie above (below, if negative)
    those of men per wave, before and after allowing for age, occupation, race and employer sector.

    Logarithms of salaries are compared, so neither gap depends on the unit of money or of the weights.
    A gap is null where the rows don't determine it, as in a wave with one sex.
    """
    rows = _salary_rows(prepared_of(doc)).where(
        (F.col("SALARYP") > 0) & (F.col("wt") > 0) & ~F.isnan("wt") & F.upper("SEX").isin("F", "M"))
    gaps = adjusted_difference(rows.withColumn("_log", F.log("SALARYP")), ["year"], "is_woman", "_log", "wt",
                               ["agegr_num", "occ_num", "race_num", "EMSECDT"], flagged_n="n_women")
    percent = lambda c: F.lit(100.0) * F.expm1(c)
    return gaps.where(F.col("n") >= min_rows).select(
        "year", "n", "n_women", percent("raw").alias("raw_gap_pct"), percent("adjusted").alias("adjusted_gap_pct"))


def doctorate_mean_salary_of(doc: DataFrame) -> DataFrame:
    """Weighted mean salary of employed computing doctorates per wave and sex."""
    rows = _computing(prepared_of(doc)).where((F.col("LFSTAT") == 1) & F.col("SALARYP").isNotNull()
                                 & (F.col("SALARYP") < SALARY_SENTINEL))
    rows = rows.withColumn("sex", F.when(F.upper(F.col("SEX")) == "F", F.lit("Women"))
                           .when(F.upper(F.col("SEX")) == "M", F.lit("Men"))).where(F.col("sex").isNotNull())
    return weighted_mean(rows, ["year", "sex"], "SALARYP", "wt", n="n", mean="mean_salary")


def _is_faculty() -> Column:
    """At a four-year college, where tenure applies."""
    return (F.col("EMSECDT") == FOUR_YEAR_COLLEGE) & ~F.coalesce(F.col("TENI") == "L", F.lit(False))


def _tenure_stage() -> Column:
    return lookup(F.col("TENSTA"), TENURE_LABELS, F.concat(F.lit("Stage "), F.col("TENSTA")))


def _postdoc_status() -> Column:
    return F.when(F.upper(F.col("PDIX")) == "Y", F.lit("In postdoc")).otherwise(F.lit("Not in postdoc"))


def tenure_funnel_of(doc: DataFrame, min_rows: int = TENURE_WAVE_MIN_ROWS, moe: bool = False) -> DataFrame:
    """Weighted share of women per tenure stage among computing doctorates at
    four-year colleges; waves under ``min_rows`` rows give nothing."""
    return tenure_funnel_from_prepared(prepared_of(doc), min_rows, moe)


def tenure_funnel_from_prepared(prep: DataFrame, min_rows: int = TENURE_WAVE_MIN_ROWS,
                                moe: bool = False) -> DataFrame:
    rows = _computing(prep).where(_is_faculty())
    # Null stages stay a group until the wave gate has counted them.
    cells = weighted_share(rows, ["year", "TENSTA"], "_f", "wt", moe=moe)
    cells = parent_gate(cells, ["year"], "n", min_rows).where(F.col("TENSTA").isNotNull())
    return cells.select("year", _tenure_stage().alias("tenure_stage"), "n", "pct_women",
                        *(["n_eff", "moe_pp"] if moe else []))


def doctorate_share_by_group_of(doc: DataFrame, min_rows: int = RACE_MIN_ROWS, moe: bool = False) -> DataFrame:
    """Weighted share of women among computing doctorates per wave and race."""
    return share_by_group_from_prepared(prepared_of(doc), min_rows, moe)


def share_by_group_from_prepared(prep: DataFrame, min_rows: int = RACE_MIN_ROWS, moe: bool = False) -> DataFrame:
    rows = _computing(prep).withColumn("race", lookup(F.col("race_num"), RACE_LABELS)) \
        .where(F.col("race").isNotNull())
    return min_cell(weighted_share(rows, ["year", "race"], "_f", "wt", moe=moe), "n", min_rows)


def postdoc_share_of(doc: DataFrame, moe: bool = False) -> DataFrame:
    """Weighted share of women among computing doctorates in and not in a postdoc."""
    return postdoc_share_from_prepared(prepared_of(doc), moe)


def postdoc_share_from_prepared(prep: DataFrame, moe: bool = False) -> DataFrame:
    rows = _computing(prep).withColumn("postdoc_status", _postdoc_status())
    return weighted_share(rows, ["year", "postdoc_status"], "_f", "wt", moe=moe)


def field_comparison_of(doc: DataFrame, min_rows: int = FIELD_MIN_ROWS, moe: bool = False) -> DataFrame:
    """Weighted share of women per doctorate field and wave (all respondents)."""
    return field_comparison_from_prepared(prepared_of(doc), min_rows, moe)


def field_comparison_from_prepared(prep: DataFrame, min_rows: int = FIELD_MIN_ROWS,
                                   moe: bool = False) -> DataFrame:
    rows = prep.withColumn("_f", F.col("is_woman") == 1) \
        .withColumn("field", lookup(F.col("field_num"), FIELD_LABELS)).where(F.col("field").isNotNull())
    cells = min_cell(weighted_share(rows, ["year", "field", "field_num"], "_f", "wt", moe=moe), "n", min_rows)
    return cells.select("year", "field", F.col("field_num").alias("field_code"), "n", "pct_women",
                        *(["n_eff", "moe_pp"] if moe else []))


def doctorate_share_by_occupation_of(doc: DataFrame, min_rows: int = OCCUPATION_MIN_ROWS) -> DataFrame:
    """Weighted share of women among computing doctorates per occupation group."""
    rows = _computing(prepared_of(doc)).withColumn("occupation", lookup(F.col("occ_num"), OCCUPATION_LABELS)) \
        .where(F.col("occupation").isNotNull())
    cells = min_cell(weighted_share(rows, ["year", "occupation", "occ_num"], "_f", "wt"), "n", min_rows)
    return cells.select("year", "occupation", F.col("occ_num").alias("occupation_code"), "n", "pct_women")


def share_cells_from_prepared(prep: DataFrame, moe: bool = False) -> DataFrame:
    """The cells that the five tables of weighted shares publish, in one table
    (``table``, ``year``, ``label``, ``n``, ``pct_women``) and from one pass: a
    respondent counts once in each table that it belongs to."""
    computing = F.col("field_num") == COMPUTING_FIELD
    age, race, field = (lookup(F.col("agegr_num"), AGE_BANDS), lookup(F.col("race_num"), RACE_LABELS),
                        lookup(F.col("field_num"), FIELD_LABELS))
    # Table: whose rows count, their label, and the fewest rows of a cell.
    tables = {
        "doctorate_share_by_age": (computing & age.isNotNull(), age, BAND_MIN_ROWS),
        "doctorate_share_by_group": (computing & race.isNotNull(), race, RACE_MIN_ROWS),
        "tenure_funnel": (computing & _is_faculty(), _tenure_stage(), TENURE_WAVE_MIN_ROWS),
        "postdoc_share": (computing, _postdoc_status(), 1),
        "field_comparison": (field.isNotNull(), field, FIELD_MIN_ROWS),
    }
    places = F.array_compact(F.array(*[
        F.when(counts, F.struct(F.lit(name).alias("table"), label.alias("label"), F.lit(least).alias("least")))
        for name, (counts, label, least) in tables.items()]))
    rows = prep.select("year", "wt", (F.col("is_woman") == 1).alias("_f"), F.explode(places).alias("_p"))
    cells = weighted_share(rows.select("*", "_p.*"), ["table", "year", "label", "least"], "_f", "wt", moe=moe)
    # Tenure stages are withheld by the size of their wave, unknown stages included.
    wave_n = F.sum("n").over(Window.partitionBy("table", "year"))
    size = F.when(F.col("table") == "tenure_funnel", wave_n).otherwise(F.col("n"))
    return cells.withColumn("_size", size).where((F.col("_size") >= F.col("least")) & F.col("label").isNotNull()) \
        .drop("_size", "least")


def latest_findings_of(doc: DataFrame) -> DataFrame:
    """Share of women by race in the newest wave with published race rows,
    ranked densely by share (nulls last)."""
    groups = doctorate_share_by_group_of(doc)
    newest = F.max("year").over(Window.partitionBy())
    rows = groups.withColumn("_newest", newest).where(F.col("year") == F.col("_newest"))
    rank = F.dense_rank().over(Window.orderBy(F.col("pct_women").desc_nulls_last()))
    return rows.select("year", "race", "n", "pct_women", rank.cast("int").alias("rank"))


def margin_of_error_of(grad: DataFrame, doc: DataFrame) -> DataFrame:
    """Margin of error of every published weighted share of women in the two
    surveys: one row per table and published cell, with the effective sample
    size (Kish) and a 95% margin in percentage points."""
    def cells(survey: str, shares: DataFrame, label: Column) -> DataFrame:
        return shares.select(F.lit(survey).alias("survey"), "table", F.col("year").cast("int"), label.alias("cell"),
                             F.col("n").cast("bigint"), "pct_women", "n_eff", "moe_pp")

    return cells("graduate", grad_survey.share_cells_of(grad, moe=True),
                 F.concat_ws(" | ", "race", "age_bracket")).unionByName(
        cells("doctorate", share_cells_from_prepared(prepared_of(doc), moe=True), F.col("label")))


# Columns of the doctorate table and their types, as the analyses read them.
COLUMN_TYPES = {
    "SEX": "string", "AGEGRP": "int", "NDGMEMG": "int", "N2OCPRMG": "int", "RACETHMP": "int",
    "WTSURVY": "double", "SALARYP": "double", "LFSTAT": "int", "EMSECDT": "string", "PDIX": "string",
    "TENI": "string", "TENSTA": "string",
}
# File names with this word describe a delivery's variables.
DELIVERY_DOC_WORD = "dpsd"


def doctorate_survey_from_files(spark: SparkSession, root: str,
                                id_aliases=("RESP_ID", "REFID")) -> tuple[DataFrame, DataFrame]:
    """The doctorate table from delivered files under ``root``: SAS, Stata
    and CSV files, and zip archives whose data member is chosen as in
    ``decode_archive_members``. Returns (table, rejects).

    Spark reads CSV files itself; any other file is decoded by one task on
    the executors. ``wave`` comes from
    the file (or archive) name and ``source_format`` is the extension, with
    ``zip:`` before the member's extension for archives, so a wave delivered
    twice is resolved by ``source_selection_of``. Codes are typed; text
    answers are trimmed, and blanks (as Stata writes missing text) and
    ``nan`` become null. Documentation files are skipped.
    """
    from cohortlens.functions import number, strip_edges, whole_number
    from cohortlens.sources.files import (
        DOC_WORDS,
        decode_archive_members,
        decode_tables,
        is_documentation,
        read_csv_tables,
        year_from_name,
    )

    wanted = [*COLUMN_TYPES, *id_aliases]
    doc_words = [*DOC_WORDS, DELIVERY_DOC_WORD]
    binaries = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.{[dD][tT][aA],[sS][aA][sS]7[bB][dD][aA][tT]}").load(root)
    loose = binaries.where(~is_documentation(F.element_at(F.split("path", "/"), -1), doc_words))
    rows = (decode_tables(loose, wanted)
            .unionByName(read_csv_tables(spark, root, wanted, doc_words))
            .unionByName(decode_archive_members(spark, root, wanted, extra_doc_words=[DELIVERY_DOC_WORD])))
    rejects = rows.where(F.col("error").isNotNull()).select("source_file", "error")
    ok = rows.where(F.col("error").isNull())

    def typed(c: str, kind: str) -> F.Column:
        if kind == "int":
            return whole_number(c).alias(c)
        if kind == "double":
            return number(c).alias(c)
        text = strip_edges(F.col(c))
        return F.when((text != "") & (F.lower(text) != "nan"), text).alias(c)

    ext = F.lower(F.element_at(F.split("source_file", r"\."), -1))
    fmt = F.when(F.col("source_file").contains("!"), F.concat(F.lit("zip:"), ext)).otherwise(ext)
    table = ok.select(
        F.coalesce(*[whole_number(c, "bigint") for c in id_aliases]).cast("bigint").alias("resp_id"),
        year_from_name(F.col("source_file")).cast("int").alias("wave"),
        fmt.alias("source_format"),
        *[typed(c, kind) for c, kind in COLUMN_TYPES.items()])
    return table, rejects


# ---- table-reading entry points -------------------------------------------

def _doc(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def source_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_selection_of(_doc(spark, data_dir))


def respondents_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return respondents_prepared_of(_doc(spark, data_dir))


def doctorate_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return doctorate_share_by_age_of(_doc(spark, data_dir))


def weighted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return weighted_pay_gap_of(_doc(spark, data_dir))


def approx_weighted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_weighted_pay_gap_of(_doc(spark, data_dir))


def adjusted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted_pay_gap_of(_doc(spark, data_dir))


def doctorate_mean_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return doctorate_mean_salary_of(_doc(spark, data_dir))


def tenure_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return tenure_funnel_of(_doc(spark, data_dir))


def doctorate_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return doctorate_share_by_group_of(_doc(spark, data_dir))


def postdoc_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return postdoc_share_of(_doc(spark, data_dir))


def field_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_comparison_of(_doc(spark, data_dir))


def doctorate_share_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return doctorate_share_by_occupation_of(_doc(spark, data_dir))


def latest_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_findings_of(_doc(spark, data_dir))


def margin_of_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return margin_of_error_of(read_table(spark, data_dir, grad_survey.TABLE), _doc(spark, data_dir))
