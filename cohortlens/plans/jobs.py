"""Whole jobs: read the delivered tables, publish every table of a dataset and
return a summary.

Outputs go under ``<root>/<job>/<table>`` where the root is the session
setting ``cohortlens.output.dir`` or, when unset, ``published`` inside the
shared work folder (``spark.checkpoint.dir``). Every write replaces its
target, so a job stopped midway can simply be run again; returned tables are
read back from what was written, which also cuts the lineage.

Run all jobs from the command line with
``python -m cohortlens.plans.jobs <data_dir> [<output_root>]``; the exit
status is 1 when any job failed.
"""

from __future__ import annotations

import sys
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.joins import materialize
from cohortlens.plans import completions, disclosures, doctorate_survey, documents, enrollment
from cohortlens.plans import grad_survey, labour_grid
from cohortlens.session import csv_copies, output_root
from cohortlens.sources import read_table
from cohortlens.sources.sinks import write_csv, write_json_document, write_parquet

JOB_ORDER = ["labour_grid_job", "completions_job", "enrollment_job", "grad_survey_job",
             "doctorate_survey_job", "disclosure_job", "chart_documents_job"]


def _publish(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
             partitioned: dict[str, list[str]] | None = None) -> DataFrame:
    """Write each table as Parquet and return a manifest (table, path, rows).

    With the session setting ``cohortlens.output.csv`` on, every non-empty
    table is also written as CSV (header, nulls empty) to ``<name>_csv``,
    copied from the Parquet just written; an empty result writes no CSV.
    """
    partitioned = partitioned or {}
    rows = []
    for name, df in tables.items():
        path = write_parquet(df, f"{folder}/{name}", partitioned.get(name, ()), whole=True)
        rows.append((name, path, _copy_csv(spark, path)))
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def _copy_csv(spark: SparkSession, path: str) -> int:
    """Rows of the Parquet table at ``path``; when CSV copies are on and it
    has rows, also write it as CSV to ``<path>_csv``."""
    written = spark.read.parquet(path)
    count = written.count()
    if count and csv_copies(spark):
        write_csv(written, f"{path}_csv", single_file=False)
    return count


def labour_grid_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the share, age and allocated tables of the labour sheets, the
    rejected cells and the workbooks missing a sheet; return the allocated
    table."""
    folder = f"{output_root(spark, out_dir)}/labour_grid"
    grid = read_table(spark, data_dir, labour_grid.TABLE)
    _publish(spark, {
        "occupation_share": labour_grid.occupation_share_of(grid),
        "occupation_by_age": labour_grid.occupation_by_age_of(grid),
        "allocated_headcount": labour_grid.allocated_headcount_of(grid),
        "grid_rejects": labour_grid.grid_rejects_of(grid),
        "missing_sheets": labour_grid.missing_sheets_of(grid),
    }, folder)
    return spark.read.parquet(f"{folder}/allocated_headcount")


def completions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the conformed rows (partitioned by year), the rejects, the
    national table and its bachelor's and degree-ladder slices; return the
    national table. The delivered rows are scanned twice (conforming and
    validation); every other table is computed from the published conformed
    rows, which also cuts the lineage."""
    folder = f"{output_root(spark, out_dir)}/completions"
    raw = read_table(spark, data_dir, completions.TABLE)
    _copy_csv(spark, write_parquet(completions.completions_clean_of(raw), f"{folder}/completions_clean", ["year"], whole=True))
    clean = spark.read.parquet(f"{folder}/completions_clean")
    national = completions._sum_counts(clean, ["year", "track", "cip4", "AWLEVEL", "award_label"])
    _copy_csv(spark, write_parquet(national, f"{folder}/completions_by_track"))
    national = spark.read.parquet(f"{folder}/completions_by_track")
    _publish(spark, {
        "completions_rejects": completions.completions_rejects_of(raw),
        "bachelors_by_track": national.where(
            (F.col("AWLEVEL") == completions.BACHELORS) & F.col("track").isin(*completions.NAMED_TRACKS)),
        "degree_ladder": completions.degree_ladder_from_clean(clean),
        "track_trend": completions.track_trend_from_clean(clean),
    }, folder)
    return national.select("year", "track", "cip4", "AWLEVEL", "award_label", *completions.COUNTS, "pct_women")


def enrollment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the by-field table with every count column, its computing
    subset and the race breakdown; return the by-field table."""
    folder = f"{output_root(spark, out_dir)}/enrollment"
    wide = read_table(spark, data_dir, enrollment.TABLE)
    _copy_csv(spark, write_parquet(enrollment.enrollment_by_field_of(wide), f"{folder}/enrollment_by_field"))
    by_field = spark.read.parquet(f"{folder}/enrollment_by_field")
    _publish(spark, {
        "enrollment_computing": by_field.where(F.col("gss_code").isin(*enrollment.COMPUTING_FIELDS)),
        "enrollment_race_breakdown": enrollment.enrollment_subset_of(wide),
        "enrollment_change": enrollment.enrollment_change_of(wide),
        "enrollment_column_drift": enrollment.enrollment_column_drift_of(wide),
    }, folder)
    return by_field


def grad_survey_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the variable audit, the four per-wave analyses and the two-wave
    comparison of the graduate survey; return the manifest."""
    folder = f"{output_root(spark, out_dir)}/grad_survey"
    grad = read_table(spark, data_dir, grad_survey.TABLE)
    shares, _ = materialize(grad_survey.share_by_age_of(grad))
    return _publish(spark, {
        "variable_audit": grad_survey.variable_audit_of(grad),
        "share_by_age": shares,
        "share_by_degree_field": grad_survey.share_by_degree_field_of(grad),
        "median_pay_gap": grad_survey.median_pay_gap_of(grad),
        "share_by_group_and_age": grad_survey.share_by_group_and_age_of(grad),
        "wave_change": grad_survey.wave_change_from_shares(shares),
    }, folder)


def protected_release_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the race by age table of women in computing so that no withheld cell follows from published totals: ``public``
    has the published cells only; ``release_status`` is for internal use and names the withheld ones. Returns the latter."""
    folder = f"{output_root(spark, out_dir)}/protected_release"
    cells, _ = materialize(grad_survey.protected_cells_of(read_table(spark, data_dir, grad_survey.TABLE)))
    _publish(spark, {"public": cells.where(F.col("status") == "published").drop("status"), "release_status": cells}, folder)
    return spark.read.parquet(f"{folder}/release_status")


def career_moves_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow graduates in computing to the next wave. Publishes ``respondents`` (one row for each respondent and pair of
    waves, by wave), ``followed`` (those that the next wave reached) and ``career_moves``; returns the last."""
    folder = f"{output_root(spark, out_dir)}/career_moves"
    moves = grad_survey.career_moves_of(read_table(spark, data_dir, grad_survey.TABLE))
    moves = spark.read.parquet(write_parquet(moves, f"{folder}/respondents", ["year"], whole=True))
    _publish(spark, {"followed": moves.where(F.col("outcome").isNotNull()),
                     "career_moves": grad_survey.career_move_shares_of(moves)}, folder)
    return spark.read.parquet(f"{folder}/career_moves")


def doctorate_survey_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the source choice, the prepared respondents and six analyses of
    the doctorate survey; return the manifest.

    The delivery is chosen and the respondents prepared once, written by
    wave; the six analyses read that table (only the columns each needs)
    instead of choosing the delivery again over the raw rows."""
    folder = f"{output_root(spark, out_dir)}/doctorate_survey"
    doc = read_table(spark, data_dir, doctorate_survey.TABLE)
    _copy_csv(spark, write_parquet(doctorate_survey.prepared_of(doc), f"{folder}/respondents", ["year"], whole=True))
    prep = spark.read.parquet(f"{folder}/respondents")
    ds = doctorate_survey
    return _publish(spark, {
        "source_selection": ds.source_selection_of(doc),
        "respondents_prepared": prep.select(*ds.PREPARED_COLUMNS),
        "doctorate_share_by_age": ds.share_by_age_from_prepared(prep),
        "weighted_pay_gap": ds.pay_gap_from_prepared(prep),
        "tenure_funnel": ds.tenure_funnel_from_prepared(prep),
        "doctorate_share_by_group": ds.share_by_group_from_prepared(prep),
        "postdoc_share": ds.postdoc_share_from_prepared(prep),
        "field_comparison": ds.field_comparison_from_prepared(prep),
    }, folder, {"respondents_prepared": ["year"]})


def disclosure_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the reported series and the per-company status table; return
    the per-company summary."""
    folder = f"{output_root(spark, out_dir)}/disclosures"
    disc = read_table(spark, data_dir, disclosures.TABLE)
    _publish(spark, {
        "reported_series": disclosures.reported_series_of(disc),
        "reporting_status": disclosures.reporting_status_of(disc),
    }, folder)
    status = spark.read.parquet(f"{folder}/reporting_status")
    return status.select("company", "status_2025", "last_overall", "last_technical",
                         "last_reported_year", "first_gap_year")


def chart_documents_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four chart documents as JSON (nulls kept); return one row per
    document with its path and JSON text."""
    folder = f"{output_root(spark, out_dir)}/chart_documents"
    docs = {
        "age_profile_document": documents.age_profile_document(spark, data_dir),
        "share_matrix_document": documents.share_matrix_document(spark, data_dir),
        "reporting_document": documents.reporting_document(spark, data_dir),
        "track_trend_document": documents.track_trend_document(spark, data_dir),
    }
    parts = []
    for name, df in docs.items():
        path = write_json_document(df, f"{folder}/{name}")
        parts.append(spark.read.text(path).select(F.lit(name).alias("document"), F.lit(path).alias("path"),
                                                  F.col("value").alias("json")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_deliveries(spark: SparkSession, folders: dict[str, str], data_dir: str) -> DataFrame:
    """Turn folders of delivered files into the input tables the jobs read,
    written as ``<data_dir>/<table>.parquet``; returns one row per table with
    its rows and the files rejected (unreadable, or without a known column).

    ``folders`` maps a table name to the folder (or, for the disclosures and
    the institution directory, the CSV file) holding its deliveries:
    ``completions`` (``cYYYY_a.csv``), ``grad_survey`` (``epcgYY.csv``),
    ``doctorate_survey`` (SAS, Stata, CSV or zip files), ``occupation_grid``
    (``cpsaYYYY.xlsx``), ``enrollment_wide`` (``gssYYYY_Code.xlsx``, sheet
    ``Race``), ``company_disclosures`` and ``institution_directory``. Tables
    not named are left as they are. Each file is decoded by the executors;
    every write replaces its table, so a stopped ingest can be rerun.
    """
    from cohortlens.sources import files

    readers = {
        "completions": lambda p: _listed(completions.completions_from_files(spark, p)),
        "grad_survey": lambda p: _listed(grad_survey.grad_survey_from_files(spark, p)),
        "doctorate_survey": lambda p: _counted(doctorate_survey.doctorate_survey_from_files(spark, p)),
        "occupation_grid": lambda p: _counted(files.read_workbooks(
            spark, p, [labour_grid.SEX_SHEET, labour_grid.AGE_SHEET], "cpsa*.xlsx")),
        "enrollment_wide": lambda p: _counted(files.read_sheet_tables(
            spark, p, "Race", "gss*.xlsx", numeric_suffix="_v", integer_columns=["institution_id", "gss_code"])),
        "company_disclosures": lambda p: (disclosures.company_disclosures_from_csv(spark, p), 0),
        "institution_directory": lambda p: (_text_csv(spark, p), 0),
    }
    unknown = set(folders) - set(readers)
    if unknown:
        raise ValueError(f"no reader for {sorted(unknown)}")
    rows = []
    for name, path in folders.items():
        table, rejected = readers[name](path)
        out = write_parquet(table, f"{data_dir.rstrip('/')}/{name}.parquet")
        rows.append((name, spark.read.parquet(out).count(), rejected))
    return spark.createDataFrame(rows, "table string, rows bigint, rejected_files bigint")


def _text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header as text columns with lower-case names."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    return raw.toDF(*[c.strip().lower() for c in raw.columns])


def _listed(result) -> tuple[DataFrame, int]:
    table, problems = result
    return table, len(problems)


def _counted(result) -> tuple[DataFrame, int]:
    table, rejects = result
    return table, rejects.select("source_file").distinct().count()


JOBS = {
    "labour_grid_job": labour_grid_job,
    "completions_job": completions_job,
    "enrollment_job": enrollment_job,
    "grad_survey_job": grad_survey_job,
    "doctorate_survey_job": doctorate_survey_job,
    "disclosure_job": disclosure_job,
    "chart_documents_job": chart_documents_job,
}


def run_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> list[tuple[str, bool]]:
    """Run every job in the fixed order; a failing job does not stop the next."""
    results = []
    for name in JOB_ORDER:
        try:
            JOBS[name](spark, data_dir, out_dir).count()
            results.append((name, True))
        except Exception:
            traceback.print_exc(file=sys.stderr)
            results.append((name, False))
    return results


def run_all_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per job with whether it finished without error."""
    return spark.createDataFrame(run_jobs(spark, data_dir, out_dir), "job string, succeeded boolean")


def main(argv: list[str] | None = None) -> int:
    from cohortlens.session import local_session

    args = sys.argv[1:] if argv is None else argv
    if not args:
        print("usage: python -m cohortlens.plans.jobs <data_dir> [<output_root>]", file=sys.stderr)
        return 2
    spark = SparkSession.getActiveSession() or local_session()
    results = run_jobs(spark, args[0], args[1] if len(args) > 1 else None)
    for name, ok in results:
        print(f"{name}\t{'ok' if ok else 'FAILED'}")
    return 0 if all(ok for _, ok in results) else 1


if __name__ == "__main__":
    sys.exit(main())
