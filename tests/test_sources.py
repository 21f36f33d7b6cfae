"""Ingestion round trips: files are generated into a fresh folder, decoded by
Spark tasks and compared with what was written."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from cohortlens.plans import grad_survey
from cohortlens.sources import files
from tests.xlsx_writer import write_xlsx


def _trim(cells):
    cells = list(cells)
    while cells and cells[-1] is None:
        cells.pop()
    return cells


def test_year_from_file_names(spark):
    names = ["epcg19.csv", "gss2024_Code.xlsx", "Doctorate_Recipients_2021.zip", "cpsa2015.xlsx", "notes.txt"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(files.year_from_name(F.col("n"))).collect()] == [2019, 2024, 2021, 2015, None]


def test_csv_waves_resolve_drifting_headers(spark):
    folder = tempfile.mkdtemp(prefix="cohortlens-csv-")
    # Made-up respondent rows; the two waves name and order their columns differently.
    pd.DataFrame({"SEX": ["F", "M"], "agegr": ["30", "40"], "N2OCPRMG": ["1", "2"], "WTSURVY": ["2.5", ""]}) \
        .to_csv(os.path.join(folder, "epcg19.csv"), index=False)
    pd.DataFrame({"WTSURVY": ["1"], "NOCPRMG": ["1"], "GENDER": ["2"], "AGEGR": ["25"]}) \
        .to_csv(os.path.join(folder, "epcg21.csv"), index=False)
    pd.DataFrame({"OTHER": ["x"]}).to_csv(os.path.join(folder, "epcg23.csv"), index=False)
    found = files.discover(spark, folder, "epcg*.csv").collect()
    paths = {r.year: r.path for r in found}
    paths[2025] = os.path.join(folder, "epcg25.csv")
    variables = {k: grad_survey.VARIABLES[k] for k in ["sex", "age_group", "occupation", "weight"]}
    df, problems = files.read_csv_waves(spark, paths, variables)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(2019, "F", "30", "1", "2.5"), (2019, "M", "40", "2", None), (2021, "2", "25", "1", "1")]
    assert sorted((y, reason.split(":")[0]) for y, _, reason in problems) == [(2023, "no known column"),
                                                                              (2025, "unreadable")]


def test_stata_decode_keeps_codes_as_text(spark):
    folder = tempfile.mkdtemp(prefix="cohortlens-dta-")
    frame = pd.DataFrame({"SEX": ["F", "M", "F"], "AGEGRP": [30, 45, 70], "WTSURVY": [1.5, 2.0, None]})
    frame.to_stata(os.path.join(folder, "epsd19.dta"), write_index=False)
    raw = spark.read.format("binaryFile").load(os.path.join(folder, "epsd19.dta"))
    out = files.decode_tables(raw, ["SEX", "AGEGRP", "WTSURVY", "SALARYP"]).collect()
    assert sorted((r.SEX, r.AGEGRP, r.WTSURVY, r.SALARYP) for r in out) == \
        [("F", "30", "1.5", None), ("F", "70", None, None), ("M", "45", "2", None)]


def test_archive_member_choice_and_decode(spark):
    folder = tempfile.mkdtemp(prefix="cohortlens-zip-")
    path = os.path.join(folder, "Doctorate_Recipients_2021.zip")
    dta = os.path.join(folder, "b.dta")
    pd.DataFrame({"SEX": ["M"] * 50}).to_stata(dta, write_index=False)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("docs/codebook.csv", "x\n" + "1\n" * 5000)
        z.writestr("data/a.csv", "SEX,AGEGRP\nF,30\nM,40\n")
        z.write(dta, "data/b.dta")
    raw = spark.read.format("binaryFile").load(folder)
    chosen = files.choose_members(files.archive_members(raw)).collect()
    assert [r.member for r in chosen] == ["data/a.csv"]
    decoded = files.decode_archive_members(spark, folder, ["SEX", "AGEGRP"]).collect()
    assert sorted((r.SEX, r.AGEGRP) for r in decoded) == [("F", "30"), ("M", "40")]


def test_damaged_archives_are_reported(spark):
    """The archives are made up and damaged on purpose."""
    folder = tempfile.mkdtemp(prefix="cohortlens-damaged-")
    with open(os.path.join(folder, "broken_2019.zip"), "wb") as fh:
        fh.write(b"not an archive")
    with zipfile.ZipFile(os.path.join(folder, "notes_2021.zip"), "w") as z:
        z.writestr("readme.txt", "no data here")
    with zipfile.ZipFile(os.path.join(folder, "good_2023.zip"), "w") as z:
        z.writestr("epsd23.csv", "SEX\nF\n")
        z.writestr("dpsd23.csv", "SEX\n" + "variable\n" * 100)  # describes the variables
    damaged = os.path.join(folder, "member_2017.zip")
    with zipfile.ZipFile(damaged, "w") as z:
        z.writestr("epsd17.csv", "SEX\nMMMMMMMM\n")
    with open(damaged, "rb") as fh:
        content = fh.read()
    with open(damaged, "wb") as fh:
        fh.write(content.replace(b"MMMMMMMM", b"MMMMFMMM", 1))  # the checksum no longer fits
    rows = files.decode_archive_members(spark, folder, ["SEX"], extra_doc_words=["dpsd"]).collect()
    assert sorted((r.source_file, r.SEX, r.error) for r in rows if r.error is None) == [("good_2023.zip!epsd23.csv", "F", None)]
    assert {r.source_file: r.error for r in rows if r.error} == {
        "broken_2019.zip": "unreadable: BadZipFile", "notes_2021.zip": "no data file",
        "member_2017.zip!epsd17.csv": "unreadable: BadZipFile"}


def test_header_sheets_stack_by_column_name(spark, sf_tiny):
    from cohortlens.plans import enrollment

    wide = pd.read_parquet(os.path.join(sf_tiny, "enrollment_wide.parquet"))
    books = sorted(wide.source_file.unique())[:3]
    folder = tempfile.mkdtemp(prefix="cohortlens-sheets-")
    for i, book in enumerate(books):
        part = wide[wide.source_file == book].drop(columns=["source_file"])
        part = part.loc[:, part.notna().any()]  # a wave delivers only the columns it fills
        cols = list(part.columns)
        cols = cols[::-1] if i % 2 else cols  # and in its own order
        rows = [(0, cols)] + [(j + 1, [None if pd.isna(v) else v for v in rec])
                              for j, rec in enumerate(part[cols].itertuples(index=False))]
        write_xlsx(os.path.join(folder, book), {"Race": rows})
    table, rejects = files.read_sheet_tables(spark, folder, "Race", numeric_suffix="_v",
                                             integer_columns=["institution_id", "gss_code"])
    assert rejects.count() == 0
    got = enrollment.enrollment_by_field_of(table)
    want = enrollment.enrollment_by_field_of(
        spark.read.parquet(os.path.join(sf_tiny, "enrollment_wide.parquet")).where(F.col("source_file").isin(books)))
    cols = [c for c in want.columns if c in got.columns]
    for c in want.columns:
        if c not in got.columns:  # measures no delivered file fills are absent, not zero
            assert want.agg(F.max(c)).first()[0] in (0.0, None), c
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_graduate_analyses_run_on_delivered_csv_files(spark, sf_tiny):
    grad = pd.read_parquet(os.path.join(sf_tiny, "grad_survey.parquet"))
    folder = tempfile.mkdtemp(prefix="cohortlens-epcg-")
    for i, (wave, part) in enumerate(grad.groupby("wave")):
        part = part.drop(columns=["wave", "source_file"]).rename(columns={"resp_id": "REFID"})
        part = part.loc[:, part.notna().any()]  # a wave delivers only the columns it uses
        cols = list(part.columns)[::-1] if i % 2 else list(part.columns)
        part = part[cols].rename(columns={"AGEGR": "agegr"} if i == 1 else {})  # header case drifts
        part.to_csv(os.path.join(folder, f"epcg{int(wave) % 100:02d}.csv"), index=False)
    table, problems = grad_survey.grad_survey_from_files(spark, folder)
    assert problems == [] and table.count() == len(grad)
    first = sorted(os.listdir(folder))[0]
    with open(os.path.join(folder, first), "rb") as src, open(os.path.join(folder, first[:-4] + "b.csv"), "wb") as dst:
        dst.write(src.read())  # a second file of one wave
    again, problems = grad_survey.grad_survey_from_files(spark, folder)
    rows = {r["source_file"]: r["count"] for r in again.groupBy("source_file").count().collect()}
    assert problems == [] and again.count() == len(grad) + rows[first]
    assert rows[first[:-4] + "b.csv"] == rows[first]
    original = spark.read.parquet(os.path.join(sf_tiny, "grad_survey.parquet"))
    for fn in [grad_survey.share_by_age_of, grad_survey.share_by_degree_field_of,
               grad_survey.median_pay_gap_of,
               lambda g: grad_survey.share_by_group_and_age_of(g, group_min=5, cell_min=2)]:
        a, b = fn(table), fn(original)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ids = {r.resp_id for r in table.select("resp_id").collect()}
    assert ids == set(grad.resp_id)


def test_doctorate_analyses_run_on_delivered_files(spark, sf_tiny):
    from cohortlens.plans import doctorate_survey

    doc = pd.read_parquet(os.path.join(sf_tiny, "doctorate_survey.parquet"))
    folder = tempfile.mkdtemp(prefix="cohortlens-epsd-")
    for (wave, fmt), part in doc.groupby(["wave", "source_format"]):
        part = part.drop(columns=["wave", "source_format"]).rename(columns={"resp_id": "REFID"})
        stem = f"epsd{int(wave) % 100:02d}"
        if fmt == "csv":
            part.to_csv(os.path.join(folder, f"{stem}.csv"), index=False)
        elif fmt == "zip:csv":
            with zipfile.ZipFile(os.path.join(folder, f"Doctorate_Recipients_{int(wave)}.zip"), "w") as z:
                z.writestr("data/readme.txt", "made-up notes for the test")
                z.writestr("data/codebook.csv", "x\n" * 4000)
                z.writestr(f"data/{stem}.csv", part.to_csv(index=False))
        else:  # SAS files cannot be written here; those waves are delivered as Stata
            part = part.astype({c: "float64" for c in ["AGEGRP", "NDGMEMG", "N2OCPRMG", "RACETHMP", "LFSTAT"]})
            part.to_stata(os.path.join(folder, f"{stem}.dta"), write_index=False)
    with open(os.path.join(folder, "epsd25.dta"), "wb") as fh:
        fh.write(b"not a stata file")  # deliberately corrupt input made up for the test
    table, rejects = doctorate_survey.doctorate_survey_from_files(spark, folder)
    assert [r.source_file for r in rejects.collect()] == ["epsd25.dta"]
    original = spark.read.parquet(os.path.join(sf_tiny, "doctorate_survey.parquet"))
    chosen = {r.year: r.chosen for r in doctorate_survey.source_selection_of(table).collect()}
    assert chosen[2019] == "csv" and table.count() == len(doc)
    for fn in [doctorate_survey.respondents_prepared_of, doctorate_survey.doctorate_share_by_age_of,
               doctorate_survey.tenure_funnel_of, doctorate_survey.postdoc_share_of,
               doctorate_survey.field_comparison_of, doctorate_survey.weighted_pay_gap_of]:
        a, b = fn(table), fn(original)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, fn.__name__


def test_completions_tables_from_delivered_csv_files(spark, sf_tiny):
    from cohortlens.plans import completions

    raw = pd.read_parquet(os.path.join(sf_tiny, "completions.parquet"))
    folder = tempfile.mkdtemp(prefix="cohortlens-ipeds-")
    for i, (year, part) in enumerate(raw.groupby("year")):
        part = part.drop(columns=["year", "loaded_at"])
        part.columns = [c.upper() if i % 2 else c for c in part.columns]  # header case drifts
        cols = list(part.columns)[::-1] if i % 3 == 0 else list(part.columns)
        part[cols].astype("object").to_csv(os.path.join(folder, f"c{int(year)}_a.csv"), index=False)
    table, problems = completions.completions_from_files(spark, folder)
    assert problems == [] and table.count() == len(raw)
    assert dict(table.dtypes)["cipcode"] == "string"
    original = spark.read.parquet(os.path.join(sf_tiny, "completions.parquet"))
    for fn in [completions.completions_by_track_of, completions.completions_rejects_of,
               completions.institutions_by_track_of]:
        cols = [c for c in fn(original).columns if c != "loaded_at"]
        a, b = fn(table).select(*cols), fn(original).select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, fn.__name__


def test_disclosures_from_their_csv_file(spark, odd_dir):
    from cohortlens.plans import disclosures

    frame = pd.read_parquet(os.path.join(odd_dir, "company_disclosures.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="cohortlens-disc-"), "company_disclosures.csv")
    frame.to_csv(path, index=False)
    table = disclosures.company_disclosures_from_csv(spark, path)
    original = spark.read.parquet(os.path.join(odd_dir, "company_disclosures.parquet"))
    for fn in [disclosures.reporting_status_of, disclosures.reported_series_of]:
        a, b = fn(table), fn(original)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, fn.__name__
