"""Ingest delivered files: discover waves, read drifting CSV layouts, and decode
workbooks, Stata files and archives on the executors.

Binary formats cannot be split, so parallelism is across files: Spark lists
the files (``binaryFile``), each task decodes whole files with
``mapInPandas`` and emits typed rows plus an ``error`` column, so a corrupt
file becomes a reject row instead of failing the job. A single file must fit
in a task's memory (and ``binaryFile`` stops at 2 GB).
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import number, strip_edges, whole_number
from cohortlens.operators.harmonize import alias_candidates
from cohortlens.operators.joins import join_small

GRID_SCHEMA = "source_file string, sheet string, row_idx int, cells array<string>, error string"
MEMBER_SCHEMA = "archive string, member string, size bigint, error string"
# Words that mark documentation members of an archive (never data).
DOC_WORDS = ["codebook", "readme", "guide", "layout"]
# Member formats in order of preference.
FORMAT_ORDER = ["csv", "CSV", "dta", "sas7bdat"]


# ---- discovery -------------------------------------------------------------

def year_from_name(name) -> F.Column:
    """Wave year from a file name: four digits (``gss2024_Code``), else two
    digits after the letters (``epcg19`` is 2019)."""
    four = F.regexp_extract(name, r"(?:^|[^0-9])((?:19|20)[0-9]{2})(?:[^0-9]|$)", 1)
    two = F.regexp_extract(name, r"^[A-Za-z]+([0-9]{2})(?:[^0-9]|$)", 1)
    return F.when(four != "", four.cast("int")).when(two != "", (two.cast("int") + 2000))


def discover(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """Files under ``root`` (recursively) whose name matches ``glob``: path,
    file name, size, wave year and modification time. Only metadata is read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(root).select("path", "length", "modificationTime"))
    name = F.element_at(F.split("path", "/"), -1)
    return files.select("path", name.alias("file_name"), F.col("length").alias("size"),
                        year_from_name(name).alias("year"), F.col("modificationTime").alias("modified"))


# ---- delimited text --------------------------------------------------------

def read_csv_wave(spark: SparkSession, path: str, year: int,
                  variables: Mapping[str, Sequence[str]], keep_names: bool = False) -> DataFrame | None:
    """One delivered CSV as text columns under logical names.

    The header is read first and each logical variable resolved against it
    (aliases in order, exact then case-insensitive); only the resolved
    columns are read. Returns None when no variable resolves.

    With ``keep_names`` every column that an alias of a variable names is
    kept under its delivered name, upper-cased, so analyses that resolve the
    aliases themselves read the file as delivered; ``source_file`` names the
    file.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    picks = []
    for name, aliases in variables.items():
        hits = alias_candidates(raw.columns, aliases)
        if hits and keep_names:
            picks += [F.col(f"`{h}`").cast("string").alias(h.upper()) for h in hits]
        elif hits:
            picks.append(F.col(f"`{hits[0]}`").cast("string").alias(name))
    if not picks:
        return None
    if keep_names:
        picks.insert(0, F.lit(path.rsplit("/", 1)[-1]).alias("source_file"))
    return raw.select(F.lit(int(year)).alias("wave"), *picks)


def read_csv_waves(spark: SparkSession, files: Mapping[int, str | Sequence[str]],
                   variables: Mapping[str, Sequence[str]],
                   keep_names: bool = False) -> tuple[DataFrame, list[tuple[int, str, str]]]:
    """Stack yearly CSV deliveries (one or more files a year) by logical column name.

    Each file is read with its own header (one read per layout), since one
    read over files with different column orders would misassign values.
    Missing or unreadable files and files without any known column are
    skipped and reported as ``(year, path, reason)``.
    """
    frames, problems = [], []
    listed = [(year, path) for year, paths in sorted(files.items())
              for path in ([paths] if isinstance(paths, str) else paths)]
    for year, path in listed:
        try:
            df = read_csv_wave(spark, path, year, variables, keep_names)
        except Exception as exc:
            problems.append((year, path, f"unreadable: {type(exc).__name__}"))
            continue
        if df is None:
            problems.append((year, path, "no known column"))
            continue
        frames.append(df)
    if not frames:
        cols = ", ".join(f"`{v}` string" for v in variables)
        return spark.createDataFrame([], f"wave int, {cols}"), problems
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out, problems


def is_documentation(file_name: F.Column, words: Sequence[str] = DOC_WORDS) -> F.Column:
    """Whether a file name holds one of the words that mark documentation."""
    return F.lower(file_name).rlike("|".join(map(re.escape, words)))


def read_csv_tables(spark: SparkSession, root: str, columns: Sequence[str],
                    doc_words: Sequence[str] = DOC_WORDS) -> DataFrame:
    """Every CSV file under ``root`` as text columns, in the form of ``decode_tables``.

    Spark reads each file by its own header and splits the large ones.
    Documentation files are left out; an unreadable file, or one without any
    wanted column, gives a row with ``error`` set. Only the file listing
    reaches the driver.
    """
    found = discover(spark, root, "*.[cC][sS][vV]").where(~is_documentation(F.col("file_name"), doc_words))
    names = ["source_file", *columns, "error"]
    tables, problems = [], []
    for f in found.collect():
        try:
            table = read_csv_wave(spark, f.path, f.year or 0, {c: [c] for c in columns})
        except Exception as exc:
            problems.append((f.file_name, f"unreadable: {type(exc).__name__}"))
            continue
        if table is None:
            problems.append((f.file_name, "no known column"))
            continue
        tables.append(table.drop("wave").withColumn("source_file", F.lit(f.file_name)))
    out = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in names))
    for table in [*tables, spark.createDataFrame(problems, "source_file string, error string")]:
        out = out.unionByName(table, allowMissingColumns=True)
    return out.select(*names)


# ---- workbooks -------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    return shared[int(v.text)] if kind == "s" else v.text


def sheet_rows(content: bytes, sheets: Sequence[str]) -> Iterator[tuple[str, int, list]]:
    """Rows of the named sheets of an .xlsx file as ``(sheet, row_idx, cells)``,
    cells placed by column letter (gaps are None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        for s in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            name = s.get("name")
            if name not in sheets:
                continue
            target = targets[s.get(f"{{{_NS['r']}}}id")].lstrip("/")
            target = target if target.startswith("xl/") else f"xl/{target}"
            data = ET.fromstring(z.read(target)).find("m:sheetData", _NS)
            for row in data.findall("m:row", _NS):
                cells: list = []
                for c in row.findall("m:c", _NS):
                    i = _column_index(c.get("r"))
                    cells.extend([None] * (i + 1 - len(cells)))
                    cells[i] = _cell_text(c, shared)
                yield name, int(row.get("r")) - 1, cells


def decode_workbooks(files: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Decode ``binaryFile`` rows (``path``, ``content``) into the positional grid
    ``(source_file, sheet, row_idx, cells, error)``. A file that cannot be read,
    or lacks a wanted sheet, gives a row with ``error`` set."""
    wanted = list(sheets)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rsplit("/", 1)[-1]
                try:
                    seen = set()
                    for sheet, idx, cells in sheet_rows(bytes(content), wanted):
                        seen.add(sheet)
                        out.append((name, sheet, idx, cells, None))
                    for sheet in wanted:
                        if sheet not in seen:
                            out.append((name, sheet, None, None, "sheet not found"))
                except Exception as exc:
                    out.append((name, None, None, None, f"unreadable: {type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["source_file", "sheet", "row_idx", "cells", "error"])

    return files.select("path", "content").mapInPandas(decode, GRID_SCHEMA)


def read_workbooks(spark: SparkSession, root: str, sheets: Sequence[str],
                   glob: str = "*.xlsx") -> tuple[DataFrame, DataFrame]:
    """Decode every workbook under ``root``; returns (grid, rejects)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true").load(root)
    decoded = decode_workbooks(files, sheets)
    grid = decoded.where(F.col("error").isNull()).drop("error")
    rejects = decoded.where(F.col("error").isNotNull()).select("source_file", "sheet", "error")
    return grid, rejects


def sheet_table(grid: DataFrame, header_row: int = 0, numeric_suffix: str | None = None,
                integer_columns: Sequence[str] = ()) -> DataFrame:
    """Decoded sheets with a header row as one table stacked by column name.

    Each file's header row names its own columns, so files whose columns
    come in different orders or go missing stack correctly; a column a file
    lacks is null there. The header of every file is a one-row-per-file
    side, joined to the data rows with its size checked; the set of column
    names is a distinct aggregate of the headers (bounded by the width of
    the files), read to build one projection. Values stay text, except
    columns ending in ``numeric_suffix``, which are parsed as numbers, and
    ``integer_columns``, parsed as whole numbers (junk becomes null in both).
    ``year`` is the year column where a file has one and it holds a value,
    else the year in the file name.
    """
    headers = grid.where(F.col("row_idx") == header_row).select(
        "source_file", "sheet", F.transform("cells", lambda c: strip_edges(c)).alias("_names"))
    rows = grid.where(F.col("row_idx") > header_row)
    joined = join_small(rows, headers, ["source_file", "sheet"])
    names = sorted(r[0] for r in headers.select(F.explode("_names").alias("n"))
                   .where(F.col("n").isNotNull() & (F.col("n") != "")).distinct().collect())

    def cell(name: str) -> F.Column:
        pos = F.array_position(F.col("_names"), F.lit(name))
        text = F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))
        if name in integer_columns:
            return whole_number(text, "bigint")
        return number(text) if numeric_suffix and name.endswith(numeric_suffix) else text

    out = joined.select("source_file", *[cell(n).alias(n) for n in names if n not in ("source_file",)])
    from_name = year_from_name(F.col("source_file"))
    year = F.coalesce(whole_number("year"), from_name) if "year" in names else from_name
    return out.withColumn("year", year)


def read_sheet_tables(spark: SparkSession, root: str, sheet: str, glob: str = "*.xlsx",
                      numeric_suffix: str | None = None,
                      integer_columns: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Decode one named sheet with a header row from every workbook under
    ``root`` and stack the files by column name; returns (table, rejects)."""
    grid, rejects = read_workbooks(spark, root, [sheet], glob)
    return sheet_table(grid, numeric_suffix=numeric_suffix, integer_columns=integer_columns), rejects


# ---- Stata, SAS and delimited members --------------------------------------

def _frame_from_bytes(name: str, content: bytes, columns: Sequence[str] | None,
                      chunksize: int) -> Iterator[pd.DataFrame]:
    lower = name.lower()
    buf = io.BytesIO(content)
    if lower.endswith(".dta"):
        reader = pd.read_stata(buf, columns=list(columns) if columns else None, chunksize=chunksize,
                               convert_categoricals=False)
        with reader:
            yield from reader
    elif lower.endswith(".sas7bdat"):
        yield from pd.read_sas(buf, format="sas7bdat", encoding="latin-1", chunksize=chunksize)
    elif lower.endswith(".csv"):
        yield from pd.read_csv(buf, dtype=str, chunksize=chunksize, keep_default_na=False,
                               na_values=[""])
    else:
        raise ValueError(f"unknown format: {name}")


def decode_tables(files: DataFrame, columns: Sequence[str], chunksize: int = 50_000) -> DataFrame:
    """Decode Stata, SAS or CSV files (``binaryFile`` rows) into text columns.

    Every wanted column comes out as a string (absent ones null, codes kept
    as codes rather than labels) with the source file and an error column;
    rows are produced in chunks so a large file never sits in memory twice.
    """
    wanted = list(columns)
    schema = "source_file string, " + ", ".join(f"`{c}` string" for c in wanted) + ", error string"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _decode_frame(batch, wanted, chunksize)

    return files.select("path", "content").mapInPandas(decode, schema)


def archive_members(files: DataFrame) -> DataFrame:
    """List the members of zip archives (``binaryFile`` rows): archive, member
    name and size; an unreadable archive gives one row with ``error``."""
    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                        for info in z.infolist():
                            if not info.is_dir():
                                out.append((path, info.filename, info.file_size, None))
                except Exception as exc:
                    out.append((path, None, None, f"unreadable: {type(exc).__name__}"))
            yield pd.DataFrame(out, columns=["archive", "member", "size", "error"])

    return files.select("path", "content").mapInPandas(listing, MEMBER_SCHEMA)


def choose_members(members: DataFrame, extra_doc_words: Sequence[str] = (),
                   formats: Sequence[str] = FORMAT_ORDER) -> DataFrame:
    """Per archive, the data member to decode: documentation members are
    ignored, then the largest member of the first preferred format wins."""
    base = F.element_at(F.split("member", "/"), -1)
    is_doc = is_documentation(base, [*DOC_WORDS, *extra_doc_words])
    ext = F.element_at(F.split(base, r"\."), -1)
    rank = F.array_position(F.array(*[F.lit(f) for f in formats]), ext)
    cands = members.where(F.col("error").isNull() & ~is_doc & (rank > 0)).withColumn("_rank", rank)
    w = Window.partitionBy("archive").orderBy(F.col("_rank"), F.col("size").desc(), F.col("member"))
    return cands.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1) \
        .select("archive", "member", "size")


def decode_archive_members(spark: SparkSession, root: str, columns: Sequence[str],
                           glob: str = "*.zip", extra_doc_words: Sequence[str] = ()) -> DataFrame:
    """Decode the chosen data member of every archive under ``root``;
    ``source_file`` is ``<archive>!<member>``. An archive that cannot be read,
    has no data member or holds a damaged one gives a row with ``error`` set."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true").load(root)
    chosen = choose_members(archive_members(files), extra_doc_words)
    # One chosen member per archive: the side is checked for size and the
    # archive contents are never shuffled.
    pairs = join_small(files, chosen.select(F.col("archive").alias("path"), "member"), ["path"], "left")
    wanted = list(columns)
    schema = "source_file string, " + ", ".join(f"`{c}` string" for c in wanted) + ", error string"

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content, member in zip(batch["path"], batch["content"], batch["member"]):
                # source_file is "<archive>!<member>", both without folders.
                name = path.rsplit("/", 1)[-1]
                try:
                    with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                        if not isinstance(member, str):
                            yield _reject(name, wanted, "no data file")
                            continue
                        name = f"{name}!{member.rsplit('/', 1)[-1]}"
                        data = z.read(member)
                except Exception as exc:
                    yield _reject(name, wanted, f"unreadable: {type(exc).__name__}")
                    continue
                inner = pd.DataFrame({"path": [name], "content": [data]})
                yield from _decode_frame(inner, wanted)

    return pairs.select("path", "content", "member").mapInPandas(decode, schema)


def _reject(name: str, wanted: list[str], reason: str) -> pd.DataFrame:
    return pd.DataFrame([{"source_file": name, **{c: None for c in wanted}, "error": reason}])


def _decode_frame(batch: pd.DataFrame, wanted: list[str],
                  chunksize: int = 50_000) -> Iterator[pd.DataFrame]:
    """Decode each (path, content) row into chunks of text columns."""
    for path, content in zip(batch["path"], batch["content"]):
        name = path.rsplit("/", 1)[-1]
        try:
            for chunk in _frame_from_bytes(name, bytes(content), None, chunksize):
                upper = {c.upper(): c for c in chunk.columns}
                out = pd.DataFrame({"source_file": name}, index=chunk.index)
                for c in wanted:
                    src = upper.get(c.upper())
                    out[c] = None if src is None else chunk[src].map(_as_text)
                out["error"] = None
                yield out
        except Exception as exc:
            yield _reject(name, wanted, f"unreadable: {type(exc).__name__}")


def _as_text(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)
