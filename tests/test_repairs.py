"""Deliveries that change between runs, long ids and shares on a rounding edge.
All rows are made up for the tests."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import share_pct, whole_number
from cohortlens.plans import enrollment, grad_survey
from cohortlens.session import input_tag, work_dir
from cohortlens.sources.sinks import write_parquet
from cohortlens.streaming import completions as stream


def test_share_on_a_rounding_edge(spark):
    row = spark.createDataFrame([(23, 80), (1, 0)], "w long, t long").select(share_pct("w", "t").alias("p")).collect()
    assert [r["p"] for r in row] == [28.8, None]


def test_long_ids_are_kept(spark):
    frame = spark.createDataFrame([("3000000000",), ("1.5",)], "id string").select(whole_number("id", "bigint").alias("id"))
    assert [r["id"] for r in frame.collect()] == [3_000_000_000, None]


def test_whole_table_is_replaced(spark, scratch):
    path = f"{scratch}/table"
    write_parquet(spark.createDataFrame([(1, 2019), (2, 2020)], "n int, year int"), path, ["year"], whole=True)
    write_parquet(spark.createDataFrame([(3, 2020)], "n int, year int"), path, ["year"], whole=True)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 2020)]
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("int").alias("n"), F.lit(2021).alias("year"))
    with pytest.raises(Exception, match="made to fail"):
        write_parquet(broken, path, ["year"], whole=True)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 2020)]


def test_variable_found_by_a_lower_case_header(spark):
    rows = [(1, 2019, "F", "25"), (2, 2019, "M", "25"), (3, 2019, "F", "30")]
    frame = spark.createDataFrame(rows, "resp_id long, wave int, SEX string, agegr string")
    audit = {r["variable"]: r for r in grad_survey.variable_audit_of(frame).collect()}
    assert [tuple(v) for v in audit["age_group"]["top_values"]] == [("25", 2), ("30", 1)]
    domains = {r["variable"]: r["values"] for r in grad_survey.code_domains_of(frame).collect()}
    assert domains["age_group"] == ["25", "30"]


def test_postdoc_share(spark):
    rows = [(1, 106, 2020, "a", 3.0, 8.0), (2, 106, 2020, "a", None, 2.0), (3, 712, 2020, "a", None, None)]
    frame = spark.createDataFrame(rows, "institution_id long, gss_code int, year int, source_file string, "
                                        "pd_wmen_all_races_v double, pd_tot_all_races_v double")
    found = {r["gss_code"]: tuple(r)[2:] for r in enrollment.enrollment_postdoc_share_of(frame).collect()}
    assert found == {106: ("Computer science", 3.0, 10.0, 30.0), 712: ("Mathematics", 0.0, 0.0, None)}


SCHEMA = ("unitid long, year int, cipcode string, majornum int, awlevel int, ctotalt long, ctotalw long, "
          "ctotalm long, loaded_at timestamp_ntz")


def test_unreadable_state_stops_the_batch(spark, scratch):
    batch = spark.createDataFrame([(1, 2020, "11.0101", 1, 5, 3, 1, 2, None)], SCHEMA)
    stream.apply_batch(spark, batch.limit(0), scratch)
    stream.apply_batch(spark, batch, scratch)
    assert spark.read.parquet(f"{scratch}/current").count() == 1
    [folder] = glob.glob(f"{scratch}/current/year=2020/part=*/slot=0")
    with open(f"{folder}/broken.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        stream.apply_batch(spark, batch, scratch)


def test_batch_rewrites_only_its_own_parts(spark, scratch):
    first = spark.createDataFrame([(i, 2020, "11.0101", 1, 5, 3, 1, 2, None) for i in range(100)], SCHEMA)
    stream.apply_batch(spark, first, scratch)
    parts = set(glob.glob(f"{scratch}/current/year=2020/part=*"))
    revision = spark.createDataFrame([(7, 2020, "11.0101", 1, 5, 9, 4, 5, None)], SCHEMA)
    for _ in range(3):  # repeated, as after a stop
        stream.apply_batch(spark, revision, scratch)
        rewritten = glob.glob(f"{scratch}/current/year=2020/part=*/slot=1")
        assert len(rewritten) == 1 and len(parts) == stream.PARTS
        state = {r["unitid"]: r["ctotalt"] for r in stream.current_state(spark, scratch).collect()}
        assert state == {i: 9 if i == 7 else 3 for i in range(100)}


def test_staged_copies_are_deleted_after_the_write(spark, scratch):
    staged = lambda: set(glob.glob(f"{work_dir(spark).removeprefix('file:')}/staged-*"))
    before = staged()
    df = spark.range(5)
    for _ in range(2):
        write_parquet(df, f"{scratch}/table")
        df = spark.read.parquet(f"{scratch}/table")
    assert df.count() == 5 and staged() == before


def test_input_tag_of_a_store_path_is_fixed(monkeypatch, tmp_path):
    tag = input_tag("s3a://bucket/data")
    monkeypatch.chdir(tmp_path)
    assert input_tag("s3a://bucket/data/") == tag
