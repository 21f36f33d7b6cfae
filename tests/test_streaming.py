"""Streaming jobs stopped and restarted part-way end with the batch answer."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.plans import completions, grad_survey
from cohortlens.streaming import completions as completions_stream
from cohortlens.streaming import grad_survey as grad_stream


def _deliver(src: str, dest_dir: str, name: str, parts: int, upto: int) -> None:
    """Split a table into ``parts`` delivery files and place the first ``upto``."""
    table = pq.read_table(src)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(upto):
        chunk = table.slice(i * step, step)
        path = os.path.join(folder, f"delivery-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(chunk, path)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_completions_stream_restarts_without_loss_or_duplicates(spark, odd_dir):
    src = os.path.join(odd_dir, "completions.parquet")
    inbox = tempfile.mkdtemp(prefix="cohortlens-inbox-")
    _deliver(src, inbox, "completions", 6, 2)
    completions_stream.run(spark, inbox, max_files_per_trigger=1)
    _deliver(src, inbox, "completions", 6, 6)
    home = completions_stream.run(spark, inbox, max_files_per_trigger=2)
    completions_stream.run(spark, inbox)  # a restart with nothing new changes nothing
    raw = spark.read.parquet(src)
    _same(completions_stream.current_state(spark, home), completions.completions_upsert_of(raw))
    _same(completions_stream.totals(spark, home),
          completions.bachelor_totals_of(completions.completions_upsert_of(raw)))


def test_deliveries_count_after_a_lost_checkpoint(spark, sf_tiny):
    src = os.path.join(sf_tiny, "completions.parquet")
    inbox = tempfile.mkdtemp(prefix="cohortlens-inbox-")
    _deliver(src, inbox, "completions", 4, 4)
    home = completions_stream.run(spark, inbox, max_files_per_trigger=1)
    os.rename(f"{home}/checkpoint", f"{home}/lost")
    newer = spark.read.parquet(src).selectExpr(
        "unitid", "year", "cipcode", "majornum", "awlevel", "ctotalt + 1000 AS ctotalt", "ctotalw", "ctotalm",
        "loaded_at + INTERVAL 900 DAYS AS loaded_at").toPandas()
    pq.write_table(pa.Table.from_pandas(newer, schema=pq.read_schema(src), preserve_index=False),
                   os.path.join(inbox, "completions.parquet", "a-newer.parquet"))
    completions_stream.run(spark, inbox, max_files_per_trigger=1)
    everything = spark.read.parquet(os.path.join(inbox, "completions.parquet"))
    _same(completions_stream.current_state(spark, home), completions.completions_upsert_of(everything))


def test_late_older_delivery_changes_nothing(spark, sf_tiny):
    src = os.path.join(sf_tiny, "completions.parquet")
    inbox = tempfile.mkdtemp(prefix="cohortlens-inbox-")
    _deliver(src, inbox, "completions", 1, 1)
    home = completions_stream.run(spark, inbox)
    before = completions_stream.current_state(spark, home).collect()
    late = spark.read.parquet(src).limit(50).selectExpr(
        "unitid", "year", "cipcode", "majornum", "awlevel", "ctotalt + 1000 AS ctotalt", "ctotalw", "ctotalm",
        "loaded_at - INTERVAL 400 DAYS AS loaded_at").toPandas()
    pq.write_table(pa.Table.from_pandas(late, schema=pq.read_schema(src), preserve_index=False),
                   os.path.join(inbox, "completions.parquet", "late.parquet"))
    completions_stream.run(spark, inbox)
    after = completions_stream.current_state(spark, home).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_grad_survey_stream_restarts_to_batch_answer(spark, sf_small):
    src = os.path.join(sf_small, "grad_survey.parquet")
    inbox = tempfile.mkdtemp(prefix="cohortlens-inbox-")
    _deliver(src, inbox, "grad_survey", 4, 1)
    grad_stream.run(spark, inbox, max_files_per_trigger=1)
    _deliver(src, inbox, "grad_survey", 4, 4)
    home = grad_stream.run(spark, inbox, max_files_per_trigger=1)
    got = spark.read.parquet(f"{home}/shares")
    _same(got, grad_survey.share_by_age_of(spark.read.parquet(src)))
