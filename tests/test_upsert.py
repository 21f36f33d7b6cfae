"""Latest-delivery merges against a brute-force answer, and idempotence."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortlens.operators.upsert import latest_per_key, merge_latest
from cohortlens.plans.completions import KEY, REVISION_ORDER, completions_upsert_of

SCHEMA = ("unitid long, year int, cipcode string, majornum int, awlevel int, "
          "ctotalt long, ctotalw long, ctotalm long, loaded_at timestamp_ntz")


def _rows(n, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    out = []
    for _ in range(n):
        out.append((rnd.randint(1, 4), 2020, rnd.choice(["11.0701", " 11.0701", "14.0901", None]),
                    1, 5, rnd.choice([None, 3, 5]), rnd.choice([None, 1, 2]), rnd.choice([None, 1]),
                    base + dt.timedelta(days=rnd.randint(0, 3))))
    return out + out[:5]  # exact repeats


def _nulls_low(v):
    return (v is not None, v if v is not None else 0)


def _brute(rows):
    best = {}
    for r in rows:
        if r[2] is None:
            continue
        r = (r[0], r[1], r[2].strip(), *r[3:])
        key = (r[0], r[1], r[2], r[3], r[4])
        rank = tuple(_nulls_low(x) for x in (r[8], r[5], r[6], r[7]))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted(v[1] for v in best.values())


def test_upsert_matches_brute_force(spark):
    rows = _rows(300, 11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in completions_upsert_of(df.repartition(5)).collect())
    assert got == _brute(rows)


def test_merge_is_idempotent_and_ignores_older_deliveries(spark):
    rows = _rows(200, 12)
    df = spark.createDataFrame(rows, SCHEMA).where("cipcode is not null")
    current = latest_per_key(df, KEY, REVISION_ORDER)
    again = merge_latest(current, df, KEY, REVISION_ORDER)
    older = df.withColumn("loaded_at", df.loaded_at - F.expr("INTERVAL 30 DAYS"))
    stale = merge_latest(current, older, KEY, REVISION_ORDER)
    base = sorted(map(tuple, current.collect()))
    assert sorted(map(tuple, again.collect())) == base
    assert sorted(map(tuple, stale.collect())) == base


def test_revision_log_matches_brute_force(spark, odd_dir):
    import os

    import pandas as pd

    from cohortlens.plans import completions

    raw = pd.read_parquet(os.path.join(odd_dir, "completions.parquet"))
    raw = raw[raw.cipcode.notna()].assign(cipcode=lambda d: d.cipcode.str.strip())
    key = ["unitid", "year", "cipcode", "majornum", "awlevel"]
    order = ["loaded_at", "ctotalt", "ctotalw", "ctotalm"]

    def rank(row):  # nulls lowest, as in the upsert
        return tuple((v is not None and not pd.isna(v), v if v is not None and not pd.isna(v) else 0)
                     for v in row)

    want = {}
    for k, g in raw.groupby(key):
        if len(g) < 2:
            continue
        versions = [tuple(None if pd.isna(v) else v for v in r) for r in g[order].itertuples(index=False)]
        first, cur = min(versions, key=rank), max(versions, key=rank)
        change = None if first[1] is None or cur[1] is None else cur[1] - first[1]
        want[tuple(k)] = (len(g), len(set(versions)), first[1], cur[1], change)
    got = {(r.unitid, r.year, r.cipcode, r.majornum, r.awlevel):
           (r.n_deliveries, r.n_versions, r.first_ctotalt, r.current_ctotalt, r.change_ctotalt)
           for r in completions.completions_revision_log(spark, odd_dir).collect()}
    assert want and got == want

