"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def assert_same(spark_df, data_dir: str, sql: str, check_columns: bool = True):
    cols, drows = duck_rows(data_dir, sql)
    srows = [tuple(r) for r in spark_df.collect()]
    if check_columns:
        assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    a = sorted((tuple(_norm(x) for x in r) for r in srows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in drows), key=_key)
    assert len(a) == len(b), f"{len(a)} spark rows vs {len(b)} duckdb rows"
    for x, y in zip(a, b):
        assert x == y, f"spark {x} != duckdb {y}"
