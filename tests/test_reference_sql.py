"""Every query that has a SQL statement beside its code must return the same
rows as that statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import cohortlens.plans as plans
from cohortlens.plans import reference_sql, reference_sql_names
from tests.compare import assert_same


def _query(name):
    import cohortlens.streaming as streaming
    mods = [f"cohortlens.plans.{m.name}" for m in pkgutil.iter_modules(plans.__path__)] + \
        [f"cohortlens.streaming.{m.name}" for m in pkgutil.iter_modules(streaming.__path__)]
    for mod in mods:
        module = importlib.import_module(mod)
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf_small, name):
    assert_same(_query(name)(spark, sf_small), sf_small, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(_query(name)(spark, odd_dir), odd_dir, reference_sql(name))


def _write_table(folder, name, pdf):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), os.path.join(folder, f"{name}.parquet"))
