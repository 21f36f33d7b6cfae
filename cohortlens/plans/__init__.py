"""Analyses and whole jobs, one module per dataset.

Each analysis exists twice: ``<name>_of(df, ...)`` works on DataFrames and
``<name>(spark, data_dir)`` reads the Parquet tables under ``data_dir``.
Where a query's result can be stated in SQL, a ``<name>.sql`` file beside
the module states it for DuckDB over the same tables; the tests compare the
two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the SQL statement of a query, from ``plans/sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
