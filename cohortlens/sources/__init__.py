"""Readers and writers: named tables, delivered files and published outputs."""

from cohortlens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
