"""Readers and writers: Parquet tables, delimited and whitespace text, JSON requests."""

from wattlens.sources.tables import TABLE_SCHEMAS, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "read_table", "table_path"]
