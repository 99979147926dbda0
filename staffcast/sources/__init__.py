"""Readers and writers: Parquet tables, CSV export folders, workbooks and snapshots."""

from staffcast.sources.tables import read_table

__all__ = ["read_table"]
