"""Readers and writers: Parquet tables, raw CSV export lines, forecast CSV output."""

from sitecast.sources.tables import read_table, work_dir

__all__ = ["read_table", "work_dir"]
