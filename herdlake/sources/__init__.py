"""Readers and writers: parquet tables, delimited files, topics, table versions."""

from herdlake.sources.tables import read_table
from herdlake.sources.versions import latest_version, write_version

__all__ = ["read_table", "latest_version", "write_version"]
