"""Readers and writers: typed table scans, raw text and record files, and result sinks."""

from tessera.sources.tables import TABLE_SCHEMAS, read_table

__all__ = ["TABLE_SCHEMAS", "read_table"]
