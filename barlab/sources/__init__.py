"""Scans, parsers and sinks: Parquet inputs, landed vendor payloads, CSV and JDBC edges."""

from barlab.sources.tables import read_table

__all__ = ["read_table"]
