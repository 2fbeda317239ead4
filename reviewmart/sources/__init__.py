"""Readers for the raw sources: Parquet tables, JSON lines, CSV and JDBC."""

from reviewmart.sources.tables import read_source, read_sources

__all__ = ["read_source", "read_sources"]
