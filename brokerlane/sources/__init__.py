"""Declared schemas and readers/writers for the marketplace tables."""

from brokerlane.sources.tables import SCHEMAS, TableSet, read_table, read_tables, write_tables

__all__ = ["SCHEMAS", "TableSet", "read_table", "read_tables", "write_tables"]
