"""Readers for the retail tables: Parquet folders, CSV files and JDBC tables."""

from tillroll.sources.tables import bounded_broadcast, read_retail, read_table, table_path

__all__ = ["bounded_broadcast", "read_retail", "read_table", "table_path"]
