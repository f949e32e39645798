"""Readers for the input tables and the raw JSON day files."""

from tallyspark.sources.tables import SalesTables, load_tables, read_table

__all__ = ["SalesTables", "load_tables", "read_table"]
