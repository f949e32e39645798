"""Typed access to the four input tables.

Tables are Parquet files named ``<name>.parquet`` in one directory.  They are
read with fixed schemas, lazily: nothing is scanned until a query runs, and
Catalyst pushes each query's filters and column selection into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyspark.schemas import INPUT_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class SalesTables:
    """The inputs of one consolidation run, as lazy DataFrames."""

    customers: DataFrame
    order_records: DataFrame
    refunds: DataFrame
    order_files: DataFrame | None = None


def load_tables(spark: SparkSession, tables_dir: str, with_files: bool = False) -> SalesTables:
    """Load customers, order records and refunds (and raw files on request)."""
    return SalesTables(
        customers=read_table(spark, tables_dir, "customers"),
        order_records=read_table(spark, tables_dir, "order_records"),
        refunds=read_table(spark, tables_dir, "refunds"),
        order_files=read_table(spark, tables_dir, "order_files") if with_files else None,
    )
