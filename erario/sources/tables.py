"""Stored tables, read with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """The parsed, classified and not yet validated ledger."""
    return read_table(spark, root, "ledger_entries")


def price_index_months(spark: SparkSession, root: str) -> DataFrame:
    """The monthly consumer price index export (every column text)."""
    return read_table(spark, root, "price_index_months")


def function_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Function code to canonical function name."""
    return read_table(spark, root, "function_catalog")


def filing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of the report files as unpacked from their archives."""
    return read_table(spark, root, "filing_lines")


def filing_archives(spark: SparkSession, root: str) -> DataFrame:
    """Raw landing files, shaped like a ``binaryFile`` listing."""
    return read_table(spark, root, "filing_archives")


def state_archives(spark: SparkSession, root: str) -> DataFrame:
    """Raw landing files of all states, shaped like a ``binaryFile`` listing."""
    return read_table(spark, root, "state_archives")
