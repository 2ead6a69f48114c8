"""Readers for the ledger's stored tables.

Each reader returns a lazy Parquet scan; Catalyst prunes it to the columns a query
uses and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTRIES = "vault_entries"
MASTER = "vault_master"
RAW_LINES = "raw_csv_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries: entry_id, vault_id, content, booked_at, loaded_at."""
    return read_table(spark, tables_dir, ENTRIES)


def master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vault master records: vault_id, name, location, updated_at."""
    return read_table(spark, tables_dir, MASTER)


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of delimited files: file_name, line_no, line."""
    return read_table(spark, tables_dir, RAW_LINES)
