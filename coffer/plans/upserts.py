"""Stored tables kept current by merges: per-vault balances and the vault dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.functions.text import COINS, coin_columns
from coffer.operators.merge import VersionedTable, merge_latest, merge_sums
from coffer.plans.ledger import AS_OF, VAULT_BALANCES_SQL
from coffer.session import fresh_dir
from coffer.sources import tables


def merge_balances(table: VersionedTable, entries: DataFrame, batch: str) -> bool:
    """Merge the coin sums of a batch of ledger rows into the stored balances, once per batch id."""
    counted = entries.select("vault_id", *coin_columns("content"))
    return merge_sums(table, counted, batch, "vault_id", COINS)


def balances_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances kept by merging two load batches split at 2026-04-01 by arrival time.

    The second batch is applied twice, as after a restart; the repeat is skipped.
    """
    table = VersionedTable(fresh_dir(spark, "balances_upsert"))
    e = tables.entries(spark, tables_dir)
    cutoff = F.lit(AS_OF).cast("timestamp")
    merge_balances(table, e.where(F.col("loaded_at") < cutoff), "loaded-before-2026-04-01")
    merge_balances(table, e.where(F.col("loaded_at") >= cutoff), "loaded-from-2026-04-01")
    merge_balances(table, e.where(F.col("loaded_at") >= cutoff), "loaded-from-2026-04-01")
    return table.current(spark)


BALANCES_UPSERT_SQL = VAULT_BALANCES_SQL

DIMENSION_TIE_BREAK = ("name", "location")


def merge_master(table: VersionedTable, records: DataFrame, batch: str) -> bool:
    """Merge master records into the dimension: per vault the latest record wins."""
    return merge_latest(table, records.select("vault_id", "name", "location", "updated_at"), batch, "vault_id", "updated_at", DIMENSION_TIE_BREAK)


def master_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vault dimension built from master records merged newest batch first, then the older one, then again."""
    table = VersionedTable(fresh_dir(spark, "master_upsert"))
    m = tables.master(spark, tables_dir)
    cutoff = F.lit("2026-02-01T00:00:00Z").cast("timestamp")
    merge_master(table, m.where(F.col("updated_at") >= cutoff), "issued-from-2026-02-01")
    merge_master(table, m.where(F.col("updated_at") < cutoff), "issued-before-2026-02-01")
    merge_master(table, m, "all-records-again")
    return table.current(spark)


MASTER_UPSERT_SQL = """
SELECT vault_id, name, location, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY vault_id
      ORDER BY updated_at DESC, name ASC NULLS LAST, location ASC NULLS LAST) AS rn
  FROM vault_master) t WHERE rn = 1
"""
