"""Approximate plans: distinct vaults, value quantiles and hot vaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.functions.valuation import value_in_euro
from coffer.operators import approx, balances
from coffer.sources import tables


def approx_distinct_vaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct vault ids (null counting as one), within about 2%."""
    return approx.approx_distinct(tables.entries(spark, tables_dir), "vault_id")


def approx_wealth_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of vault value in euro."""
    b = balances.vault_balances(tables.entries(spark, tables_dir)).where(F.col("vault_id").isNotNull())
    return approx.approx_quantiles(b.select(value_in_euro().alias("value_euro")), "value_euro", (0.5, 0.9, 0.99))


def approx_busiest_vaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaults holding at least 1% of all ledger rows, with their row counts."""
    return approx.hot_keys(tables.entries(spark, tables_dir), "vault_id", share=0.01)
