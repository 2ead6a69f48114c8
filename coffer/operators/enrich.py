"""Joining balances to vault master data and group totals over the result.

Balances are aggregated to one row per vault before the join, so the join sees one
row per vault on each side. No broadcast is forced: both sides grow with the number
of vaults, and adaptive execution switches to a broadcast join at run time only when
the measured size of a side is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coffer.functions.text import COINS


def join_master(balances: DataFrame, master: DataFrame, key: str = "vault_id", fields: Sequence[str] = ("name", "location", "updated_at")) -> DataFrame:
    """Inner equi-join on ``key``: one row per balance and matching master record.

    A vault with two master records gives two rows; null keys never match.
    """
    return balances.join(master.select(key, *fields), on=key, how="inner")


def paired(balances: DataFrame, master: DataFrame, key: str = "vault_id") -> DataFrame:
    """The join as a pair of nested records: balance (key and coins) and master (key, name, location).

    The join is on flat columns, which keeps the partitioning of aggregated balances.
    """
    joined = join_master(balances.select(key, *COINS), master, key, ("name", "location"))
    return joined.select(F.struct(key, *COINS).alias("balance"), F.struct(key, "name", "location").alias("master"))


def flatten_pairs(pairs: DataFrame) -> DataFrame:
    """Back from pairs to flat rows: the balance fields, then master name and location."""
    return pairs.select("balance.*", "master.name", "master.location")


def totals_by(joined: DataFrame, group: str, coins: Sequence[str] = COINS) -> DataFrame:
    """Per group value as exact text (null is one group): each coin summed over the joined rows."""
    return joined.groupBy(group).agg(*[F.sum(c).alias(c) for c in coins])


def concentration(joined: DataFrame, group: str = "location", key: str = "vault_id", coins: Sequence[str] = COINS) -> DataFrame:
    """Per group (null is one): all its coins, and the key that holds most of them, with its coins and share.

    Of keys with equally many the smallest is named; the share is null if the group has no
    coins. Rows are summed per group and key first, so a group's rows shrink to one per key.
    """
    total = sum((F.col(c) for c in coins[1:]), F.col(coins[0]))
    held = joined.groupBy(group, key).agg(F.sum(total).alias("held"))
    largest = F.max(F.struct("held", (-F.col(key)).alias("key"))).alias("largest")
    return held.groupBy(group).agg(F.sum("held").alias("coins"), largest).select(
        group, "coins", (-F.col("largest.key")).alias(key), F.col("largest.held").alias("vault_coins"),
        F.try_divide(F.col("largest.held").cast("double"), F.col("coins").cast("double")).alias("share"),
    )


def as_booked(entries: DataFrame, master: DataFrame, key: str = "vault_id") -> DataFrame:
    """Every entry with the name and location in force when it was booked, and since when; null without such a record.

    A master record holds from its ``updated_at`` until the next one's. Of records with the
    same time, the one with the smallest name, then location, holds; the others end at once.
    """
    order = Window.partitionBy(key).orderBy("updated_at", F.col("name").desc_nulls_first(), F.col("location").desc_nulls_first())
    periods = master.where(F.col("updated_at").isNotNull()).select(
        F.col(key).alias("_key"), "name", "location", F.col("updated_at").alias("master_since"), F.lead("updated_at").over(order).alias("_until")
    ).where("_until is null or _until > master_since")
    holds = (F.col("booked_at") >= F.col("master_since")) & (F.col("_until").isNull() | (F.col("booked_at") < F.col("_until")))
    return entries.join(periods, (F.col(key) == F.col("_key")) & holds, "left").drop("_key", "_until")
