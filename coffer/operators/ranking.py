"""Leaders, maxima and ranks over group totals, all ties kept.

The largest total is found with a global ``max`` (a partial aggregate on every
partition, then one row) and used as an uncorrelated scalar subquery or as a
broadcast of at most one row per (grouping, coin), a bound fixed by the query
rather than by the data. No window spans the whole table: group ranks are computed
per value range of the distinct totals, and top-k ranks over at most k distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coffer.functions.text import COINS
from coffer.operators.aggregate import label_list

GROUPINGS: tuple[str, ...] = ("name", "location")


def _long_pairs(coins: Sequence[str]) -> Column:
    return F.array(*[F.struct(F.lit(c).alias("coin"), F.col(c).cast("bigint").alias("total")) for c in coins])


def unpivot_coins(df: DataFrame, keep: Sequence[str], coins: Sequence[str] = COINS) -> DataFrame:
    """One row per input row and coin: the ``keep`` columns, coin and total."""
    return df.select(*keep, F.inline(_long_pairs(coins)))


def group_totals_long(name_totals: DataFrame, location_totals: DataFrame, coins: Sequence[str] = COINS) -> DataFrame:
    """Name and location totals in one long table: grouping, label, coin, total."""
    by_name = name_totals.select(F.lit("name").alias("grouping"), F.col("name").alias("label"), *coins)
    by_loc = location_totals.select(F.lit("location").alias("grouping"), F.col("location").alias("label"), *coins)
    return unpivot_coins(by_name.unionByName(by_loc), ["grouping", "label"], coins)


def max_group_total(long_totals: DataFrame) -> DataFrame:
    """Per grouping and coin: the largest group total. No groups gives no rows."""
    return long_totals.groupBy("grouping", "coin").agg(F.max("total").alias("max_total"))


def equals_max(df: DataFrame, measure: str) -> DataFrame:
    """The rows of ``df`` whose ``measure`` equals its largest value, all ties kept."""
    top = df.select(F.max(measure)).scalar()
    return df.where(F.col(measure) == top)


def leaders(totals: DataFrame, group: str, coin: str) -> DataFrame:
    """Groups whose ``coin`` total is the largest, all ties kept: group and coin columns."""
    return equals_max(totals.select(group, coin), coin)


def _skeleton(df: DataFrame, groupings: Sequence[str], coins: Sequence[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(g).alias("grouping"), F.lit(c).alias("coin")) for g in groupings for c in coins])
    return df.sparkSession.range(1).select(F.inline(cells))


def leaders_report(long_totals: DataFrame, groupings: Sequence[str] = GROUPINGS, coins: Sequence[str] = COINS) -> DataFrame:
    """Per grouping and coin: the largest total and every group holding it as one label.

    Labels are sorted by code point, a null group written as ``null``, joined by
    commas. Every (grouping, coin) cell is present; with no groups its total is
    null and its labels the empty string.
    """
    maxima = max_group_total(long_totals)
    top = long_totals.join(F.broadcast(maxima), ["grouping", "coin"]).where(F.col("total") == F.col("max_total"))
    held = top.select("grouping", "coin", "total", "label", F.lit(True).alias("_held"))
    cells = _skeleton(long_totals, groupings, coins).withColumn("_held", F.lit(False))
    return held.unionByName(cells, allowMissingColumns=True).groupBy("grouping", "coin").agg(
        F.max("total").alias("total"), label_list("label", where="_held").alias("labels")
    )


def row_match_leaders(joined: DataFrame, name_totals: DataFrame, coins: Sequence[str] = COINS) -> DataFrame:
    """The report's by-name rule: joined rows whose own coin equals the largest per-name sum.

    For each coin, m is the largest name total; every joined row (one per vault and
    master record) whose single balance equals m is listed as coin, name, vault_id,
    total = m. When the largest sum comes from vaults sharing a name, a coin may have
    no row.
    """
    maxima = name_totals.agg(*[F.max(c).alias(c) for c in coins])
    maxima = unpivot_coins(maxima, [], coins).withColumnRenamed("total", "m")
    rows = unpivot_coins(joined.select("vault_id", "name", *coins), ["vault_id", "name"], coins)
    return rows.join(F.broadcast(maxima), "coin").where(F.col("total") == F.col("m")).select(
        "coin", "name", "vault_id", F.col("m").alias("total")
    )


def rank_groups(long_totals: DataFrame, group: str, partition: str = "coin", buckets: int = 64) -> DataFrame:
    """rank = 1 + the number of groups with a strictly larger total in the same partition.

    Equal totals share a rank and the next rank skips. Ranks are computed over the
    distinct totals of each partition (with how many groups hold each), so heavy ties
    are one row. The distinct totals are cut into up to ``buckets`` value ranges at
    approximate quantiles (at most ``buckets - 1`` cut points per partition, which is
    what gets broadcast); each range is ranked by its own window task, and a range's
    offset is the number of groups in the ranges above it. No window holds a whole
    partition, so the rank stays parallel however many groups there are.
    """
    distinct = long_totals.groupBy(partition, "total").agg(F.count(F.lit(1)).alias("_n"))
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = distinct.groupBy(partition).agg(
        F.percentile_approx("total", F.array(*[F.lit(f) for f in fractions]), 1000).alias("_cuts")
    )
    placed = distinct.join(F.broadcast(cuts), partition).select(
        partition, "total", "_n", F.size(F.filter("_cuts", lambda c: c > F.col("total"))).alias("_b")
    )
    per_bucket = placed.groupBy(partition, "_b").agg(F.sum("_n").alias("_bn"))
    above = Window.partitionBy(partition).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(partition, "_b", F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(partition, "_b").orderBy(F.col("total").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = placed.join(F.broadcast(offsets), [partition, "_b"]).select(
        partition, "total",
        (F.col("_off") + F.coalesce(F.sum("_n").over(inside), F.lit(0)) + 1).cast("int").alias("rank"),
    )
    return long_totals.join(ranks, [partition, "total"]).select(group, partition, "total", "rank")


def top_k_with_ties(df: DataFrame, key: str, k: int) -> DataFrame:
    """Rows whose rank by ``key`` descending is at most ``k``, with their rank.

    rank = 1 + the number of rows with a strictly larger key. The k-th largest key is
    found with a bounded top-k (partial per partition, then merged), the rows at or
    above it are kept, and ranks are assigned over their at most ``k`` distinct keys.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    kth = df.select(key).orderBy(F.col(key).desc()).limit(k).agg(F.min(key)).scalar()
    kept = df.where(F.col(key) >= kth)
    counts = kept.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(key).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(key, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(ranks), key)
