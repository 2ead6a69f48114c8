"""Counting, deduplication and label folding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_count(df: DataFrame, name: str = "records") -> DataFrame:
    """One row: the number of rows, repeats included; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_key_count(df: DataFrame, key: str = "vault_id", name: str = "vaults") -> DataFrame:
    """One row: distinct values of ``key``, a null key counting as one more value."""
    return df.agg(F.count_distinct(F.struct(F.col(key))).alias(name))


def dedup_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per key (null is one group): the row first by ``order`` ascending, nulls first.

    Rows equal in ``order`` must be identical for the survivor to be fixed. Each key's
    first value of the leading order column is found by a hash aggregate over narrow rows;
    only the rows that hold it are then compared in full.
    """
    lead = order[0]
    firsts = df.groupBy(key).agg(F.min(lead).alias("_low"), F.max(F.col(lead).isNull()).alias("_null")).select(
        F.col(key).alias("_key"), F.when(~F.col("_null"), F.col("_low")).alias("_first")
    )
    df = df.join(firsts, F.col(key).eqNullSafe(F.col("_key")) & F.col(lead).eqNullSafe(F.col("_first"))).drop("_key", "_first")
    others = [c for c in df.columns if c != key and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key])


def label_list(label: Column | str, null_text: str = "null", where: Column | str | None = None) -> Column:
    """Aggregate: the labels sorted by code point, null written as ``null_text``, joined by commas.

    Repeats are kept; no rows gives the empty string. Rows that ``where`` is false for give no label.
    """
    text = F.coalesce(F.col(label) if isinstance(label, str) else label, F.lit(null_text))
    if where is not None:
        text = F.when(F.col(where) if isinstance(where, str) else where, text)
    return F.array_join(F.array_sort(F.collect_list(text)), ",")


def join_labels(df: DataFrame, group: str, label: str, labels_name: str = "labels", count_name: str = "records") -> DataFrame:
    """Per group (null is one group): all its labels as one comma-joined value, and its row count."""
    return df.groupBy(group).agg(label_list(label).alias(labels_name), F.count(F.lit(1)).alias(count_name))
