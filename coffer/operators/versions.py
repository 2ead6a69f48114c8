"""Two versions of a table compared, and stored balances that follow corrections of single entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coffer.functions.text import COINS, coin_columns
from coffer.operators.merge import VersionedTable, merge_sums


def _row_digest(columns: list[str], seed: int) -> Column:
    # Spark's hash passes over nulls, so where they stand is hashed as well.
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def version_diff(a: DataFrame, b: DataFrame, key: str = "entry_id") -> DataFrame:
    """One row per key whose rows differ between ``a`` and ``b``: key, change, rows_a, rows_b.

    ``change`` is added (rows only in ``b``), removed (rows only in ``a``) or changed. Rows are
    equal if all columns of ``a`` are, compared by a digest of 128 bits; repeats count, order
    doesn't. Only keys and digests are moved, to one task per key for both steps.
    """
    digests = [_row_digest(a.columns, seed).alias(f"_d{seed}") for seed in (1, 2)]
    sides = a.select(key, *digests, F.lit(1).alias("_a"), F.lit(0).alias("_b")).union(b.select(key, *digests, F.lit(0), F.lit(1)))
    each = sides.repartition(key).groupBy(key, "_d1", "_d2").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    keys = each.groupBy(key).agg(F.sum("_a").alias("rows_a"), F.sum("_b").alias("rows_b"), F.max(F.col("_a") != F.col("_b")).alias("_differs"))
    change = F.when(F.col("rows_a") == 0, "added").when(F.col("rows_b") == 0, "removed").otherwise("changed")
    return keys.where("_differs").select(key, change.alias("change"), "rows_a", "rows_b")


_MEASURES = ["entries", *COINS]
_COUNTED = ["vault_id", *_MEASURES]


def merge_corrections(entries: VersionedTable, balances: VersionedTable, changes: DataFrame, batch: str) -> None:
    """Brings stored balances up to date with new versions of ledger entries, once per batch id.

    ``changes`` has entry_id, version, withdrawn, vault_id and content, as the entry stands in
    that version. An entry's highest version counts, in whatever order they arrive; of one
    that arrives twice, the first stays. ``entries`` stores what is counted for each entry and,
    beside it, what its last change replaced. Only the difference between the two is added to
    ``balances``, so a batch costs what it holds, not what the ledger holds. If a run stops
    between the two tables, repeating its batch completes the second.
    """
    kept = (~F.coalesce("withdrawn", F.lit(False))).cast("bigint")
    incoming = changes.select("entry_id", "version", "vault_id", kept.alias("entries"), *[(c * kept).alias(n) for c, n in zip(coin_columns("content"), COINS)])
    counted = F.struct(*_COUNTED)
    nothing = F.when(F.lit(False), counted)
    rows = incoming.select("entry_id", "version", counted.alias("now"), nothing.alias("before"), F.lit(batch).alias("batch"))

    def newest(found: DataFrame) -> DataFrame:
        stored = F.col("batch") != F.lit(batch)
        last = F.max(F.struct("version", stored.alias("stored"), "now", "before", "batch")).alias("last")
        found = found.groupBy("entry_id").agg(last, F.max(F.when(stored, F.col("now"))).alias("replaced"))
        before = F.when(F.col("last.stored"), F.col("last.before")).otherwise(F.col("replaced"))
        return found.select("entry_id", "last.version", "last.now", before.alias("before"), "last.batch")

    entries.merge(rows, batch, "entry_id", newest)
    changed = entries.current(changes.sparkSession).where(F.col("batch") == F.lit(batch))
    # In one pass, what is counted now is added and what it replaced is taken off.
    signed = changed.withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1))))
    moved = signed.withColumn("moved", F.when(F.col("sign") == 1, F.col("now")).otherwise(F.col("before"))).where("moved is not null")
    moves = moved.select("moved.vault_id", *[(F.col(f"moved.{m}") * F.col("sign")).alias(m) for m in _MEASURES])
    merge_sums(balances, moves, batch, "vault_id", _MEASURES)


def corrected(balances: DataFrame) -> DataFrame:
    """The stored balances of vaults that still have an entry."""
    return balances.where("entries > 0").select("vault_id", *_MEASURES)
