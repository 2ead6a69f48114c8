"""Data-quality views of the ledger and the master: unmatched, idle and repeated keys, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coffer.functions.text import COINS, coin_columns, plain_form

_MICROS_PER_HOUR = 3_600_000_000

# Length of a slot of double_bookings, in times its ``hours``: one booking in so many moves twice.
_SLOT_WIDTHS = 4


def unmatched(balances: DataFrame, master: DataFrame, key: str = "vault_id") -> DataFrame:
    """Balances whose key equals no master key; the null key matches nothing and is kept."""
    return balances.join(master.select(key), on=key, how="left_anti")


def idle(master: DataFrame, entries: DataFrame, key: str = "vault_id") -> DataFrame:
    """Master keys that no entry names, with their number of master rows.

    The entry keys are made distinct first, a partial aggregate, so the anti-join
    shuffles distinct keys rather than every entry.
    """
    seen = entries.select(key).where(F.col(key).isNotNull()).distinct()
    per_key = master.groupBy(key).agg(F.count(F.lit(1)).alias("records"))
    return per_key.join(seen, on=key, how="left_anti")


def repeated_keys(master: DataFrame, key: str = "vault_id") -> DataFrame:
    """Keys with two or more master rows: records, distinct versions and distinct locations."""
    return (
        master.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct("name", "location", "updated_at")).alias("versions"),
            F.count_distinct(F.struct("location")).alias("locations"),
        )
        .where(F.col("records") >= 2)
    )


def shared_names(master: DataFrame, key: str = "vault_id") -> DataFrame:
    """Names (exact text, nulls left out) held by two or more distinct keys, with the sorted keys."""
    return (
        master.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.array_sort(F.collect_set(key)).alias("vault_ids"))
        .select("name", F.size("vault_ids").cast("bigint").alias("vaults"), "vault_ids")
        .where(F.col("vaults") >= 2)
    )


def resent_conflicts(entries: DataFrame, entry: str = "entry_id") -> DataFrame:
    """Entry ids delivered more than once whose copies disagree in vault, content or booking time.

    Per entry id: deliveries (rows), versions (distinct vault_id, content, booked_at,
    a null equal to a null), and the first and last arrival. Only ids with two or
    more versions are kept; plain repeats and faithful re-sends are not conflicts.
    """
    return (
        entries.groupBy(entry)
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(F.struct("vault_id", "content", "booked_at")).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("versions") >= 2)
    )


def master_changes(master: DataFrame, key: str = "vault_id") -> DataFrame:
    """Per key, every record whose name or location differs from the key's previous record.

    Records are ordered by ``updated_at``, then name and location with nulls last;
    nulls compare equal to nulls. The window is per key, over that key's master
    records only.
    """
    order = Window.partitionBy(key).orderBy(
        F.col("updated_at"), F.col("name").asc_nulls_last(), F.col("location").asc_nulls_last()
    )
    with_prev = master.select(
        key, "updated_at", "name", "location",
        F.lag("name").over(order).alias("old_name"),
        F.lag("location").over(order).alias("old_location"),
        F.row_number().over(order).alias("_seq"),
    )
    changed = (F.col("_seq") > 1) & (~F.col("name").eqNullSafe(F.col("old_name")) | ~F.col("location").eqNullSafe(F.col("old_location")))
    return with_prev.where(changed).select(
        key, "updated_at", "old_name", F.col("name").alias("new_name"), "old_location", F.col("location").alias("new_location")
    )


def ledger_profile(entries: DataFrame, master: DataFrame, key: str = "vault_id") -> DataFrame:
    """One row of quality figures: rows, distinct rows and entries, nulls, blank notes, late rows, unknown vaults.

    Rows are dealt out by entry id and identical ones grouped there, so their text is
    shuffled and sorted once; every figure but one is then an aggregate over the groups,
    weighted by their sizes, with the distinct entry ids counted in the same
    aggregate. Unknown-vault rows come from a second scan that reads only the vault
    id, counted per vault and anti-joined with the master's ids.
    """
    cols = ["entry_id", key, "content", "booked_at", "loaded_at"]
    grouped = entries.select(*cols).repartition("entry_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    late = (F.unix_micros("loaded_at") - F.unix_micros("booked_at")) > F.lit(_MICROS_PER_HOUR)
    blank = F.col("content").isNotNull() & (F.trim(F.col("content")) == F.lit(""))

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    per_vault = entries.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    unknown = per_vault.join(master.select(key), key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")).scalar()
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("entry_id").alias("distinct_entries"),
        weighted(F.col(key).isNull()).alias("null_vault"),
        weighted(F.col("content").isNull()).alias("null_content"),
        weighted(blank).alias("blank_content"),
        weighted(late).alias("late_rows"),
    ).select("rows", "distinct_rows", "distinct_entries", "null_vault", "null_content", "blank_content", "late_rows", unknown.alias("unknown_vault_rows"))


def coin_words(entries: DataFrame) -> DataFrame:
    """Every distinct word of the notes that holds or resembles a coin's name, and the coins it counts for.

    Words are cut at spaces. One resembles a coin if its plain form (no accents, widths or
    case) contains the coin's name: ``Gold`` and ``göld`` are listed with no coins,
    ``marigold`` with one gold each time it occurs. Only distinct words leave the JVM.
    """
    words = entries.select(F.explode(F.split("content", " ")).alias("word")).where("word != ''")
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    listed = counted.where(plain_form("word").rlike("|".join(COINS)))
    return listed.select("word", "occurrences", *[(n * F.col("occurrences")).alias(c) for c, n in zip(COINS, coin_columns("word"))])


def double_bookings(bookings: DataFrame, hours: int, order: Sequence[str] = ("booked_at", "entry_id"), key: str = "vault_id", text: str = "content") -> DataFrame:
    """Bookings with a coin whose vault had the same text booked at most ``hours`` before, with their coins.

    Adds ``earlier_entry_id``, the last such booking before it in ``order``, which starts with
    the booking time. Rows without a vault repeat nothing; texts compare exactly.

    A vault's equal notes are cut into slots by time, so a note that a busy vault repeats for
    years spreads over many tasks. Slots are a few times ``hours`` long: a booking also goes to
    the next slot if one within ``hours`` can lie there, which holds for few of them.
    """
    width = hours * _MICROS_PER_HOUR
    at = F.unix_micros(order[0])

    def slot(time: Column) -> Column:
        return F.floor(time / (width * _SLOT_WIDTHS))

    coined = bookings.where(F.col(key).isNotNull() & F.col(text).rlike("|".join(COINS)))
    slotted = coined.select("*", F.explode(F.sequence(slot(at), slot(at + width))).alias("_slot"))
    before = F.lag(F.struct(order[0], "entry_id")).over(Window.partitionBy(key, text, "_slot").orderBy(*order))
    found = slotted.withColumn("_before", before).where(F.col("_slot") == slot(at))
    near = at - F.unix_micros(F.col(f"_before.{order[0]}")) <= width
    return found.where(near).select(*bookings.columns, F.col("_before.entry_id").alias("earlier_entry_id"), *coin_columns(text))
