"""Per-note coin counts and per-vault balances.

Balances sum the integer coin counts per vault with ``groupBy().agg(sum)``, which Spark
plans as a partial aggregate before the shuffle and a final one after it, so a vault
holding a large share of the rows (a hot key) still shuffles one row per map task.
Sums are BIGINT; under ANSI mode an overflow fails the query instead of wrapping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coffer.functions.text import COINS, coin_columns, substring_count, token_columns
from coffer.functions.time import utc_day
from coffer.operators.stage import stage


def occurrences(entries: DataFrame, token: str, text: str = "content") -> DataFrame:
    """entry_id, content and the INT count of ``token`` in content (null content gives null)."""
    return entries.select("entry_id", text, substring_count(text, token).alias("occurrences"))


def token_counts(entries: DataFrame, key: str = "vault_id", text: str = "content", keep: Sequence[str] = ("entry_id",)) -> DataFrame:
    """One row per note: the ``keep`` columns, the key and its gold, silver and euro counts."""
    return entries.select(*keep, key, *coin_columns(text))


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(c).alias(c) for c in columns]


def vault_balances(entries: DataFrame, key: str = "vault_id", text: str = "content", with_entries: bool = False) -> DataFrame:
    """Per key (null is one group): gold, silver and euro summed over all its notes.

    With ``with_entries`` an ``entries`` column counts the notes, repeats included.
    """
    counted = entries.select(key, *coin_columns(text))
    aggs = _sums(COINS)
    if with_entries:
        aggs.append(F.count(F.lit(1)).alias("entries"))
    return counted.groupBy(key).agg(*aggs)


def balances_as_of(entries: DataFrame, as_of, key: str = "vault_id", text: str = "content", event_time: str = "booked_at") -> DataFrame:
    """Balances over the notes booked strictly before ``as_of``, whenever they arrived.

    The predicate is on the raw column, so it reaches the Parquet scan as a pushed filter.
    """
    cutoff = F.lit(as_of).cast("timestamp")
    return vault_balances(entries.where(F.col(event_time) < cutoff), key, text)


def daily_flow(entries: DataFrame, key: str = "vault_id", text: str = "content", event_time: str = "booked_at") -> DataFrame:
    """Per key and UTC booking day: entries, gold, silver and euro. Late rows count on their booking day."""
    counted = entries.select(key, utc_day(event_time).alias("day"), *coin_columns(text))
    return counted.groupBy(key, "day").agg(F.count(F.lit(1)).alias("entries"), *_sums(COINS))


def running_balances(daily: DataFrame, key: str = "vault_id") -> DataFrame:
    """Per key and day of a daily flow: coins deposited up to and including that day.

    The window is partitioned by key over that key's days, which are at most the days
    of the booking span, so even the busiest vault is a small window partition.
    """
    w = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(key, "day", *[F.sum(c).over(w).alias(c) for c in COINS])


# Arrival delay buckets: upper bounds in microseconds after booking, and their labels.
DELAY_BUCKETS: tuple[tuple[int | None, str], ...] = (
    (3_600_000_000, "within an hour"),
    (86_400_000_000, "within a day"),
    (604_800_000_000, "within a week"),
    (None, "later"),
)


def delay_profile(entries: DataFrame, event_time: str = "booked_at", arrival: str = "loaded_at") -> DataFrame:
    """Rows per UTC booking day and arrival delay bucket (delay = arrival minus booking)."""
    delay = F.unix_micros(arrival) - F.unix_micros(event_time)
    bucket = None
    for bound, label in DELAY_BUCKETS:
        if bound is None:
            bucket = bucket.otherwise(F.lit(label)) if bucket is not None else F.lit(label)
        else:
            cond = delay <= F.lit(bound)
            bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return entries.select(utc_day(event_time).alias("day"), bucket.alias("delay")).groupBy("day", "delay").agg(
        F.count(F.lit(1)).alias("entries")
    )


def monthly_flow(entries: DataFrame, key: str = "vault_id", text: str = "content", event_time: str = "booked_at") -> DataFrame:
    """Per key and UTC booking month (its first day): entries, gold, silver and euro."""
    month = F.trunc(utc_day(event_time), "month").alias("month")
    counted = entries.select(key, month, *coin_columns(text))
    return counted.groupBy(key, "month").agg(F.count(F.lit(1)).alias("entries"), *_sums(COINS))


def token_balances(entries: DataFrame, tokens: Sequence[str], key: str = "vault_id", text: str = "content") -> DataFrame:
    """Per key and token: occurrences of the token summed over all notes, 0 if none.

    Tokens are summed side by side in one aggregate and unpivoted afterwards, so the
    shuffle carries one row per key rather than one per key and token.
    """
    tokens = list(tokens)
    if not tokens:
        raise ValueError("at least one token is required")
    names = [f"t{i}" for i in range(len(tokens))]
    summed = entries.select(key, *token_columns(text, tokens, names)).groupBy(key).agg(*_sums(names))
    pairs = F.array(*[F.struct(F.lit(t).alias("token"), F.col(n).alias("occurrences")) for t, n in zip(tokens, names)])
    return summed.select(key, F.inline(pairs))


def first_per_entry(entries: DataFrame, order: Sequence[str] = ("loaded_at", "vault_id", "content", "booked_at"), entry: str = "entry_id") -> DataFrame:
    """One row per entry id: the first by ``order`` ascending, nulls first, text by code point.

    ``min`` of a struct compares field by field with nulls first. Few rows share an entry
    id, so rows are dealt out by it first and sorted once, not before and after a shuffle.
    """
    others = [c for c in entries.columns if c != entry and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("_best")
    return entries.repartition(entry).groupBy(entry).agg(best).select(entry, *[F.col(f"_best.{c}").alias(c) for c in [*order, *others]])


def distinct_entry_balances(entries: DataFrame, key: str = "vault_id", text: str = "content") -> DataFrame:
    """Balances counting each entry id once (its first delivery), with the number of kept entries."""
    kept = first_per_entry(entries.select("entry_id", "loaded_at", key, text, "booked_at"))
    return vault_balances(kept, key, text, with_entries=True)


def dormant(entries: DataFrame, days: int, key: str = "vault_id", event_time: str = "booked_at") -> DataFrame:
    """Keys whose last booking is more than ``days`` times 24 hours before the latest booking of all rows, with its time.

    One pass finds each key's last booking; the latest of all is taken from that small
    result. Rows without a key count for the latest booking only.
    """
    last = stage(entries.groupBy(key).agg(F.max(event_time).alias("last_booked_at")), "last-bookings")
    latest = last.agg(F.max("last_booked_at")).scalar()
    return last.where(F.col(key).isNotNull() & (F.col("last_booked_at") < latest - F.make_dt_interval(F.lit(days))))


def restated_months(entries: DataFrame, key: str = "vault_id", text: str = "content", event_time: str = "booked_at", arrival: str = "loaded_at") -> DataFrame:
    """Keys and months whose balance at the month's end has changed since, through rows that arrived later.

    Per key and month, up to the latest booking month: ``<coin>_then``, summed over rows
    booked and arrived by the month's end, and ``<coin>_now``, over all rows booked by then.
    Rows without an arrival time count as not arrived yet.

    Rows are summed per key, booking month and arrival month first. Each late sum is missing
    from its booking month up to the month before it arrived, so no key meets every month.
    """
    counted = entries.where(F.col(event_time).isNotNull()).select(
        key, F.trunc(utc_day(event_time), "month").alias("month"), F.trunc(utc_day(arrival), "month").alias("arrived"), *coin_columns(text)
    )
    monthly = stage(counted.groupBy(key, "month", "arrived").agg(*_sums(COINS)), "monthly-arrivals")
    last = monthly.agg(F.max("month")).scalar()
    # ``least`` passes over nulls, so rows that never arrived are missing up to the last month.
    until = F.least(F.add_months("arrived", -1), last)
    late = monthly.where(F.col("arrived").isNull() | (F.col("arrived") > F.col("month"))).select(
        key, F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"), *[F.col(c).alias(f"{c}_late") for c in COINS]
    )
    moves = monthly.select(key, "month", *COINS).unionByName(late, allowMissingColumns=True).groupBy(key, "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*COINS, *[f"{c}_late" for c in COINS]]]
    )
    so_far = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now = moves.select(key, "month", *[F.sum(c).over(so_far).alias(f"{c}_now") for c in COINS], *[f"{c}_late" for c in COINS])
    return now.where(" or ".join(f"{c}_late != 0" for c in COINS)).select(
        key, "month", *[(F.col(f"{c}_now") - F.col(f"{c}_late")).alias(f"{c}_then") for c in COINS], *[f"{c}_now" for c in COINS]
    )


def outsized(entries: DataFrame, factor: int, key: str = "vault_id", text: str = "content") -> DataFrame:
    """Entries, each counted once, worth more than ``factor`` times their key's median entry: both values in euro.

    The median is the exact lower one. Values are whole tenths of a euro, and equal ones are
    counted before they are ranked, so a key with very many entries ranks only its few
    different values.
    """
    gold, silver, euro = map(F.col, COINS)
    first = first_per_entry(entries.select("entry_id", "loaded_at", key, text, "booked_at"))
    worth = stage(token_counts(first, key, text).select("entry_id", key, (gold * 520 + silver * 52 + euro * 10).alias("tenths")), "entry-values")
    values = worth.groupBy(key, "tenths").agg(F.count(F.lit(1)).alias("_n"))
    per_key = Window.partitionBy(key)
    upto = per_key.orderBy("tenths").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.select(F.col(key).alias("_key"), "tenths", F.sum("_n").over(upto).alias("_upto"), F.sum("_n").over(per_key).alias("_all"))
    medians = ranked.where(F.col("_upto") * 2 >= F.col("_all")).groupBy("_key").agg(F.min("tenths").alias("_median"))
    return worth.join(medians, F.col(key).eqNullSafe(F.col("_key"))).where(F.col("tenths") > F.col("_median") * factor).select(
        "entry_id", key, (F.col("tenths") / 10).alias("value_euro"), (F.col("_median") / 10).alias("median_euro")
    )


def deposit_sessions(entries: DataFrame, gap_minutes: int, least: int, key: str = "vault_id", text: str = "content", event_time: str = "booked_at") -> DataFrame:
    """Bursts of at least ``least`` entries of a key, each booked at most ``gap_minutes`` after the one before.

    Per burst: key, started_at, ended_at, entries and its coins. Null is one key.

    A key's entries are cut by day, so a busy key spreads over many tasks, and joined to
    stretches there. Only the first and last stretch of a day can go on in another one, so
    a key's days are put together from these two, however many entries it has.
    """
    micros = F.unix_micros(event_time)
    gap = gap_minutes * 60_000_000
    rows = entries.select(key, utc_day(event_time).alias("_day"), micros.alias("_at"), *coin_columns(text))
    sums = [F.min("_start").alias("_start"), F.max("_end").alias("_end"), *_sums(["entries", *COINS])]

    def stretches(found: DataFrame, within: list[str]) -> DataFrame:
        """Joins rows with a start and an end that follow each other closely."""
        order = Window.partitionBy(*within).orderBy("_start", "_end")
        new = (F.col("_start") - F.lag("_end").over(order) > gap).cast("int")
        numbered = found.withColumn("_new", F.coalesce(new, F.lit(0)))
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return numbered.withColumn("_nth", F.sum("_new").over(so_far)).groupBy(*within, "_nth").agg(*sums)

    # Entries of one moment are one row, so a moment that many share costs no more than others.
    moments = rows.groupBy(key, "_day", "_at").agg(F.count(F.lit(1)).alias("entries"), *_sums(COINS))
    daily = stretches(moments.withColumns({"_start": F.col("_at"), "_end": F.col("_at")}).drop("_at"), [key, "_day"])
    last = F.max("_nth").over(Window.partitionBy(key, "_day"))
    daily = stage(daily.withColumn("_edge", (F.col("_nth") == 0) | (F.col("_nth") == last)).drop("_nth"), "daily-stretches")
    columns = [key, "_start", "_end", "entries", *COINS]
    joined = stretches(daily.where("_edge").select(*columns), [key]).select(*columns)
    bursts = daily.where("not _edge").select(*columns).union(joined).where(F.col("entries") >= least)
    return bursts.select(key, F.timestamp_micros("_start").alias("started_at"), F.timestamp_micros("_end").alias("ended_at"), "entries", *COINS)


def flow_breaks(entries: DataFrame, days: int, least: float, key: str = "vault_id", text: str = "content", event_time: str = "booked_at") -> DataFrame:
    """Days from which on a key's usual daily inflow is another one: key, day, before_euro, after_euro, strength.

    Compares the mean inflow of the ``days`` days before with that of as many from the day on,
    days without entries counting 0. ``strength`` is their difference over its standard error,
    with a tenth of a euro added for flows that never vary. A break has a strength of at least ``least``, the largest
    within ``days`` on both sides, the earliest of equal ones. Only days with both spans inside the ledger's can break. A null key has none.

    Entries are summed by day first, so a key has at most two rows for each day it was used.
    """
    gold, silver, euro = map(F.col, COINS)
    counted = entries.select(key, utc_day(event_time).alias("day"), *coin_columns(text))
    daily = counted.groupBy(key, "day").agg(F.sum(gold * 520 + silver * 52 + euro * 10).alias("tenths"))
    daily = stage(daily.where(F.col("day").isNotNull()), "daily-inflow")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    # A flow that ends changes on the first day without entries.
    after = daily.select(key, F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("tenths"))
    both = daily.union(after).where(F.col(key).isNotNull()).groupBy(key, "day").agg(F.sum("tenths").cast("double").alias("tenths"))
    number = F.unix_date("day")
    in_order = Window.partitionBy(key).orderBy(number)

    def mean(value: Column, low: int, high: int) -> Column:
        return F.coalesce(F.sum(value).over(in_order.rangeBetween(low, high)), F.lit(0.0)) / days

    flow, square = F.col("tenths"), F.col("tenths") * F.col("tenths")
    means = both.select(
        key, "day", mean(flow, -days, -1).alias("_before"), mean(flow, 0, days - 1).alias("_after"),
        (mean(square, -days, -1) + mean(square, 0, days - 1)).alias("_squares"),
    )
    spread = F.col("_squares") - F.col("_before") * F.col("_before") - F.col("_after") * F.col("_after")
    strength = F.abs(F.col("_after") - F.col("_before")) / (F.sqrt(F.greatest(spread, F.lit(0.0)) / days) + 1)
    inside = (F.col("day") >= F.date_add(F.lit(first), days)) & (F.col("day") <= F.date_add(F.lit(last), 1 - days))
    scored = means.where(inside).withColumn("strength", F.round(strength, 6)).where(F.col("strength") >= least)
    around, earlier = in_order.rangeBetween(-days, days), in_order.rangeBetween(-days, -1)
    highest = (F.col("strength") == F.col("_most")) & (F.col("strength") > F.coalesce("_earlier", F.lit(0.0)))
    found = scored.withColumns({"_most": F.max("strength").over(around), "_earlier": F.max("strength").over(earlier)}).where(highest)
    return found.select(key, "day", (F.col("_before") / 10).alias("before_euro"), (F.col("_after") / 10).alias("after_euro"), "strength")
