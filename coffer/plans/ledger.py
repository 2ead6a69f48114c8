"""Plans over the ledger alone: counts, per-note tokens, balances and their variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.functions.text import COINS
from coffer.functions import valuation
from coffer.operators import aggregate, balances, quality, search
from coffer.operators.ranking import equals_max
from coffer.operators.stage import stage
from coffer.plans.sql import BALANCES_SQL, COINS_SQL, coin_sql
from coffer.session import job_dir
from coffer.sources import tables

# Booking time at which balances_as_of and the upsert cutoff are taken.
AS_OF = "2026-04-01T00:00:00Z"

# Tokens of the custom-token balance: a coin, a word that contains a coin, a sign and an emoji.
CUSTOM_TOKENS = ("gold", "coin", "€", "\U0001fa99")

# Order that fixes which row of a vault survives deduplication.
DEDUP_ORDER = ("entry_id", "loaded_at", "booked_at", "content")


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows, repeated and re-sent rows included."""
    return aggregate.record_count(tables.entries(spark, tables_dir))


RECORD_COUNT_SQL = "SELECT count(*) AS records FROM vault_entries"


def distinct_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vault ids the ledger names, null counting as one."""
    return aggregate.distinct_key_count(tables.entries(spark, tables_dir))


DISTINCT_KEY_COUNT_SQL = "SELECT count(DISTINCT coalesce(CAST(vault_id AS VARCHAR), '<null>')) AS vaults FROM vault_entries"


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ledger row per vault: the first by entry id, arrival, booking and content (null first)."""
    e = tables.entries(spark, tables_dir).select("vault_id", "entry_id", "content", "booked_at", "loaded_at")
    kept = aggregate.dedup_by_key(e, "vault_id", DEDUP_ORDER)
    return kept.select("vault_id", "entry_id", "content", "booked_at", "loaded_at")


DEDUP_BY_KEY_SQL = """
SELECT vault_id, entry_id, content, booked_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY vault_id
      ORDER BY entry_id, loaded_at, booked_at, content NULLS FIRST) AS rn
  FROM vault_entries) t WHERE rn = 1
"""


def substring_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of ``gold`` in every ledger note."""
    return balances.occurrences(tables.entries(spark, tables_dir), "gold")


SUBSTRING_COUNT_SQL = """
SELECT entry_id, content,
       CAST((length(content) - length(replace(content, 'gold', ''))) // 4 AS INTEGER) AS occurrences
FROM vault_entries
"""


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger note as entry id, vault id and its gold, silver and euro counts."""
    return balances.token_counts(tables.entries(spark, tables_dir))


TOKEN_COUNTS_SQL = f"SELECT entry_id, vault_id, {COINS_SQL} FROM vault_entries"


def vault_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold, silver and euro per vault, summed over all its notes."""
    return balances.vault_balances(tables.entries(spark, tables_dir))


VAULT_BALANCES_SQL = BALANCES_SQL


def balances_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vault balances in ascending vault id order, null first."""
    return vault_balances(spark, tables_dir).orderBy(F.col("vault_id").asc_nulls_first())


def balances_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty balances by vault id; sums still cover the whole ledger."""
    return balances_sorted(spark, tables_dir).limit(20)


BALANCES_PREVIEW_SQL = f"SELECT * FROM ({BALANCES_SQL}) b ORDER BY vault_id NULLS FIRST LIMIT 20"


def filter_equals_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances whose gold equals the largest gold of any vault, all ties kept."""
    return equals_max(stage(vault_balances(spark, tables_dir), "balances"), "gold")


FILTER_EQUALS_SCALAR_SQL = f"""
WITH b AS ({BALANCES_SQL}) SELECT * FROM b WHERE gold = (SELECT max(gold) FROM b)
"""


def _valued(spark: SparkSession, tables_dir: str, unit_col: str, fn) -> DataFrame:
    b = vault_balances(spark, tables_dir)
    return b.select("vault_id", *COINS, fn().alias(unit_col))


def value_in_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vault's holdings valued in gold."""
    return _valued(spark, tables_dir, "value_gold", valuation.value_in_gold)


def value_in_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vault's holdings valued in silver."""
    return _valued(spark, tables_dir, "value_silver", valuation.value_in_silver)


def value_in_euro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vault's holdings valued in euro."""
    return _valued(spark, tables_dir, "value_euro", valuation.value_in_euro)


_GOLD_SQL = "CAST(gold AS DOUBLE) + CAST(silver AS DOUBLE) / 10.0 + CAST(euro AS DOUBLE) / 52.0"
_SILVER_SQL = "CAST(gold AS DOUBLE) * 10.0 + CAST(silver AS DOUBLE) + CAST(euro AS DOUBLE) / CAST(5.2 AS DOUBLE)"
_EURO_SQL = "CAST(gold AS DOUBLE) * CAST(52.0 AS DOUBLE) + CAST(silver AS DOUBLE) * CAST(5.2 AS DOUBLE) + CAST(euro AS DOUBLE)"

VALUE_IN_GOLD_SQL = f"SELECT *, {_GOLD_SQL} AS value_gold FROM ({BALANCES_SQL}) b"
VALUE_IN_SILVER_SQL = f"SELECT *, {_SILVER_SQL} AS value_silver FROM ({BALANCES_SQL}) b"
VALUE_IN_EURO_SQL = f"SELECT *, {_EURO_SQL} AS value_euro FROM ({BALANCES_SQL}) b"


def vault_wealth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vault: coins, number of notes and value in gold, silver and euro."""
    b = balances.vault_balances(tables.entries(spark, tables_dir), with_entries=True)
    return b.select(
        "vault_id", *COINS, "entries",
        valuation.value_in_gold().alias("value_gold"), valuation.value_in_silver().alias("value_silver"),
        valuation.value_in_euro().alias("value_euro"),
    )


VAULT_WEALTH_SQL = f"""
SELECT vault_id, gold, silver, euro, entries, {_GOLD_SQL} AS value_gold, {_SILVER_SQL} AS value_silver,
       {_EURO_SQL} AS value_euro
FROM (SELECT vault_id, CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
             CAST(sum(euro) AS BIGINT) AS euro, count(*) AS entries
      FROM (SELECT vault_id, {COINS_SQL} FROM vault_entries) t GROUP BY vault_id) b
"""


def _total_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    counted = tables.entries(spark, tables_dir).select(*balances.coin_columns("content"))
    return counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COINS])


def total_wealth_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All holdings valued in gold: the coin sums over the whole ledger, valued once."""
    return _total_coins(spark, tables_dir).select(valuation.value_in_gold().alias("wealth_gold"))


def total_wealth_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All holdings valued in silver."""
    return _total_coins(spark, tables_dir).select(valuation.value_in_silver().alias("wealth_silver"))


def total_wealth_euro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All holdings valued in euro."""
    return _total_coins(spark, tables_dir).select(valuation.value_in_euro().alias("wealth_euro"))


_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(gold), 0) AS BIGINT) AS gold, CAST(coalesce(sum(silver), 0) AS BIGINT) AS silver,
       CAST(coalesce(sum(euro), 0) AS BIGINT) AS euro
FROM (SELECT {COINS_SQL} FROM vault_entries) t
"""
TOTAL_WEALTH_GOLD_SQL = f"SELECT {_GOLD_SQL} AS wealth_gold FROM ({_TOTALS_SQL}) t"
TOTAL_WEALTH_SILVER_SQL = f"SELECT {_SILVER_SQL} AS wealth_silver FROM ({_TOTALS_SQL}) t"
TOTAL_WEALTH_EURO_SQL = f"SELECT {_EURO_SQL} AS wealth_euro FROM ({_TOTALS_SQL}) t"


def daily_vault_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes and coins per vault and UTC booking day; late rows count on their booking day."""
    return balances.daily_flow(tables.entries(spark, tables_dir))


DAILY_VAULT_FLOW_SQL = f"""
SELECT vault_id, day, count(*) AS entries, CAST(sum(gold) AS BIGINT) AS gold,
       CAST(sum(silver) AS BIGINT) AS silver, CAST(sum(euro) AS BIGINT) AS euro
FROM (SELECT vault_id, CAST(DATE '1970-01-01' + CAST(epoch_us(booked_at) // 86400000000 AS INTEGER) AS DATE) AS day,
             {COINS_SQL} FROM vault_entries) t
GROUP BY vault_id, day
"""


def balances_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances of the notes booked before 2026-04-01 UTC, whenever they arrived."""
    return balances.balances_as_of(tables.entries(spark, tables_dir), AS_OF)


BALANCES_AS_OF_SQL = f"""
SELECT vault_id, CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
       CAST(sum(euro) AS BIGINT) AS euro
FROM (SELECT vault_id, {COINS_SQL} FROM vault_entries
      WHERE epoch_us(booked_at) < epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00')) t
GROUP BY vault_id
"""


def custom_token_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vault and token, occurrences of gold, coin, the euro sign and the coin emoji."""
    return balances.token_balances(tables.entries(spark, tables_dir), CUSTOM_TOKENS)


CUSTOM_TOKEN_BALANCES_SQL = "\nUNION ALL\n".join(
    f"SELECT vault_id, '{t}' AS token, CAST(sum({coin_sql(t)}) AS BIGINT) AS occurrences FROM vault_entries GROUP BY vault_id"
    for t in CUSTOM_TOKENS
)


def balances_distinct_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances counting each entry id once: its first delivery by arrival time."""
    return balances.distinct_entry_balances(tables.entries(spark, tables_dir))


BALANCES_DISTINCT_ENTRIES_SQL = f"""
SELECT vault_id, CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
       CAST(sum(euro) AS BIGINT) AS euro, count(*) AS entries
FROM (SELECT vault_id, {COINS_SQL} FROM (
        SELECT *, row_number() OVER (PARTITION BY entry_id
            ORDER BY loaded_at NULLS FIRST, vault_id NULLS FIRST, content NULLS FIRST, booked_at NULLS FIRST) AS rn
        FROM vault_entries) d WHERE rn = 1) t
GROUP BY vault_id
"""

# The first delivery of every entry id, by arrival time, then vault id, content and booking time.
FIRST_DELIVERIES_SQL = """
SELECT entry_id, vault_id, content, booked_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_id
      ORDER BY loaded_at NULLS FIRST, vault_id NULLS FIRST, content NULLS FIRST, booked_at NULLS FIRST) AS rn
  FROM vault_entries) d WHERE rn = 1
"""


def vault_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vault's cumulative gold, silver and euro at the end of every booking day it had entries."""
    return balances.running_balances(balances.daily_flow(tables.entries(spark, tables_dir)))


VAULT_RUNNING_BALANCE_SQL = f"""
SELECT vault_id, day,
       CAST(sum(gold) OVER w AS BIGINT) AS gold, CAST(sum(silver) OVER w AS BIGINT) AS silver,
       CAST(sum(euro) OVER w AS BIGINT) AS euro
FROM ({DAILY_VAULT_FLOW_SQL}) d
WINDOW w AS (PARTITION BY vault_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows per booking day by how long after booking they arrived."""
    return balances.delay_profile(tables.entries(spark, tables_dir))


ARRIVAL_DELAY_PROFILE_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(epoch_us(booked_at) // 86400000000 AS INTEGER) AS DATE) AS day,
       CASE WHEN epoch_us(loaded_at) - epoch_us(booked_at) <= 3600000000 THEN 'within an hour'
            WHEN epoch_us(loaded_at) - epoch_us(booked_at) <= 86400000000 THEN 'within a day'
            WHEN epoch_us(loaded_at) - epoch_us(booked_at) <= 604800000000 THEN 'within a week'
            ELSE 'later' END AS delay,
       count(*) AS entries
FROM vault_entries GROUP BY 1, 2
"""


def vault_wealth_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vault's cumulative coins and their value in euro at the end of every booking month with entries."""
    monthly = balances.monthly_flow(tables.entries(spark, tables_dir)).withColumnRenamed("month", "day")
    running = balances.running_balances(monthly).withColumnRenamed("day", "month")
    return running.select("vault_id", "month", *COINS, valuation.value_in_euro().alias("value_euro"))


VAULT_WEALTH_HISTORY_SQL = f"""
SELECT vault_id, month, gold, silver, euro,
       CAST(gold AS DOUBLE) * CAST(52.0 AS DOUBLE) + CAST(silver AS DOUBLE) * CAST(5.2 AS DOUBLE) + CAST(euro AS DOUBLE) AS value_euro
FROM (
  SELECT vault_id, month,
         CAST(sum(g) OVER w AS BIGINT) AS gold, CAST(sum(s) OVER w AS BIGINT) AS silver, CAST(sum(e) OVER w AS BIGINT) AS euro
  FROM (SELECT vault_id, month, sum(gold) AS g, sum(silver) AS s, sum(euro) AS e FROM (
          SELECT vault_id,
                 CAST(date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(booked_at) // 86400000000 AS INTEGER)) AS DATE) AS month,
                 {COINS_SQL} FROM vault_entries) t GROUP BY vault_id, month) m
  WINDOW w AS (PARTITION BY vault_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) r
"""


DORMANT_DAYS = 30


def vault_dormancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaults without a booked deposit in the 30 days before the latest booking, with their last one."""
    return balances.dormant(tables.entries(spark, tables_dir), DORMANT_DAYS)


VAULT_DORMANCY_SQL = f"""
SELECT vault_id, max(booked_at) AS last_booked_at FROM vault_entries WHERE vault_id IS NOT NULL GROUP BY vault_id
HAVING max(booked_at) < (SELECT max(booked_at) FROM vault_entries) - INTERVAL {DORMANT_DAYS * 24} HOUR
"""


def month_end_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end balances as known then and as known now, where late rows have changed them."""
    return balances.restated_months(tables.entries(spark, tables_dir))


def _month_sql(time: str) -> str:
    return f"CAST(date_trunc('month', DATE '1970-01-01' + CAST(epoch_us({time}) // 86400000000 AS INTEGER)) AS DATE)"


MONTH_END_RESTATEMENT_SQL = f"""
WITH e AS (SELECT vault_id, {_month_sql('booked_at')} AS booked, {_month_sql('loaded_at')} AS loaded, {COINS_SQL} FROM vault_entries),
months AS (SELECT CAST(unnest(generate_series(min(booked), max(booked), INTERVAL 1 MONTH)) AS DATE) AS month FROM e),
sums AS (
  SELECT vault_id, month,
         {', '.join(f"CAST(coalesce(sum({c}) FILTER (WHERE loaded <= month), 0) AS BIGINT) AS {c}_then" for c in COINS)},
         {', '.join(f"CAST(sum({c}) AS BIGINT) AS {c}_now" for c in COINS)}
  FROM e JOIN months ON booked <= month GROUP BY vault_id, month)
SELECT * FROM sums WHERE {' OR '.join(f"{c}_then <> {c}_now" for c in COINS)}
"""


OUTSIZED_FACTOR = 10


def outsized_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposits worth more than ten times the median deposit of their vault."""
    return balances.outsized(tables.entries(spark, tables_dir), OUTSIZED_FACTOR)


OUTSIZED_DEPOSITS_SQL = f"""
WITH k AS (SELECT entry_id, vault_id, gold * 520 + silver * 52 + euro * 10 AS tenths
           FROM (SELECT entry_id, vault_id, {COINS_SQL} FROM ({FIRST_DELIVERIES_SQL}) f) c),
m AS (SELECT vault_id, tenths AS median FROM (
        SELECT vault_id, tenths, row_number() OVER (PARTITION BY vault_id ORDER BY tenths) AS rn,
               count(*) OVER (PARTITION BY vault_id) AS n FROM k) r WHERE rn = (n + 1) // 2)
SELECT entry_id, k.vault_id, CAST(tenths AS DOUBLE) / 10 AS value_euro, CAST(median AS DOUBLE) / 10 AS median_euro
FROM k JOIN m ON k.vault_id IS NOT DISTINCT FROM m.vault_id WHERE tenths > {OUTSIZED_FACTOR} * median
"""


def coin_word_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct word of the notes that holds or resembles a coin's name, to find false and missed coins."""
    return quality.coin_words(tables.entries(spark, tables_dir))


SEARCHED_WORDS = "sealed golden crate"
FOUND_NOTES = 20


def note_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty deposit notes that best match a few words, found in a stored index of all notes."""
    path = job_dir(spark, "note_search", tables_dir)
    search.write_index(balances.first_per_entry(tables.entries(spark, tables_dir)), path)
    return search.search(spark, path, SEARCHED_WORDS, FOUND_NOTES).select("entry_id", "vault_id", "content", "score")


_WORD_LIST_SQL = r"regexp_extract_all(lower(content), '[\p{L}\p{M}\p{N}]+')"
NOTE_SEARCH_SQL = f"""
WITH notes AS (SELECT entry_id, vault_id, content, {_WORD_LIST_SQL} AS words FROM ({FIRST_DELIVERIES_SQL}) f),
worded AS (SELECT *, len(words) AS d FROM notes WHERE len(words) > 0),
size AS (SELECT count(*) AS n_notes, avg(d) AS a FROM worded),
hits AS (
  SELECT entry_id, w.word, len(list_filter(words, lambda x: x = w.word)) AS f, d
  FROM worded, (SELECT unnest(string_split('{SEARCHED_WORDS}', ' ')) AS word) w WHERE list_contains(words, w.word)),
owners AS (SELECT word, count(*) AS n FROM hits GROUP BY word),
scored AS (
  SELECT entry_id, sum(ln(1 + (n_notes - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * d / a)) AS score
  FROM hits JOIN owners USING (word), size GROUP BY entry_id),
ranked AS (SELECT *, rank() OVER (ORDER BY round(score, 10) DESC) AS r FROM scored)
SELECT entry_id, vault_id, content, score FROM ranked JOIN worded USING (entry_id) WHERE r <= {FOUND_NOTES}
"""


BURST_GAP_MINUTES = 60
BURST_ENTRIES = 5


def deposit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of five or more deposits of a vault, each at most an hour after the one before; every entry counts once."""
    first = balances.first_per_entry(tables.entries(spark, tables_dir))
    return balances.deposit_sessions(first, BURST_GAP_MINUTES, BURST_ENTRIES)


DEPOSIT_SESSIONS_SQL = f"""
WITH f AS (SELECT vault_id, booked_at, {COINS_SQL} FROM ({FIRST_DELIVERIES_SQL}) d),
n AS (SELECT *, CASE WHEN booked_at - lag(booked_at) OVER w > INTERVAL {BURST_GAP_MINUTES} MINUTE THEN 1 ELSE 0 END AS new
      FROM f WINDOW w AS (PARTITION BY vault_id ORDER BY booked_at)),
s AS (SELECT *, sum(new) OVER (PARTITION BY vault_id ORDER BY booked_at) AS nth FROM n)
SELECT vault_id, min(booked_at) AS started_at, max(booked_at) AS ended_at, count(*) AS entries,
       CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver, CAST(sum(euro) AS BIGINT) AS euro
FROM s GROUP BY vault_id, nth HAVING count(*) >= {BURST_ENTRIES}
"""


BREAK_DAYS = 28
BREAK_STRENGTH = 4.0


def flow_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a vault's usual daily inflow changed for the next four weeks; every entry counts once."""
    first = balances.first_per_entry(tables.entries(spark, tables_dir))
    return balances.flow_breaks(first, BREAK_DAYS, BREAK_STRENGTH)
