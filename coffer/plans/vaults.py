"""Plans over balances joined to the vault master: enrichment, group totals, leaders and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.functions.text import COINS
from coffer.functions.valuation import value_in_euro, value_in_gold, value_in_silver, value_key_euro
from coffer.operators import aggregate, balances, enrich, names, quality, ranking
from coffer.operators.merge import latest_record
from coffer.operators.stage import stage
from coffer.plans.ledger import FIRST_DELIVERIES_SQL
from coffer.plans.sql import BALANCES_SQL, COINS_SQL, JOINED_SQL, leaders_sql, totals_sql
from coffer.session import job_dir
from coffer.sources import tables


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = balances.vault_balances(tables.entries(spark, tables_dir))
    return enrich.join_master(b, tables.master(spark, tables_dir))


def _staged_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances joined to the master, written once for plans that read them several times."""
    return stage(_joined(spark, tables_dir), "joined")


def _long_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _staged_joined(spark, tables_dir)
    return ranking.group_totals_long(enrich.totals_by(j, "name"), enrich.totals_by(j, "location"))


def join_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances with the name, location and issue time of every matching master record."""
    return _joined(spark, tables_dir)


JOIN_MASTER_SQL = JOINED_SQL


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match as a pair of nested records: balance and master."""
    b = balances.vault_balances(tables.entries(spark, tables_dir))
    return enrich.paired(b, tables.master(spark, tables_dir))


def totals_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins summed per vault name over the joined rows; shared names form one group."""
    return enrich.totals_by(_joined(spark, tables_dir), "name")


TOTALS_BY_NAME_SQL = totals_sql("name")


def totals_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins summed per location, compared as exact text."""
    return enrich.totals_by(_joined(spark, tables_dir), "location")


TOTALS_BY_LOCATION_SQL = totals_sql("location")


def max_group_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest per-name and per-location total of each coin."""
    return ranking.max_group_total(_long_totals(spark, tables_dir))


MAX_GROUP_TOTAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grouping, '{c}' AS coin, max({c}) AS max_total FROM ({totals_sql(g)}) t HAVING count(*) > 0"
    for g in ("name", "location")
    for c in COINS
)


def _leaders(spark: SparkSession, tables_dir: str, group: str, coin: str) -> DataFrame:
    return ranking.leaders(stage(enrich.totals_by(_joined(spark, tables_dir), group, (coin,)), "totals"), group, coin)


def top_name_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name(s) with the most gold, vaults sharing a name summed, ties kept."""
    return _leaders(spark, tables_dir, "name", "gold")


def top_name_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name(s) with the most silver."""
    return _leaders(spark, tables_dir, "name", "silver")


def top_name_euro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name(s) with the most euro."""
    return _leaders(spark, tables_dir, "name", "euro")


def top_location_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location(s) with the most gold, ties kept."""
    return _leaders(spark, tables_dir, "location", "gold")


def top_location_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location(s) with the most silver."""
    return _leaders(spark, tables_dir, "location", "silver")


def top_location_euro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location(s) with the most euro."""
    return _leaders(spark, tables_dir, "location", "euro")


TOP_NAME_GOLD_SQL = leaders_sql("name", "gold")
TOP_NAME_SILVER_SQL = leaders_sql("name", "silver")
TOP_NAME_EURO_SQL = leaders_sql("name", "euro")
TOP_LOCATION_GOLD_SQL = leaders_sql("location", "gold")
TOP_LOCATION_SILVER_SQL = leaders_sql("location", "silver")
TOP_LOCATION_EURO_SQL = leaders_sql("location", "euro")

# Location leaders of all three coins in one table: coin, location, total.
LOCATION_LEADERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS coin, location, {c} AS total FROM ({leaders_sql('location', c)}) t" for c in COINS
)


def top_name_row_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The by-name rule that matches single vault rows against the largest per-name sum."""
    j = _staged_joined(spark, tables_dir)
    return ranking.row_match_leaders(j, enrich.totals_by(j, "name"))


TOP_NAME_ROW_MATCH_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS coin, j.name, j.vault_id, m.m AS total
FROM ({JOINED_SQL}) j JOIN (SELECT max({c}) AS m FROM ({totals_sql('name')}) t) m ON j.{c} = m.m"""
    for c in COINS
)


def leaders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six leaders as (grouping, coin, total, labels)."""
    return ranking.leaders_report(_long_totals(spark, tables_dir))


LEADERS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{g}' AS grouping, '{c}' AS coin, (SELECT max({c}) FROM t_{g}) AS total,
       coalesce((SELECT string_agg(coalesce({g}, 'null'), ',' ORDER BY coalesce({g}, 'null'))
                 FROM t_{g} WHERE {c} = (SELECT max({c}) FROM t_{g})), '') AS labels"""
    for g in ("name", "location")
    for c in COINS
)
LEADERS_REPORT_SQL = (
    f"WITH t_name AS ({totals_sql('name')}), t_location AS ({totals_sql('location')})\n" + LEADERS_REPORT_SQL
)


def location_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location ranked by each coin's total; equal totals share a rank."""
    totals = stage(enrich.totals_by(_joined(spark, tables_dir), "location"), "totals")
    long = ranking.unpivot_coins(totals, ["location"])
    return ranking.rank_groups(long, "location")


LOCATION_RANKING_SQL = "\nUNION ALL\n".join(
    f"""SELECT location, '{c}' AS coin, {c} AS total,
       CAST(rank() OVER (ORDER BY {c} DESC) AS INTEGER) AS rank FROM ({totals_sql('location')}) t"""
    for c in COINS
)


def location_wealth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coin totals per location and their value in gold, silver and euro."""
    t = enrich.totals_by(_joined(spark, tables_dir), "location")
    return t.select(
        "location", *COINS,
        value_in_gold().alias("value_gold"), value_in_silver().alias("value_silver"), value_in_euro().alias("value_euro"),
    )


LOCATION_WEALTH_SQL = f"""
SELECT location, gold, silver, euro,
       CAST(gold AS DOUBLE) + CAST(silver AS DOUBLE) / 10.0 + CAST(euro AS DOUBLE) / 52.0 AS value_gold,
       CAST(gold AS DOUBLE) * 10.0 + CAST(silver AS DOUBLE) + CAST(euro AS DOUBLE) / CAST(5.2 AS DOUBLE) AS value_silver,
       CAST(gold AS DOUBLE) * CAST(52.0 AS DOUBLE) + CAST(silver AS DOUBLE) * CAST(5.2 AS DOUBLE) + CAST(euro AS DOUBLE) AS value_euro
FROM ({totals_sql('location')}) t
"""


def wealth_topk_vaults(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` richest vaults by value in euro, ties at the boundary kept."""
    b = balances.vault_balances(tables.entries(spark, tables_dir)).where(F.col("vault_id").isNotNull())
    keyed = stage(b.select("vault_id", value_key_euro().alias("_key"), value_in_euro().alias("value_euro")), "valued")
    return ranking.top_k_with_ties(keyed, "_key", k).select("vault_id", "value_euro", "rank")


WEALTH_TOPK_VAULTS_SQL = f"""
SELECT vault_id, value_euro, rank FROM (
  SELECT vault_id,
         CAST(gold AS DOUBLE) * CAST(52.0 AS DOUBLE) + CAST(silver AS DOUBLE) * CAST(5.2 AS DOUBLE) + CAST(euro AS DOUBLE) AS value_euro,
         CAST(rank() OVER (ORDER BY 520 * gold + 52 * silver + 10 * euro DESC) AS INTEGER) AS rank
  FROM ({BALANCES_SQL}) b WHERE vault_id IS NOT NULL) t
WHERE rank <= 10
"""


def join_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vault name, every location recorded for it, repeats kept, and its number of records."""
    return aggregate.join_labels(tables.master(spark, tables_dir), "name", "location", "locations", "records")


JOIN_LABELS_SQL = """
SELECT name, string_agg(coalesce(location, 'null'), ',' ORDER BY coalesce(location, 'null')) AS locations,
       count(*) AS records
FROM vault_master GROUP BY name
"""


def unmatched_vaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger vaults with no master record, with their balances and number of notes."""
    b = balances.vault_balances(tables.entries(spark, tables_dir), with_entries=True)
    return quality.unmatched(b, tables.master(spark, tables_dir))


UNMATCHED_VAULTS_SQL = f"""
SELECT vault_id, CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
       CAST(sum(euro) AS BIGINT) AS euro, count(*) AS entries
FROM (SELECT vault_id, {COINS_SQL} FROM vault_entries) t
WHERE vault_id IS NULL OR vault_id NOT IN (SELECT vault_id FROM vault_master)
GROUP BY vault_id
"""


def idle_vaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master vaults that no ledger entry names, with their number of master records."""
    return quality.idle(tables.master(spark, tables_dir), tables.entries(spark, tables_dir))


IDLE_VAULTS_SQL = """
SELECT vault_id, count(*) AS records FROM vault_master
WHERE vault_id NOT IN (SELECT vault_id FROM vault_entries WHERE vault_id IS NOT NULL)
GROUP BY vault_id
"""


def duplicate_master_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vault ids recorded more than once, with their distinct versions and locations."""
    return quality.repeated_keys(tables.master(spark, tables_dir))


DUPLICATE_MASTER_IDS_SQL = """
SELECT vault_id, count(*) AS records,
       count(DISTINCT (coalesce(name, '<n>') || '|' || CAST(name IS NULL AS VARCHAR) || '|' || coalesce(location, '<n>')
             || '|' || CAST(location IS NULL AS VARCHAR) || '|' || CAST(epoch_us(updated_at) AS VARCHAR))) AS versions,
       count(DISTINCT coalesce(location, '<n>') || CAST(location IS NULL AS VARCHAR)) AS locations
FROM vault_master GROUP BY vault_id HAVING count(*) >= 2
"""


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by two or more vaults, with the sorted vault ids."""
    return quality.shared_names(tables.master(spark, tables_dir))


NAME_COLLISIONS_SQL = """
SELECT name, count(DISTINCT vault_id) AS vaults, list_sort(list(DISTINCT vault_id)) AS vault_ids
FROM vault_master WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT vault_id) >= 2
"""


def ledger_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of ledger quality figures."""
    return quality.ledger_profile(tables.entries(spark, tables_dir), tables.master(spark, tables_dir))


LEDGER_PROFILE_SQL = """
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM vault_entries) d) AS distinct_rows,
       count(DISTINCT entry_id) AS distinct_entries,
       count(*) FILTER (WHERE vault_id IS NULL) AS null_vault,
       count(*) FILTER (WHERE content IS NULL) AS null_content,
       count(*) FILTER (WHERE content IS NOT NULL AND trim(content, ' ') = '') AS blank_content,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(booked_at) > 3600000000) AS late_rows,
       count(*) FILTER (WHERE vault_id IS NOT NULL AND vault_id NOT IN (SELECT vault_id FROM vault_master)) AS unknown_vault_rows
FROM vault_entries
"""


def resent_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry ids whose deliveries disagree in vault, content or booking time."""
    return quality.resent_conflicts(tables.entries(spark, tables_dir))


RESENT_CONFLICTS_SQL = """
SELECT entry_id, count(*) AS deliveries,
       count(DISTINCT (coalesce(CAST(vault_id AS VARCHAR), '<n>') || '|' || CAST(vault_id IS NULL AS VARCHAR) || '|'
             || coalesce(content, '<n>') || '|' || CAST(content IS NULL AS VARCHAR) || '|'
             || CAST(epoch_us(booked_at) AS VARCHAR))) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM vault_entries GROUP BY entry_id
HAVING count(DISTINCT (coalesce(CAST(vault_id AS VARCHAR), '<n>') || '|' || CAST(vault_id IS NULL AS VARCHAR) || '|'
             || coalesce(content, '<n>') || '|' || CAST(content IS NULL AS VARCHAR) || '|'
             || CAST(epoch_us(booked_at) AS VARCHAR))) >= 2
"""


def location_monthly_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins deposited per location and booking month, each vault placed by its current master record.

    Vault-month sums are taken first, so the join sees one row per vault and month;
    the current record (latest issue, ties to the smallest name then location) gives
    each vault exactly one location, so nothing is counted twice.
    """
    flow = balances.monthly_flow(tables.entries(spark, tables_dir))
    current = latest_record(tables.master(spark, tables_dir), "vault_id", "updated_at", ("name", "location"))
    joined = flow.join(current.select("vault_id", "location"), "vault_id", "inner")
    return joined.groupBy("location", "month").agg(
        F.sum("entries").alias("entries"), *[F.sum(c).alias(c) for c in COINS]
    )


LOCATION_MONTHLY_FLOW_SQL = f"""
WITH cur AS (
  SELECT vault_id, location FROM (
    SELECT *, row_number() OVER (PARTITION BY vault_id
        ORDER BY updated_at DESC, name ASC NULLS LAST, location ASC NULLS LAST) AS rn
    FROM vault_master) t WHERE rn = 1),
f AS (
  SELECT vault_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(booked_at) // 86400000000 AS INTEGER)) AS DATE) AS month,
         {COINS_SQL} FROM vault_entries)
SELECT c.location, f.month, count(*) AS entries, CAST(sum(gold) AS BIGINT) AS gold,
       CAST(sum(silver) AS BIGINT) AS silver, CAST(sum(euro) AS BIGINT) AS euro
FROM f JOIN cur c ON f.vault_id = c.vault_id
GROUP BY c.location, f.month
"""


def master_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name or location changes between consecutive master records of each vault."""
    return quality.master_changes(tables.master(spark, tables_dir))


MASTER_CHANGES_SQL = """
SELECT vault_id, updated_at, old_name, name AS new_name, old_location, location AS new_location FROM (
  SELECT *, lag(name) OVER w AS old_name, lag(location) OVER w AS old_location, row_number() OVER w AS seq
  FROM vault_master
  WINDOW w AS (PARTITION BY vault_id ORDER BY updated_at, name ASC NULLS LAST, location ASC NULLS LAST)) t
WHERE seq > 1 AND (name IS DISTINCT FROM old_name OR location IS DISTINCT FROM old_location)
"""


def location_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, the share of its coins that its largest vault holds."""
    return enrich.concentration(_joined(spark, tables_dir))


LOCATION_CONCENTRATION_SQL = f"""
WITH held AS (SELECT location, vault_id, CAST(sum(gold + silver + euro) AS BIGINT) AS held FROM ({JOINED_SQL}) j GROUP BY location, vault_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY held DESC, vault_id) AS place,
                  CAST(sum(held) OVER (PARTITION BY location) AS BIGINT) AS coins FROM held)
SELECT location, coins, vault_id, held AS vault_coins, CASE WHEN coins > 0 THEN CAST(held AS DOUBLE) / coins END AS share
FROM ranked WHERE place = 1
"""


def ledger_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's analysis table, stored anew on each run: every entry once, its coins, and its vault's name and location when booked."""
    first = balances.first_per_entry(tables.entries(spark, tables_dir).select("entry_id", "loaded_at", "vault_id", "content", "booked_at"))
    counted = balances.token_counts(first, keep=("entry_id", "booked_at"))
    enriched = enrich.as_booked(counted, tables.master(spark, tables_dir).select("vault_id", "name", "location", "updated_at"))
    path = job_dir(spark, "ledger_enriched", tables_dir)
    enriched.select("entry_id", "vault_id", "booked_at", *COINS, "name", "location", "master_since").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


LEDGER_ENRICHED_SQL = f"""
WITH f AS (SELECT entry_id, vault_id, booked_at, {COINS_SQL} FROM ({FIRST_DELIVERIES_SQL}) d)
SELECT entry_id, vault_id, booked_at, gold, silver, euro, name, location, master_since FROM (
  SELECT f.*, m.name, m.location, m.updated_at AS master_since,
         row_number() OVER (PARTITION BY f.entry_id ORDER BY m.updated_at DESC NULLS LAST, m.name NULLS LAST, m.location NULLS LAST) AS rn
  FROM f LEFT JOIN vault_master m ON f.vault_id = m.vault_id AND m.updated_at <= f.booked_at) t WHERE rn = 1
"""


def vault_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of vault names one edit apart, probably misspellings that split a vault's total."""
    return names.name_variants(tables.master(spark, tables_dir))


def location_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master with one spelling per location, written in place of its last cleaned version and read back."""
    path = job_dir(spark, "location_cleanup", tables_dir)
    cleaned = names.one_spelling(tables.master(spark, tables_dir), "location")
    cleaned.select("vault_id", "name", "location", "recorded_location", "updated_at").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


LOCATION_CLEANUP_SQL = """
WITH forms AS (SELECT *, trim(nfc_normalize(location), ' ') AS plain FROM vault_master),
counted AS (SELECT lower(plain) AS place, plain, count(*) AS n FROM forms WHERE plain IS NOT NULL GROUP BY ALL),
best AS (SELECT place, plain, row_number() OVER (PARTITION BY place ORDER BY n DESC, plain) AS rn FROM counted)
SELECT vault_id, name, b.plain AS location, location AS recorded_location, updated_at
FROM forms f LEFT JOIN best b ON lower(f.plain) = b.place AND b.rn = 1
"""
