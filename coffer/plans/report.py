"""The whole ledger job: Avro copies, the balances export and the eleven answers in one row.

The ledger is scanned once for balances, which are written as a Parquet table in
the session's shared folder; the export and every answer read that checkpoint.
Balances joined to the master are checkpointed once too, the six leader labels are
computed as one small table and pivoted into columns, and the one-row answer reads
those small results. No step scans the ledger twice, and no step depends on a cache
that a lost executor would take with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coffer.functions.text import COINS
from coffer.functions.valuation import value_in_euro, value_in_gold, value_in_silver
from coffer.operators import balances, enrich, ranking
from coffer.operators.stage import stage
from coffer.operators.aggregate import label_list
from coffer.plans.sql import BALANCES_SQL, JOINED_SQL, totals_sql
from coffer.session import job_dir
from coffer.sources import files, tables

REPORT_COLUMNS = (
    "records", "vaults", "wealth_gold", "wealth_silver", "wealth_euro",
    "top_name_gold", "top_name_silver", "top_name_euro",
    "top_location_gold", "top_location_silver", "top_location_euro",
)


def ledger_balances(ledger: DataFrame) -> DataFrame:
    """Per-vault balances with the number of notes, from one scan of the ledger, staged as Parquet."""
    return stage(balances.vault_balances(ledger.select("vault_id", "content"), with_entries=True), "balances")


def leader_labels(joined: DataFrame) -> DataFrame:
    """Six rows (column, labels): the name leaders by the report's row-match rule and the location leaders.

    Labels are sorted by code point, null written as ``null``, joined by commas; no
    leader gives the empty string.
    """
    by_name = enrich.totals_by(joined, "name")
    by_loc = enrich.totals_by(joined, "location")
    names = ranking.row_match_leaders(joined, by_name).select(F.concat(F.lit("top_name_"), "coin").alias("column"), F.col("name").alias("label"))
    loc_long = ranking.unpivot_coins(by_loc, ["location"])
    loc_max = loc_long.groupBy("coin").agg(F.max("total").alias("_m"))
    locs = (
        loc_long.join(F.broadcast(loc_max), "coin")
        .where(F.col("total") == F.col("_m"))
        .select(F.concat(F.lit("top_location_"), "coin").alias("column"), F.col("location").alias("label"))
    )
    cells = F.array(*[F.lit(f"top_{g}_{c}") for g in ("name", "location") for c in COINS])
    empty = joined.sparkSession.range(1).select(F.explode(cells).alias("column"), F.lit(None).cast("string").alias("label"), F.lit(False).alias("_held"))
    held = names.unionByName(locs).withColumn("_held", F.lit(True))
    return held.unionByName(empty).groupBy("column").agg(label_list("label", where="_held").alias("labels"))


def answers_from_balances(bal: DataFrame, master: DataFrame) -> DataFrame:
    """The eleven answers from balances with entries (vault_id, gold, silver, euro, entries) and a master.

    Wealth covers every balance, unmatched and null vaults included; leaders use the
    inner join with every master record of the same vault.
    """
    joined = stage(enrich.join_master(bal.select("vault_id", *COINS), master.select("vault_id", "name", "location"), fields=("name", "location")), "joined")
    columns = [f"top_{g}_{c}" for g in ("name", "location") for c in COINS]
    labels = leader_labels(joined).groupBy().pivot("column", columns).agg(F.first("labels"))
    overall = bal.agg(
        F.coalesce(F.sum("entries"), F.lit(0)).alias("records"),
        F.count(F.lit(1)).alias("vaults"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COINS],
    ).select(
        "records", "vaults",
        value_in_gold().alias("wealth_gold"), value_in_silver().alias("wealth_silver"), value_in_euro().alias("wealth_euro"),
    )
    return labels.select(*[overall.select(c).scalar().alias(c) for c in REPORT_COLUMNS[:5]], *columns)


def answers(ledger: DataFrame, master: DataFrame) -> DataFrame:
    """The eleven answers for a ledger (vault_id, content) and a master (vault_id, name, location)."""
    return answers_from_balances(ledger_balances(ledger), master)


def run_job(ledger: DataFrame, master: DataFrame, out_dir: str) -> DataFrame:
    """Write the Avro copies and the balances export under ``out_dir``, then return the answers.

    Targets are replaced on every run: ``ledger.avro``, ``master.avro`` and
    ``balances.csv`` (one CSV part with header, ordered by vault id, null first).
    """
    files.write_avro(ledger, f"{out_dir}/ledger.avro")
    files.write_avro(master, f"{out_dir}/master.avro")
    bal = ledger_balances(ledger)
    files.write_csv(bal.select("vault_id", *COINS), f"{out_dir}/balances.csv", order_by=[F.col("vault_id").asc_nulls_first()])
    return answers_from_balances(bal, master)


def full_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over the stored ledger and master tables."""
    out = job_dir(spark, "full_report", tables_dir)
    return run_job(tables.entries(spark, tables_dir), tables.master(spark, tables_dir), out)


def balances_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the balances as one CSV file ordered by vault id and return what it reads back."""
    out = job_dir(spark, "balances_export", tables_dir) + "/balances.csv"
    bal = balances.vault_balances(tables.entries(spark, tables_dir))
    files.write_csv(bal, out, order_by=[F.col("vault_id").asc_nulls_first()])
    return files.read_csv(spark, out, schema="vault_id BIGINT, gold BIGINT, silver BIGINT, euro BIGINT")


BALANCES_EXPORT_SQL = BALANCES_SQL


def _label_sql(expr: str, source: str, where: str) -> str:
    return f"(SELECT coalesce(string_agg(coalesce({expr}, 'null'), ',' ORDER BY coalesce({expr}, 'null')), '') FROM {source} WHERE {where})"


FULL_REPORT_SQL = (
    f"WITH b AS ({BALANCES_SQL}), j AS ({JOINED_SQL}), tn AS ({totals_sql('name')}), tl AS ({totals_sql('location')}),\n"
    "s AS (SELECT CAST(coalesce(sum(gold),0) AS DOUBLE) AS g, CAST(coalesce(sum(silver),0) AS DOUBLE) AS sv, "
    "CAST(coalesce(sum(euro),0) AS DOUBLE) AS e FROM b)\n"
    "SELECT (SELECT count(*) FROM vault_entries) AS records,\n"
    "  (SELECT count(DISTINCT coalesce(CAST(vault_id AS VARCHAR), '<null>')) FROM vault_entries) AS vaults,\n"
    "  (SELECT g + sv / 10.0 + e / 52.0 FROM s) AS wealth_gold,\n"
    "  (SELECT g * 10.0 + sv + e / CAST(5.2 AS DOUBLE) FROM s) AS wealth_silver,\n"
    "  (SELECT g * CAST(52.0 AS DOUBLE) + sv * CAST(5.2 AS DOUBLE) + e FROM s) AS wealth_euro,\n"
    + ",\n".join(f"  {_label_sql('name', 'j', f'{c} = (SELECT max({c}) FROM tn)')} AS top_name_{c}" for c in COINS)
    + ",\n"
    + ",\n".join(f"  {_label_sql('location', 'tl', f'{c} = (SELECT max({c}) FROM tl)')} AS top_location_{c}" for c in COINS)
)
