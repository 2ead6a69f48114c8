"""Plans against their reference SQL in DuckDB, over the shipped tables and their dirty copy."""

import datetime as dt
import math
import os

import duckdb
import pytest

from coffer.plans import ledger, report, upserts, vaults

PAIRS = {
    "vault_balances": (ledger.vault_balances, ledger.VAULT_BALANCES_SQL),
    "token_counts": (ledger.token_counts, ledger.TOKEN_COUNTS_SQL),
    "substring_count": (ledger.substring_count, ledger.SUBSTRING_COUNT_SQL),
    "record_count": (ledger.record_count, ledger.RECORD_COUNT_SQL),
    "distinct_key_count": (ledger.distinct_key_count, ledger.DISTINCT_KEY_COUNT_SQL),
    "dedup_by_key": (ledger.dedup_by_key, ledger.DEDUP_BY_KEY_SQL),
    "balances_preview": (ledger.balances_preview, ledger.BALANCES_PREVIEW_SQL),
    "filter_equals_scalar": (ledger.filter_equals_scalar, ledger.FILTER_EQUALS_SCALAR_SQL),
    "value_in_gold": (ledger.value_in_gold, ledger.VALUE_IN_GOLD_SQL),
    "value_in_euro": (ledger.value_in_euro, ledger.VALUE_IN_EURO_SQL),
    "total_wealth_silver": (ledger.total_wealth_silver, ledger.TOTAL_WEALTH_SILVER_SQL),
    "vault_wealth": (ledger.vault_wealth, ledger.VAULT_WEALTH_SQL),
    "daily_vault_flow": (ledger.daily_vault_flow, ledger.DAILY_VAULT_FLOW_SQL),
    "balances_as_of": (ledger.balances_as_of, ledger.BALANCES_AS_OF_SQL),
    "custom_token_balances": (ledger.custom_token_balances, ledger.CUSTOM_TOKEN_BALANCES_SQL),
    "vault_running_balance": (ledger.vault_running_balance, ledger.VAULT_RUNNING_BALANCE_SQL),
    "arrival_delay_profile": (ledger.arrival_delay_profile, ledger.ARRIVAL_DELAY_PROFILE_SQL),
    "vault_wealth_history": (ledger.vault_wealth_history, ledger.VAULT_WEALTH_HISTORY_SQL),
    "master_changes": (vaults.master_changes, vaults.MASTER_CHANGES_SQL),
    "balances_distinct_entries": (ledger.balances_distinct_entries, ledger.BALANCES_DISTINCT_ENTRIES_SQL),
    "vault_dormancy": (ledger.vault_dormancy, ledger.VAULT_DORMANCY_SQL),
    "location_concentration": (vaults.location_concentration, vaults.LOCATION_CONCENTRATION_SQL),
    "month_end_restatement": (ledger.month_end_restatement, ledger.MONTH_END_RESTATEMENT_SQL),
    "outsized_deposits": (ledger.outsized_deposits, ledger.OUTSIZED_DEPOSITS_SQL),
    "ledger_enriched": (vaults.ledger_enriched, vaults.LEDGER_ENRICHED_SQL),
    "join_master": (vaults.join_master, vaults.JOIN_MASTER_SQL),
    "totals_by_name": (vaults.totals_by_name, vaults.TOTALS_BY_NAME_SQL),
    "totals_by_location": (vaults.totals_by_location, vaults.TOTALS_BY_LOCATION_SQL),
    "max_group_total": (vaults.max_group_total, vaults.MAX_GROUP_TOTAL_SQL),
    "top_name_gold": (vaults.top_name_gold, vaults.TOP_NAME_GOLD_SQL),
    "top_location_euro": (vaults.top_location_euro, vaults.TOP_LOCATION_EURO_SQL),
    "top_name_row_match": (vaults.top_name_row_match, vaults.TOP_NAME_ROW_MATCH_SQL),
    "leaders_report": (vaults.leaders_report, vaults.LEADERS_REPORT_SQL),
    "location_ranking": (vaults.location_ranking, vaults.LOCATION_RANKING_SQL),
    "location_wealth": (vaults.location_wealth, vaults.LOCATION_WEALTH_SQL),
    "wealth_topk_vaults": (vaults.wealth_topk_vaults, vaults.WEALTH_TOPK_VAULTS_SQL),
    "join_labels": (vaults.join_labels, vaults.JOIN_LABELS_SQL),
    "unmatched_vaults": (vaults.unmatched_vaults, vaults.UNMATCHED_VAULTS_SQL),
    "idle_vaults": (vaults.idle_vaults, vaults.IDLE_VAULTS_SQL),
    "duplicate_master_ids": (vaults.duplicate_master_ids, vaults.DUPLICATE_MASTER_IDS_SQL),
    "name_collisions": (vaults.name_collisions, vaults.NAME_COLLISIONS_SQL),
    "ledger_profile": (vaults.ledger_profile, vaults.LEDGER_PROFILE_SQL),
    "resent_conflicts": (vaults.resent_conflicts, vaults.RESENT_CONFLICTS_SQL),
    "location_monthly_flow": (vaults.location_monthly_flow, vaults.LOCATION_MONTHLY_FLOW_SQL),
    "full_report": (report.full_report, report.FULL_REPORT_SQL),
    "balances_export": (report.balances_export, report.BALANCES_EXPORT_SQL),
    "deposit_sessions": (ledger.deposit_sessions, ledger.DEPOSIT_SESSIONS_SQL),
    "note_search": (ledger.note_search, ledger.NOTE_SEARCH_SQL),
    "location_cleanup": (vaults.location_cleanup, vaults.LOCATION_CLEANUP_SQL),
    "master_upsert": (upserts.master_upsert, upserts.MASTER_UPSERT_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=dt.timezone.utc).timestamp() if v.tzinfo is None else v.timestamp())
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "is_finite"):
        return ("f", float(v))
    return ("v", v)


def _same(a, b):
    a = sorted((tuple(_norm(x) for x in r) for r in a), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in b), key=repr)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for (ka, xa), (kb, xb) in zip(ra, rb):
            if "f" in (ka, kb) and xa is not None and xb is not None:
                if not math.isclose(float(xa), float(xb), rel_tol=1e-9):
                    return False
            elif xa != xb:
                return False
    return True


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("vault_entries", "vault_master"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_plan_matches_reference_sql(spark, data_dir, folder, name):
    tables_dir = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(tables_dir, "vault_entries.parquet")):
        pytest.skip(f"no tables in {tables_dir}")
    fn, sql = PAIRS[name]
    got = [tuple(r) for r in fn(spark, tables_dir).collect()]
    assert _same(got, _duck(tables_dir, sql))


def test_sorted_plans_deliver_their_order(spark, data_dir):
    tables_dir = os.path.join(data_dir, "odd")
    full = [r.vault_id for r in ledger.balances_sorted(spark, tables_dir).collect()]
    assert full == sorted(full, key=lambda v: (v is not None, v or 0))
    assert [r.vault_id for r in ledger.balances_preview(spark, tables_dir).collect()] == full[:20]
