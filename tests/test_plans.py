"""Physical plan shape: native expressions, partial aggregation, pushed filters, pruned scans."""

import os

from coffer.plans import ledger, vaults


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_balances_plan_is_native_and_partial(spark, data_dir):
    plan = _plan(ledger.vault_balances(spark, os.path.join(data_dir, "sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_sum" in plan
    assert "ReadSchema: struct<vault_id:bigint,content:string>" in plan


def test_as_of_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(ledger.balances_as_of(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(booked_at), LessThan(booked_at," in plan


def test_leaders_use_no_python_and_no_cross_product(spark, data_dir):
    plan = _plan(vaults.leaders_report(spark, os.path.join(data_dir, "sf0.01")))
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_time_cuts_do_not_depend_on_the_session_zone(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, ledger.balances_as_of(spark, tables_dir).collect()), key=repr)
        days_utc = ledger.daily_vault_flow(spark, tables_dir).groupBy("day").count().orderBy("day").collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = sorted(map(tuple, ledger.balances_as_of(spark, tables_dir).collect()), key=repr)
        days_other = ledger.daily_vault_flow(spark, tables_dir).groupBy("day").count().orderBy("day").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == other
    assert days_utc == days_other


def test_command_line_lists_every_plan():
    from coffer.__main__ import available

    names = available()
    assert {"vault_balances", "leaders_report", "full_report", "balances_upsert", "approx_busiest_vaults"} <= set(names)
    assert all(fn.__code__.co_varnames[:2] == ("spark", "tables_dir") for fn in names.values())


def test_command_line_writes_each_format(spark, data_dir, tmp_path):
    from coffer.__main__ import main
    from coffer.sources import files

    tables_dir = os.path.join(data_dir, "sf0.001")
    expected = sorted(map(tuple, ledger.vault_balances(spark, tables_dir).collect()), key=repr)
    for fmt in ("parquet", "csv", "avro"):
        out = str(tmp_path / fmt)
        assert main(["vault_balances", tables_dir, "--output", out, "--format", fmt]) == 0
        if fmt == "parquet":
            back = spark.read.parquet(out)
        elif fmt == "avro":
            back = files.read_avro(spark, out)
        else:
            back = files.read_csv(spark, out, schema="vault_id BIGINT, gold BIGINT, silver BIGINT, euro BIGINT")
        assert sorted(map(tuple, back.collect()), key=repr) == expected


def _steps(plan, name):
    return sum(line.lstrip(" :+-*").split("(")[0].split(" ")[0] == name for line in plan.splitlines())


def test_balances_shuffle_once_and_never_sort(spark, data_dir):
    plan = _plan(ledger.vault_balances(spark, os.path.join(data_dir, "sf0.01")))
    assert (_steps(plan, "Exchange"), _steps(plan, "Sort")) == (1, 0)


def test_a_coins_leaders_count_that_coin_alone(spark, data_dir, monkeypatch):
    staged = []
    monkeypatch.setattr(vaults, "stage", lambda df, name: staged.append(df) or df)
    for leaders in (vaults.top_name_gold, vaults.top_location_gold):
        leaders(spark, os.path.join(data_dir, "sf0.01"))
        plan = _plan(staged.pop())
        assert "gold" in plan and "silver" not in plan and "euro" not in plan
        assert _steps(plan, "Sort") <= 2
