"""Small hand-built ledgers with ties, shared names, unmatched and null ids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coffer.functions.text import COINS
from coffer.functions.valuation import value_in_euro, value_in_gold, value_in_silver
from coffer.operators import aggregate, balances, enrich, quality, ranking
from coffer.plans.ledger import coin_word_audit, vault_balances
from coffer.plans.report import answers
from tests.conftest import rows

# Made-up ledger notes and vaults for the test.
LEDGER = [
    (1, "gold gold silver"),
    (1, "goldeuro"),
    (2, "golden marigold Gold"),
    (2, "silver silver"),
    (3, "gold gold gold gold gold"),
    (3, "euro"),
    (4, "silver silver euro"),
    (99, "euro euro euro euro"),
]
MASTER = [
    (1, "ash", "North"),
    (2, "ash", "South"),
    (3, "birch", "South"),
    (4, "cedar", "North"),
    (5, "elm", "West"),
]


@pytest.fixture()
def ledger(spark):
    return spark.createDataFrame(LEDGER, "vault_id BIGINT, content STRING")


@pytest.fixture()
def master(spark):
    return spark.createDataFrame(MASTER, "vault_id BIGINT, name STRING, location STRING")


def test_balances(ledger):
    got = rows(balances.vault_balances(ledger))
    assert got == sorted([(1, 3, 1, 1), (2, 2, 2, 0), (3, 5, 0, 1), (4, 0, 2, 1), (99, 0, 0, 4)], key=repr)


def test_counts_and_wealth(ledger):
    assert aggregate.record_count(ledger).first()[0] == 8
    assert aggregate.distinct_key_count(ledger).first()[0] == 5
    sums = balances.vault_balances(ledger).agg(*[F.sum(c).alias(c) for c in ("gold", "silver", "euro")])
    g, s, e = sums.select(value_in_gold(), value_in_silver(), value_in_euro()).first()
    assert g == pytest.approx(10.634615384615385, rel=1e-12)
    assert s == pytest.approx(106.34615384615384, rel=1e-12)
    assert e == pytest.approx(553.0, rel=1e-12)


def test_leaders_by_group_and_by_row(ledger, master):
    joined = enrich.join_master(balances.vault_balances(ledger), master, fields=("name", "location"))
    by_name = enrich.totals_by(joined, "name")
    by_loc = enrich.totals_by(joined, "location")
    assert rows(ranking.leaders(by_name, "name", "gold")) == [("ash", 5), ("birch", 5)]
    assert rows(ranking.leaders(by_name, "name", "silver")) == [("ash", 3)]
    assert rows(ranking.leaders(by_loc, "location", "gold")) == [("South", 7)]
    assert rows(ranking.leaders(by_loc, "location", "euro")) == [("North", 2)]
    report = {(r.grouping, r.coin): (r.total, r.labels) for r in ranking.leaders_report(
        ranking.group_totals_long(by_name, by_loc)).collect()}
    assert report[("name", "gold")] == (5, "ash,birch")
    assert report[("name", "euro")] == (1, "ash,birch,cedar")
    assert report[("location", "silver")] == (3, "North")
    matched = rows(ranking.row_match_leaders(joined, by_name))
    assert [r for r in matched if r[0] == "gold"] == [("gold", "birch", 3, 5)]
    assert [r for r in matched if r[0] == "silver"] == []
    assert sorted(r[1] for r in matched if r[0] == "euro") == ["ash", "birch", "cedar"]


def test_answers_row(ledger, master):
    r = answers(ledger, master).first().asDict()
    assert r["records"] == 8 and r["vaults"] == 5
    assert r["top_name_gold"] == "birch"
    assert r["top_name_silver"] == ""
    assert r["top_name_euro"] == "ash,birch,cedar"
    assert (r["top_location_gold"], r["top_location_silver"], r["top_location_euro"]) == ("South", "North", "North")


def test_repeated_master_id_counts_twice_in_totals_not_in_wealth(ledger, master, spark):
    doubled = master.unionByName(spark.createDataFrame([(3, "birch", "South")], master.schema))
    joined = enrich.join_master(balances.vault_balances(ledger), doubled, fields=("name", "location"))
    south = [r for r in enrich.totals_by(joined, "location").collect() if r.location == "South"][0]
    assert south.gold == 12
    assert answers(ledger, doubled).first().wealth_euro == pytest.approx(553.0)


def test_labels_sorted_with_null(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (1, "a")], "g INT, l STRING")
    assert aggregate.join_labels(df, "g", "l").first()[1:] == ("a,a,b,null", 4)


def test_null_key_is_one_group_and_one_vault(spark):
    df = spark.createDataFrame([(1, "gold"), (2, None), (3, "euro"), (None, "gold gold"), (None, "silver")], "vault_id BIGINT, content STRING")
    assert aggregate.distinct_key_count(df).first()[0] == 4
    got = {r.vault_id: (r.gold, r.silver, r.euro) for r in balances.vault_balances(df).collect()}
    assert got[None] == (2, 1, 0) and got[2] == (0, 0, 0)


def test_empty_ledger(spark, master):
    empty = spark.createDataFrame([], "vault_id BIGINT, content STRING")
    r = answers(empty, master).first()
    assert (r.records, r.vaults, r.wealth_gold, r.top_location_gold, r.top_name_gold) == (0, 0, 0.0, "", "")
    joined = enrich.join_master(balances.vault_balances(empty), master, fields=("name", "location"))
    report = ranking.leaders_report(ranking.group_totals_long(enrich.totals_by(joined, "name"), enrich.totals_by(joined, "location")))
    assert sorted((r.total, r.labels) for r in report.collect()) == [(None, "")] * 6


def test_overflow_is_an_error(spark):
    df = spark.createDataFrame([("a", 9223372036854775807, 0, 0), ("a", 1, 0, 0)], "name STRING, gold BIGINT, silver BIGINT, euro BIGINT")
    with pytest.raises(Exception, match="OVERFLOW"):
        enrich.totals_by(df, "name").collect()


def test_dedup_survivor_is_fixed(spark):
    t = dt.datetime(2026, 1, 1)
    data = [(1, 10, "b", t, t), (1, 10, None, t, t), (1, 11, "a", t, t), (2, 5, "x", t, t)]
    df = spark.createDataFrame(data, "vault_id BIGINT, entry_id BIGINT, content STRING, booked_at TIMESTAMP, loaded_at TIMESTAMP")
    order = ("entry_id", "loaded_at", "booked_at", "content")
    first = rows(aggregate.dedup_by_key(df, "vault_id", order).select("vault_id", "entry_id", "content"))
    again = rows(aggregate.dedup_by_key(df.repartition(3).orderBy(F.rand(5)), "vault_id", order).select("vault_id", "entry_id", "content"))
    assert first == again == [(1, 10, None), (2, 5, "x")]


def test_top_k_keeps_ties_and_ranks_skip(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9, 9, 7, 7, 7, 5, 1])], "id INT, v BIGINT")
    got = rows(ranking.top_k_with_ties(df, "v", 3).select("id", "rank"))
    assert got == [(0, 1), (1, 1), (2, 3), (3, 3), (4, 3)]


def test_rank_groups(spark):
    long = spark.createDataFrame([("a", "gold", 5), ("b", "gold", 5), ("c", "gold", 3), ("a", "euro", 1)], "location STRING, coin STRING, total BIGINT")
    assert rows(ranking.rank_groups(long, "location").select("location", "coin", "rank")) == sorted(
        [("a", "gold", 1), ("b", "gold", 1), ("c", "gold", 3), ("a", "euro", 1)], key=repr)


def test_quality_views(spark, ledger, master):
    bal = balances.vault_balances(ledger, with_entries=True)
    assert rows(quality.unmatched(bal, master).select("vault_id", "entries")) == [(99, 1)]
    assert rows(quality.idle(master, ledger)) == [(5, 1)]
    dup = master.unionByName(spark.createDataFrame([(1, "ash", None)], master.schema))
    assert rows(quality.repeated_keys(dup.withColumn("updated_at", F.lit(None).cast("timestamp")))) == [(1, 2, 2, 2)]
    names = quality.shared_names(master).collect()
    assert [(r.name, r.vaults, list(r.vault_ids)) for r in names] == [("ash", 2, [1, 2])]


def test_pairs_flatten_to_the_join(ledger, master):
    bal = balances.vault_balances(ledger)
    pairs = enrich.paired(bal, master)
    assert [f.name for f in pairs.schema.fields] == ["balance", "master"]
    flat = rows(enrich.flatten_pairs(pairs))
    assert flat == rows(enrich.join_master(bal, master, fields=("name", "location")))
    assert all(r.balance.vault_id == r.master.vault_id for r in pairs.collect())


def test_rank_groups_matches_brute_force_with_many_groups(spark):
    import random

    rnd = random.Random(7)
    data = [(f"g{i}", c, rnd.choice([0, 0, 1, 2, 5, 5, 9, rnd.randint(0, 10_000)])) for i in range(3000) for c in ("gold", "euro")]
    long = spark.createDataFrame(data, "location STRING, coin STRING, total BIGINT")
    got = {(r.location, r.coin): r.rank for r in ranking.rank_groups(long, "location", buckets=16).collect()}
    for g, c, t in data:
        assert got[(g, c)] == 1 + sum(1 for _, c2, t2 in data if c2 == c and t2 > t)


def test_coin_words_list_false_and_missed_coins(spark):
    notes = ["gold  marigold Gold", "göld gold silber", "ＧＯＬＤ eurosilver\tgold", None, "", " "]
    found = quality.coin_words(spark.createDataFrame([(n,) for n in notes], "content STRING"))
    assert found.columns == ["word", "occurrences", "gold", "silver", "euro"]
    assert rows(found) == sorted([
        ("gold", 2, 2, 0, 0), ("marigold", 1, 1, 0, 0), ("Gold", 1, 0, 0, 0), ("göld", 1, 0, 0, 0),
        ("ＧＯＬＤ", 1, 0, 0, 0), ("eurosilver\tgold", 1, 1, 1, 1),
    ], key=repr)


def test_coin_words_add_up_to_the_ledger(spark, data_dir):
    words = coin_word_audit(spark, f"{data_dir}/sf0.01").agg(*[F.sum(c) for c in COINS]).first()
    whole = vault_balances(spark, f"{data_dir}/sf0.01").agg(*[F.sum(c) for c in COINS]).first()
    assert words == whole
