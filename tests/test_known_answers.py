"""A small ledger that is simple enough to work out the report's answers by hand, and properties of the valuation."""

import pytest
from pyspark.sql import functions as F

from coffer.functions.valuation import value_in_euro, value_in_gold, value_in_silver
from coffer.operators import balances
from coffer.plans.report import answers
from tests.conftest import rows

# Made up for the test: the harbour has one rich vault, the ridge many middling ones.
MASTER = [(20 + i, f"ridge {i}", "ridge") for i in range(5)] + [(31, "pier", "harbour"), (44, "lamp", "harbour"), (58, "well", "meadow")]

# Coins per note and number of notes of each vault. Vault 99 has no master record.
NOTES = {
    **{20 + i: ("gold silver", 30) for i in range(5)},
    31: ("gold euro gold", 60),
    44: ("nothing today", 7),
    58: ("silver, silver and silver; a euro", 40),
    99: ("gold", 3),
}


@pytest.fixture()
def ledger(spark):
    return spark.createDataFrame([(v, note) for v, (note, n) in NOTES.items() for _ in range(n)], "vault_id BIGINT, content STRING")


@pytest.fixture()
def master(spark):
    return spark.createDataFrame(MASTER, "vault_id BIGINT, name STRING, location STRING")


def test_known_answers(ledger, master):
    r = answers(ledger, master).first()
    assert (r.records, r.vaults) == (5 * 30 + 60 + 7 + 40 + 3, 9)
    gold, silver, euro = 5 * 30 + 120 + 3, 5 * 30 + 120, 60 + 40
    assert r.wealth_euro == pytest.approx(gold * 52 + silver * 5.2 + euro, rel=1e-12)
    assert r.wealth_silver == pytest.approx(gold * 10 + silver + euro / 5.2, rel=1e-12)
    assert r.wealth_gold == pytest.approx(gold + silver / 10 + euro / 52, rel=1e-12)
    assert (r.top_name_gold, r.top_name_silver, r.top_name_euro) == ("pier", "well", "pier")
    # Five ridge vaults together hold more gold and silver than any single vault elsewhere.
    assert (r.top_location_gold, r.top_location_silver, r.top_location_euro) == ("ridge", "ridge", "harbour")


def test_balances_ignore_partitioning(ledger):
    base = rows(balances.vault_balances(ledger))
    for n in (1, 3, 17):
        assert rows(balances.vault_balances(ledger.repartition(n).orderBy(F.rand(n)))) == base


def test_valuation_laws(ledger):
    v = balances.vault_balances(ledger).select(
        value_in_gold().alias("g"), value_in_silver().alias("s"), value_in_euro().alias("e")
    )
    for g, s, e in v.collect():
        assert s == pytest.approx(10 * g, rel=1e-12)
        assert e == pytest.approx(5.2 * s, rel=1e-12)
