"""Name variants against all pairs, and the laws of cleaned locations."""

import itertools
import os

from coffer.operators import names
from coffer.sources import tables
from tests.conftest import rows


def one_edit(a, b):
    """Whether one added, removed or replaced character, or one swap of neighbours, turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) == 1 or len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]]


def plain_variants(records):
    owners = {}
    for vault, name in records:
        if name is not None:
            owners.setdefault(name, set()).add(vault)
    return [(a, b, len(owners[a] - {None}), len(owners[b] - {None})) for a, b in itertools.combinations(sorted(owners), 2) if one_edit(a, b)]


def test_variants_of_short_names_match_all_pairs(spark):
    # Every text of up to four letters out of three, one of them beyond the basic plane.
    texts = ["".join(t) for n in range(5) for t in itertools.product("ab\U0001fa99", repeat=n)]
    records = [(i % 7, t) for i, t in enumerate(texts)] + [(1, "ab"), (1, "ab"), (None, "ab"), (2, None)]
    found = names.name_variants(spark.createDataFrame(records, "vault_id bigint, name string"))
    assert rows(found) == sorted(plain_variants(records), key=repr)


def test_variants_of_the_master_match_all_pairs(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        master = tables.master(spark, os.path.join(data_dir, folder))
        assert rows(names.name_variants(master)) == sorted(plain_variants(master.select("vault_id", "name").collect()), key=repr)


def test_one_spelling_per_place(spark):
    recorded = ["Nyköping", "Nyköping ", "NYKÖPING", "nyköping", "NYKÖPING", " a", "A", "b c", "b  c", "  ", "", None, None]
    places = spark.createDataFrame([(i, x) for i, x in enumerate(recorded)], "vault_id int, location string")
    cleaned = names.one_spelling(places)
    assert cleaned.columns == ["vault_id", "location", "recorded_location"]
    found = {r.vault_id: r for r in cleaned.collect()}
    assert [found[i].recorded_location for i in range(len(recorded))] == recorded
    # Two rows each are spelled NYKÖPING and, once composed and trimmed, Nyköping: the smaller text wins.
    assert [found[i].location for i in range(len(recorded))] == ["NYKÖPING"] * 5 + ["A", "A", "b c", "b  c", "", "", None, None]
    again = names.one_spelling(cleaned.select("vault_id", "location"))
    assert all(r.location == r.recorded_location for r in again.collect())
