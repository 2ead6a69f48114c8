import itertools
import random

import numpy as np
import xxhash

from coffer.llm import simhash
from coffer.llm.components import components
from tests.llm.documents import ROWS, make


def plain_fingerprint(text, shingle=3):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_CHUNK", 1000)
    for r in ROWS:
        assert simhash.fingerprint((r[1] or "").encode(), 3) % 2**64 == plain_fingerprint(r[1])


def test_hash_is_the_one_spark_has(spark):
    assert spark.sql("select xxhash64('one two three') h").first().h % 2**64 == xxhash.xxh64_intdigest("one two three", 42)


def test_near_words_meet_at_an_anchor():
    draw = random.Random(5)
    for max_bits in (1, 2, 3, 4, 5):
        for _ in range(60):
            a = draw.getrandbits(64)
            b = a
            for bit in draw.sample(range(64), max_bits):
                b ^= 1 << bit
            at = [set(simhash.anchors(np.array([x], np.uint64).view(np.int64), max_bits)[0].tolist()) for x in (a, b)]
            assert at[0] & at[1]


def brute_components(values, max_bits):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= max_bits:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {v: root(v) for v in values}


def test_links_connect_what_all_pairs_connect(spark):
    draw = random.Random(7)
    values = {draw.getrandbits(64) for _ in range(100)}
    for _ in range(900):  # chains and dense clusters around the first ones
        v = draw.choice(sorted(values)[:60])
        for bit in draw.sample(range(64), draw.randint(1, 4)):
            v ^= 1 << bit
        values.add(v)
    wanted = brute_components(sorted(values), 3)
    prints = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint bigint").repartition(3)
    names = {r.node % 2**64: r.component for r in components(simhash.linked_fingerprints(prints, 3)).collect()}
    groups = {}
    for v in values:
        groups.setdefault(names.get(v % 2**64, ("alone", v)), set()).add(wanted[v])
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len(set(wanted.values()))


def test_components_of_long_chains(spark):
    edges = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(1000, 1000)], "a bigint, b bigint"))
    found = components(edges).collect()
    assert len(found) == 302 and len({r.component for r in found}) == 2
    assert components(edges.limit(0)).count() == 0


def test_documents(spark):
    found = {r.doc_id: r for r in simhash.near_duplicates(make(spark), 3, 3).collect()}
    assert {found[i].component_id for i in (1, 2, 3)} == {1}
    assert {found[i].component_id for i in (4, 5, 6)} == {4} and found[4].fingerprint == 0
    assert found[8].component_id == 8
    kept = simhash.one_per_group(make(spark), 3, 3)
    assert kept.columns == make(spark).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.values()})
    assert simhash.near_duplicates(make(spark, []), 3, 3).count() == 0


def test_one_per_group_keeps_texts_without_an_id_of_their_own(spark):
    # Made-up texts: 1 and 2 are copies, 1 also names another text, and three rows have no id.
    fox, tale, sea = "the quick brown fox jumps over the lazy dog", "once upon a time there was a king", "waves break on the long grey shore"
    docs = [(2, fox), (1, fox), (1, tale), (None, sea), (None, sea), (None, fox), (None, "an entirely different line of words")]
    kept = simhash.one_per_group(spark.createDataFrame(docs, "doc_id bigint, text string"), 3, 3).collect()
    wanted = [(1, fox), (1, tale), (None, sea), (None, "an entirely different line of words")]
    assert sorted(map(tuple, kept), key=repr) == sorted(wanted, key=repr)
