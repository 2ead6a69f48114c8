import hashlib

import pytest
from pyspark.sql import functions as F

from coffer.llm import merkle
from tests.llm.documents import make


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(digests):
    """The levels of a plain tree, from the digests up to its single top."""
    found = [digests]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][i : i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def plain(rows):
    """(part, key, leaf) -> siblings and subroot, and the root, from lists in memory."""
    parts = {}
    for part, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(part, []).append((key, leaf))
    trees = {p: levels([leaf for _, leaf in members]) for p, members in parts.items()}
    top = levels([t[-1][0] for t in trees.values()])
    proofs = {}
    for rank, (part, members) in enumerate(parts.items()):
        for i, (key, leaf) in enumerate(members):
            siblings = ""
            for place, tree in ((i, trees[part]), (rank, top)):
                for level in tree[:-1]:
                    run = level[place // 8 * 8 : place // 8 * 8 + 8]
                    siblings += "".join(run[: place % 8] + run[place % 8 + 1 :])
                    place //= 8
            proofs.setdefault((part, key, leaf), []).append((siblings, trees[part][-1][0]))
    return proofs, top[-1][0]


def check(spark, rows, changed=lambda key: key is not None and key % 3 == 0):
    table = spark.createDataFrame([(p, k, leaf, h("x") if changed(k) else leaf, 1) for p, k, leaf in rows], "part string, key bigint, leaf string, now string, slot int")
    manifest = merkle.build_manifest(table.repartition(3), "leaf", "part", "key")
    proofs, root = plain(rows)
    assert manifest.root == root
    found = merkle.verify(manifest, "now").collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.verified == (not changed(r.row.key)) == (r.folded_root == root)
        assert (r.siblings, r.subroot) in proofs[r.row.part, r.row.key, r.leaf]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8}, {"a": 9, None: 1}, {"b": 600, "a": 64, "c": 1, "é": 65, "": 2}, {str(i): i % 3 + 1 for i in range(70)}])
def test_trees_match_a_plain_one(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "BLOCK", 64)
    check(spark, [(part, i, h(part or "", str(i))) for part, n in sizes.items() for i in range(n)])


def test_repeated_rows_and_null_keys(spark):
    rows = [("a", None, h("n"))] * 11 + [("a", 5, h("5"))] * 9 + [(None, None, h("m")), ("a", 5, h("6"))]
    check(spark, rows, lambda key: False)


def test_row_digests(spark):
    wanted = {r.doc_id: h(framed(r.doc_id), framed(r.source), framed(r.text)) for r in make(spark).collect()}
    found = make(spark).select("doc_id", merkle.row_digest("doc_id", "source", F.col("text")).alias("d")).collect()
    assert all(r.d == wanted[r.doc_id] for r in found)


def test_no_rows(spark):
    manifest = merkle.build_manifest(spark.createDataFrame([], "part string, key int, leaf string"), "leaf", "part", "key")
    assert manifest.root is None and merkle.verify(manifest, "leaf").count() == 0
