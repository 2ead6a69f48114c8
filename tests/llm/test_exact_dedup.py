import hashlib
import re
from collections import defaultdict

from coffer.llm import exact_dedup
from tests.llm.documents import ROWS, make


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append((-len(r[1] or ""), r[0]))
    out = []
    for norm, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(norm.encode()).hexdigest()
        out += [(doc_id, keep, len(members), doc_id == keep, digest) for _, doc_id in members]
    return sorted(out)


def test_groups_match_a_plain_grouping(spark):
    assert sorted(map(tuple, exact_dedup.duplicate_groups(make(spark)).collect())) == expected(ROWS)


def test_one_full_row_stays_per_text(spark):
    docs = make(spark)
    kept = exact_dedup.deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[1] for r in expected(ROWS)})


def test_empty_table(spark):
    docs = make(spark, [])
    assert exact_dedup.duplicate_groups(docs).count() == 0
    assert exact_dedup.deduplicated(docs).count() == 0


def test_negative_and_extreme_ids(spark):
    low, high = -(2**63), 2**63 - 1
    docs = spark.createDataFrame([(high, "a b"), (low, "ab"), (0, "a  b"), (-5, "a  b")], "doc_id bigint, text string")
    assert {r.keep_id for r in exact_dedup.duplicate_groups(docs).collect()} == {-5}


def test_null_ids(spark):
    docs = spark.createDataFrame([(None, "a  b"), (3, "ab"), (None, "c"), (4, "a b")], "doc_id bigint, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.duplicate_groups(docs).collect()} == {
        (None, None, True), (3, None, False), (4, None, False)
    }
    assert sorted(r.text for r in exact_dedup.deduplicated(docs).collect()) == ["a  b", "c"]


def test_only_overfull_buckets_split():
    slots = {0: 5, 1: 5, 2: 5, 3: 5, 8: 1, 15: 1}
    directory = exact_dedup.split_buckets(slots, capacity=10, max_depth=4)
    assert len(directory) == 16
    assert len(set(directory[8:])) == 1
    assert directory[0] == directory[1] != directory[2] == directory[3]
    # A single key's entries can't be split and stay in one bucket.
    assert len(set(exact_dedup.split_buckets({3: 99}, capacity=10, max_depth=2))) == 3


def test_index_buckets_hold_key_ranges(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_CAPACITY", 20)
    monkeypatch.setattr(exact_dedup, "MAX_DEPTH", 8)
    docs = spark.range(500).selectExpr("id as doc_id", "concat('text ', id) as text")
    index = exact_dedup.build_index(docs).toPandas()
    assert len(index) == 500 and index["bucket"].nunique() > 16
    ranges = index.assign(key=index["key"].astype("uint64")).groupby("bucket")["key"].agg(["min", "max"]).sort_values("min")
    assert (ranges["max"].values[:-1] < ranges["min"].values[1:]).all()


def test_copies_of_a_hot_text_are_one_entry(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_CAPACITY", 64)
    docs = spark.range(2000).selectExpr("id as doc_id", "if(id % 3 = 0, concat(' a b', repeat(' ', id % 7)), concat('text ', id % 900)) as text")
    rows = [tuple(r) for r in docs.collect()]
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs.repartition(5)).collect())) == expected(rows)
    index = exact_dedup.build_index(docs)
    assert index.count() == index.select("text_sha256").distinct().count() == len({r[4] for r in expected(rows)})
