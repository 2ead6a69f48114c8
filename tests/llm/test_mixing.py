import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coffer.llm import mixing
from coffer.llm.text import word_count
from tests.llm.documents import ROWS, make

SHAPES = [[(0, 4), (1, 2)], [(0, 0.5), (1, 1.5)], [(0, 2), (1, 2)]]


def plain_targets(sizes, weights, share=1.5, most=2.0):
    target, left, free = {}, share * sum(sizes.values()), set(sizes)
    while free:
        per = left / sum(weights[s] for s in free)
        above = {s for s in free if per * weights[s] >= most * sizes[s]}
        if not above:
            return target | {s: per * weights[s] for s in free}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        free -= above
    return target


def place(docs):
    return mixing.place_documents(docs, mixing.cyclic_schedules(docs, SHAPES), word_count("text"))


def test_targets_and_taken_words(spark):
    rows = place(make(spark)).select("row.doc_id", "row.source", "size", "source_size", "target", "moments").collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in ROWS]
    assert sorted((r.doc_id, r["size"]) for r in rows) == sorted((r[0], n) for r, n in zip(ROWS, words))
    sizes = defaultdict(int)
    for r, n in zip(ROWS, words):
        sizes[r[2]] += n
    wanted = plain_targets(sizes, {"books": 3, "code": 1, "web": 2, None: 3})
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.target == pytest.approx(wanted[r.source]) and r.source_size == sizes[r.source]
        assert len(r.moments) <= 2 and all(0 <= m <= 1 for m in r.moments)
        taken[r.source] += len(r.moments) * r["size"]
        largest[r.source] = max(largest[r.source], r["size"])
    for s, target in wanted.items():
        assert abs(taken[s] - target) <= largest[s] / 2 + 1e-6


def test_order_follows_the_schedules(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'a b c d e' as text", "if(id % 2 = 0, 'fades', 'grows') as source")
    schedules = spark.createDataFrame([("fades", [(0.0, 2.0), (0.5, 1.0), (1.0, 0.0)]), ("grows", [(0.0, 0.0), (1.0, 2.0)])], "source string, knots array<struct<at:double,weight:double>>")
    placed = mixing.place_documents(docs, schedules, word_count("text"), share=1.0)
    early = placed.select("row.source", F.explode("moments").alias("at")).where("at < 0.5").groupBy("source").count()
    # A quarter of a straight ramp's area lies in its lower half.
    assert {r.source: round(r["count"] / 2000, 2) for r in early.collect()} == {"fades": 0.75, "grows": 0.25}
    order = [r.source for r in mixing.mixed(placed).collect()]
    assert len(order) == 4000 and order[:400].count("fades") > 350 and order[-400:].count("grows") > 350


def test_reruns_agree_and_columns_stay(spark):
    docs = make(spark)
    mixes = [mixing.mixed(place(docs.repartition(n))) for n in (1, 5)]
    assert mixes[0].columns == docs.columns
    first, second = ([r.doc_id for r in m.collect()] for m in mixes)
    assert first == second


def test_empty_table(spark):
    assert place(make(spark, [])).count() == 0
