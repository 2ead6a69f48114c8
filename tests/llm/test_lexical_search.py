import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from coffer.llm import lexical_search
from tests.llm.documents import ROWS, make

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [t.translate({i: i + 32 for i in range(65, 91)}) for t in TERM.findall(text or "")]


def plain_search(rows, queries, k):
    docs = [(i, plain_terms(text)) for i, text in rows]
    docs = [(i, t, Counter(t)) for i, t in docs if t]
    n_docs, n_terms = len(docs), sum(len(t) for _, t, _ in docs)
    owners = Counter(t for _, _, c in docs for t in c)
    for item, text in queries:
        scored = []
        for i, terms, tf in docs:
            m = 75 + 25 * len(terms) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * owners[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                for t in plain_terms(text) if tf[t]
            )
            if score > 0:
                scored.append((-score, i is None, i, score))
        for rank, (_, _, i, score) in enumerate(sorted(scored)[:k], 1):
            yield item, rank, i, score


@pytest.mark.parametrize("segment", [300, 10**6])
def test_ranks_match_a_plain_search(spark, monkeypatch, segment):
    monkeypatch.setattr(lexical_search, "_BLOCK_QUERIES", 7)
    draw = random.Random(11)
    # Few common and many rare words, so that there are long and short lists, and equal scores.
    word = lambda: f"w{int(draw.paretovariate(0.7)) % 3000}"
    rows = [(i, " ".join(word() for _ in range(draw.randint(0, 40)))) for i in range(900)]
    rows += [(1000 + i, rows[i][1]) for i in range(300)]
    queries = [(q, " ".join(word() for _ in range(draw.randint(0, 12)))) for q in range(20)] + [(3, rows[5][1]), (None, "W1, w1;w2 née")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    monkeypatch.setattr(lexical_search, "SEGMENT_TERMS", segment)
    found = lexical_search.search(lexical_search.build_index(docs), spark.createDataFrame(queries, "item_id int, text string"), 10)
    assert Counter(map(tuple, found.collect())) == Counter(plain_search(rows, queries, 10))


def test_best_documents_skip_nothing():
    draw = np.random.default_rng(2)
    for _ in range(200):
        documents = int(draw.integers(1, 5000))
        lists = []
        for _ in range(draw.integers(0, 8)):
            docs = np.flatnonzero(draw.random(documents) < draw.choice([0.001, 0.03, 0.3, 1]))
            if len(docs):
                lists.append((docs, draw.integers(1, draw.choice([3, 1000]), len(docs))))
        sums = np.zeros(documents, np.int64)
        for docs, scores in lists:
            sums[docs] += scores
        wanted = [d for d in np.lexsort((np.arange(documents), -sums))[:10] if sums[d]]
        docs, scores = lexical_search.best_documents(lists, documents, 10)
        assert docs.tolist() == wanted and scores.tolist() == sums[wanted].tolist()


def test_odd_rows(spark):
    queries = [(1, "the FOX"), (2, None), (3, ""), (4, "été 2024"), (5, "endless one")]
    items = spark.createDataFrame(queries, "item_id int, text string")
    found = lexical_search.search(lexical_search.build_index(make(spark)), items, 5)
    assert Counter(map(tuple, found.collect())) == Counter(plain_search([r[:2] for r in ROWS], queries, 5))
    empty = lexical_search.build_index(make(spark, []))
    assert lexical_search.search(empty, items, 5).count() == 0 == lexical_search.search(empty, items.limit(0), 5).count()
    nameless = spark.createDataFrame([(None, "fox"), (7, "fox"), (7, "fox")], "doc_id bigint, text string")
    assert [r.doc_id for r in lexical_search.search(lexical_search.build_index(nameless), items, 5).orderBy("rank").collect()] == [7, 7, None]
