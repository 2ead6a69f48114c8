import math
import random

import numpy as np
import pytest

from coffer.llm import toxicity
from tests.llm.documents import ROWS, make


def made_up(count, seed):
    """Invented documents; the harmless word "zorp" stands in for a slur."""
    draw = random.Random(seed)
    for i in range(count):
        words = [draw.choice("abcdefghijklmnopqrst") * draw.randint(1, 3) for _ in range(draw.randint(5, 80))]
        label = int(draw.random() < 0.2)
        if label:
            words.insert(draw.randrange(len(words)), draw.choice(["zorp", "Zorp!", "zorp,"]))
        yield seed * 100_000 + i, " ".join(words), label


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(list(made_up(1500, 1)), "doc_id bigint, text string, label int")
    return toxicity.train(docs, docs)


def test_held_out_accuracy(spark, model):
    docs = spark.createDataFrame(list(made_up(500, 2)), "doc_id bigint, text string, label int")
    scored = toxicity.with_score(docs, model).select("row.label", "score").collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in scored) >= 495
    assert 0 < len(model.features) < 500


def test_odd_rows_and_clashing_columns(spark, model):
    docs = make(spark)
    scored = toxicity.with_score(docs, model)
    assert scored.select("row.*").columns == docs.columns
    assert len(found := scored.collect()) == len(ROWS) and all(0 <= r.score <= 1 for r in found)
    assert toxicity.with_score(make(spark, []), model).count() == 0


def test_training_is_repeatable_and_needs_no_labels(spark):
    docs = spark.createDataFrame(list(made_up(200, 3)), "doc_id bigint, text string, label int")
    a, b = toxicity.train(docs.repartition(2), docs), toxicity.train(docs.repartition(5), docs.repartition(3))
    assert a.features.tolist() == b.features.tolist() and a.weights.tolist() == b.weights.tolist()
    empty = toxicity.train(docs, docs.selectExpr("doc_id", "cast(null as int) label"))
    assert {r.score for r in toxicity.with_score(docs, empty).collect()} == {0.5}


def test_repeated_and_unmatched_rows_keep_the_sample_bounded(spark):
    docs = spark.createDataFrame(list(made_up(200, 4)), "doc_id bigint, text string, label int")
    strangers = docs.selectExpr("-1 - doc_id as doc_id", "label")
    labels = docs.select("doc_id", "label")
    once = toxicity.train(docs, labels, toxicity.Settings(sample=100))
    again = toxicity.train(docs, labels.union(labels).union(strangers), toxicity.Settings(sample=100))
    assert once.features.tolist() == again.features.tolist() and once.weights.tolist() == again.weights.tolist()
    assert toxicity.train(docs.union(docs), labels, toxicity.Settings(sample=100)).features.size > 0


def plain_ftrl(rows, labels, how):
    """One coordinate at a time, as the update is usually written."""
    z, n = {}, {}
    l1 = how.l1 * len(rows) ** 0.5

    def weight(i):
        if abs(z.get(i, 0.0)) <= l1:
            return 0.0
        sign = 1 if z[i] > 0 else -1
        return -(z[i] - sign * l1) / ((how.beta + n[i] ** 0.5) / how.alpha + how.l2)

    for _ in range(how.passes):
        for features, label in zip(rows, labels):
            w = {i: weight(i) for i in features}
            gradient = 1 / (1 + math.exp(-sum(w.values()))) - label
            for i in features:
                sigma = ((n.get(i, 0.0) + gradient**2) ** 0.5 - n.get(i, 0.0) ** 0.5) / how.alpha
                z[i] = z.get(i, 0.0) + gradient - sigma * w[i]
                n[i] = n.get(i, 0.0) + gradient**2
    return {i: weight(i) for i in z}


def test_weights_match_a_plain_training():
    docs = [(text.encode(), label) for _, text, label in made_up(120, 6)] + [(b"", 0), (b"one", 1), (b"very long " * 20_000, 0)]
    texts, labels = zip(*docs)
    how = toxicity.Settings(l1=0.02)
    rows = [{*toxicity._hashed(t).tolist(), toxicity._INTERCEPT} for t in texts]
    wanted = plain_ftrl(rows, labels, how)
    model = toxicity._fit(list(texts), np.array(labels, float), how)
    found = dict(zip(model.features.tolist(), model.weights.tolist()))
    # The intercept is moved afterwards to the best cut.
    found.pop(toxicity._INTERCEPT, None), wanted.pop(toxicity._INTERCEPT)
    assert found == pytest.approx({i: w for i, w in wanted.items() if w})
    assert found
