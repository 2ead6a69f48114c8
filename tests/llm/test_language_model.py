import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coffer.llm import language_model
from tests.llm.documents import ROWS, make


def tokens(text):
    return (text or "").encode().lower().split() + [b"</end>"]


def texts(count=400):
    draw = random.Random(3)
    follow = {a: draw.sample("abcdefghijklmnop", 3) for a in "abcdefghijklmnop"}
    for i in range(count):
        word, out = draw.choice("abcdefghijklmnop"), []
        for _ in range(draw.randint(0, 60)):
            out.append(word if draw.random() > 0.02 else f"rare{draw.randint(0, 500)}")
            word = draw.choice(follow[word])
        yield i, " ".join(out)


@pytest.fixture(params=[10**9, 500])
def small_chunks(request, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", request.param)
    monkeypatch.setattr(language_model, "RANGE_TOKENS", request.param * 4)


def test_counts_and_base_score_match_plain_counts(spark, small_chunks):
    docs = [*((r[0], r[1]) for r in ROWS), *((i + 100, t) for i, t in texts())]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    found = sorted(language_model.score_documents(frame, F.col("doc_id") % 5 == 0).collect())
    counts = Counter(t for i, text in docs if i % 5 for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    assert len(found) == len(docs)
    for r, (doc_id, text) in zip(found, sorted(docs, key=lambda d: d[0])):
        own = tokens(text)
        assert (r.doc_id, r.held_out, r.n_tokens, r.train_tokens) == (doc_id, doc_id % 5 == 0, len(own), total)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own))
        assert r.score < 0


def test_held_out_texts_are_likelier_than_under_the_base(spark, small_chunks):
    frame = spark.createDataFrame(list(texts()), "doc_id bigint, text string")
    held = language_model.score_documents(frame, F.col("doc_id") % 5 == 0).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    # Each word has three successors out of sixteen.
    assert held[0] > 0.6 * held[1]


def test_mixture_weights_recover_the_mixture():
    """Tokens drawn from a known mixture of three estimates with separate supports."""
    seen = {"bucket": [4, 4, 4], "n": [700, 200, 100], "pair_sum": [7000.0, 0.0, 0.0], "word_sum": [0.0, 1000.0, 0.0]}
    weights = language_model.learn_weights(pa.table(seen))
    assert np.allclose(weights.sum(axis=1), 1) and (weights[:, 2] > 0).all()
    estimates = np.array([[10, 0, 1], [0, 5, 1], [0, 0, 1]])

    def fit(mix):
        return float(np.log(estimates @ mix) @ [700, 200, 100])

    others = np.random.default_rng(0).dirichlet([1, 1, 1], 2000)
    assert fit(weights[4]) >= max(map(fit, others)) - 1e-3
    assert (weights[9] == weights[4]).all()


def test_empty_and_odd_tables(spark):
    assert language_model.score_documents(make(spark, []), F.lit(False)).count() == 0
    unlearnt = language_model.score_documents(make(spark), F.lit(True)).collect()
    assert len(unlearnt) == len(ROWS) and all(r.n_known == 0 and r.train_tokens == 0 for r in unlearnt)


def test_scores_mix_plain_estimates(spark, small_chunks, monkeypatch):
    learnt = []
    learn = language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda histogram: learnt.append(learn(histogram)) or learnt[-1])
    docs = [*((r[0], r[1]) for r in ROWS), *((i + 100, t) for i, t in texts(150))]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    found = sorted(language_model.score_documents(frame, F.col("doc_id") % 5 == 0).select("doc_id", "score").collect())
    words, pairs = Counter(), Counter()
    for i, text in docs:
        if i % 5:
            own = tokens(text)
            words.update(own)
            pairs.update(zip([b"</end>", *own], own))
    total, even = sum(words.values()), 1 / (len(words) + 1)
    for r, (_, text) in zip(found, sorted(docs, key=lambda d: d[0])):
        own, score = tokens(text), 0.0
        for before, word in zip([b"</end>", *own], own):
            seen = words[before]
            pair, single, rest = learnt[0][min(seen.bit_length(), len(learnt[0]) - 1)]
            score += math.log10(pair * (pairs[before, word] / seen if seen else 0) + single * words[word] / total + rest * even)
        assert r.score == pytest.approx(score)
