"""Toxicity scores from a logistic regression trained online with FTRL-proximal.

Features are hashed words, pairs of neighbours and pairs with one word between them, each
present or absent. Every coordinate has its own learning rate, and the L1 term keeps the
weights of features with little evidence at exactly zero, so the trained model is a short
list of weights. The hash space bounds its size, so it can be sent to every executor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coffer.llm.text import text_or_empty
from coffer.llm.worker import claim

# Two to this power is the number of hashed features; the last one is the intercept.
HASH_BITS = 20
_INTERCEPT = 2**HASH_BITS
_PUNCTUATION = b".,;:!?\"'()[]{}<>*-_"
_NEIGHBOUR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_KEPT_WORDS = 200_000
_word_hashes: dict[bytes, int] = {}


def _forget_words() -> None:
    _word_hashes.clear()


@dataclass(frozen=True)
class Settings:
    """How the model is trained.

    sample: the most labelled documents used; beyond it, those with the lowest id hash.
    alpha, beta: learning rate per coordinate, alpha / (beta + root of its summed squared gradients).
    l1, l2: penalties on weights; l1 is times the root of the number of documents, as chance
    evidence for a feature grows. passes: times the sample is read.
    """

    sample: int = 20_000
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.06
    l2: float = 0.1
    passes: int = 3


@dataclass(frozen=True)
class Model:
    """The features whose weight isn't zero, and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(_INTERCEPT + 1)
        table[self.features] = self.weights
        return table


def _hashed(text: bytes) -> np.ndarray:
    """Feature of every word, neighbour pair and skip pair of a text, repeats included."""
    words = text.lower().split()
    known = _word_hashes
    for word in {w for w in words if w not in known}:
        known[word] = xxhash.xxh64_intdigest(word.strip(_PUNCTUATION) or word)
    word = np.array([known[w] for w in words], np.uint64)
    if len(known) > _KEPT_WORDS:
        known.clear()
    pairs = (word[:-1] * _NEIGHBOUR + word[1:]) * _NEIGHBOUR
    skips = (word[:-2] * _SKIP + word[2:]) * _SKIP
    return (np.concatenate([word, pairs, skips]) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _best_cut(margins: np.ndarray, labels: np.ndarray) -> float:
    """The margin that separates the labels with the fewest errors. Rare labels pull it below zero, where training leaves it."""
    if not 0 < labels.sum() < len(labels):
        return 0.0
    order = np.argsort(margins, kind="stable")
    missed = np.cumsum(labels[order])[:-1]
    alarms = np.cumsum(1 - labels[order][::-1])[::-1][1:]
    best = np.flatnonzero(missed + alarms == (missed + alarms).min())
    cut = best[len(best) // 2]
    return float(margins[order][cut : cut + 2].mean())


def _fit(texts: list[bytes], labels: np.ndarray, how: Settings) -> Model:
    z, n = np.zeros(_INTERCEPT + 1), np.zeros(_INTERCEPT + 1)
    l1 = how.l1 * len(texts) ** 0.5

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((how.beta + np.sqrt(n)) / how.alpha + how.l2))

    rows = [np.append(np.unique(_hashed(t)), _INTERCEPT).astype(np.int32) for t in texts]
    for _ in range(how.passes):
        for x, label in zip(rows, labels):
            zx, nx = z[x], n[x]
            w = weights(zx, nx)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            squared = nx + gradient * gradient
            z[x] = zx + gradient - (np.sqrt(squared) - np.sqrt(nx)) / how.alpha * w
            n[x] = squared
    w = weights(z, n)
    w[_INTERCEPT] -= _best_cut(np.array([w[x].sum() for x in rows]), labels)
    kept = np.flatnonzero(w)
    return Model(kept, w[kept])


def train(
    docs: DataFrame, labels: DataFrame, how: Settings = Settings(), text: str = "text", label: str = "label", doc_id: str = "doc_id"
) -> Model:
    """A model from the documents that ``labels`` marks 0 or 1; rows with another label or none are left out.

    A document with several labels counts as 1 if one of them is. The sample is drawn
    from ids and labels alone, so only the texts that it holds are moved. One task reads
    it in the order of the id hash, so reruns agree. No labelled documents give an empty
    model, which scores every text 0.5.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("double").alias("_label"))
    present = marked.join(docs.select(F.col(doc_id).alias("_id")), "_id", "left_semi")
    drawn = present.withColumn("_draw", F.xxhash64("_id")).orderBy("_draw", "_id").limit(how.sample)
    texts = docs.select(F.col(doc_id).alias("_id"), text_or_empty(text).cast("binary").alias("text"))
    # The drawn ids are at most ``sample``; repeated documents can make their rows more.
    chosen = texts.join(F.broadcast(drawn), "_id").select("_draw", "_label", "text").orderBy("_draw", "_label", "text").limit(how.sample)

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim(_forget_words)
        rows = sorted((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))))
        model = _fit([t for _, _, t in rows], np.array([y for _, y, _ in rows]), how)
        yield pa.RecordBatch.from_arrays([pa.array(model.features), pa.array(model.weights)], ["feature", "weight"])

    found = chosen.repartition(1).mapInArrow(fit, "feature bigint, weight double").toArrow()
    return Model(found["feature"].to_numpy(), found["weight"].to_numpy())


def with_score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``row``, the columns of ``docs``, and ``score``, from 0 to 1, how likely the whole text is toxic.

    Null and empty texts get the score of the intercept alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim(_forget_words)
        table = sent.value.dense()
        for batch in batches:
            found = np.empty(batch.num_rows)
            for i, t in enumerate(batch.column(1)):
                x = _hashed(t.as_py())
                total = table[np.unique(x[table[x] != 0])].sum() + table[_INTERCEPT]
                found[i] = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["row", "score"])

    rows = docs.select(F.struct("*").alias("row"), text_or_empty(text).cast("binary").alias("text"))
    return rows.mapInArrow(score, rows.select("row", F.lit(0.0).alias("score")).schema)
