"""Scores texts with a word-pair language model smoothed by deleted interpolation.

The probability of a token mixes three estimates: its share among the tokens that follow
the word before it, its share among all tokens, and one shared evenly by the vocabulary
and the unknown word. The mixture weights depend on how often the word before was seen.
Expectation-maximisation learns them on held-out counts: every training document in turn
is scored with its own tokens taken out of the counts.

The counts cover all words and pairs of the training documents and outgrow any one
machine, so they are never gathered in one place. Documents are packed into chunks. A
chunk lists its different words and pairs once, as 64-bit hashes, each range of hashes is
summed by one task, and the totals go back to the chunks in the order they were listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coffer.llm.text import text_or_empty
from coffer.operators.stage import stage

CHUNK_TOKENS = 1_500_000
# Tokens whose hashes one task sums; this sets the number of hash ranges.
RANGE_TOKENS = 2_000_000
ADDED = 0.1
_CONTEXT_BUCKETS = 48
_BINS_PER_OCTAVE = 2

_CHUNK = "chunk bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<int>, words binary, tokens binary, n_tokens bigint"
_ASK = "chunk bigint, part int, keys binary, counts binary"
_ANSWER = "chunk bigint, part int, totals binary, train_tokens bigint, train_words bigint"
_HISTOGRAM = "bucket int, pair_bin int, word_bin int, n bigint, pair_sum double, word_sum double"
_SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """Compressed values, first bytes first, so that small numbers shrink most."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 3)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _batch(rows: list[tuple], kinds: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, kinds)], [n for n, _ in kinds])


def _pack_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents whose tokens are numbered within the chunk; token 0 ends a document."""
    kinds = [
        ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
        ("words", pa.binary()), ("tokens", pa.binary()), ("n_tokens", pa.int64()),
    ]
    numbers: dict[bytes, int] = {b"": 0}
    docs: list[tuple[int, bool, np.ndarray]] = []
    held = made = 0

    def chunk() -> pa.RecordBatch:
        ids, out, tokens = zip(*docs)
        words = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        name = (TaskContext.get().partitionId() << 24) + made
        row = (name, ids, out, [len(t) for t in tokens], _pack(words), _pack(np.concatenate(tokens)), held)
        return _batch([row], kinds)

    for batch in batches:
        for doc_id, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            number = numbers.setdefault
            tokens = np.array([number(w, len(numbers)) for w in text.as_py().lower().split()] + [0], np.int32)
            docs.append((doc_id, out, tokens))
            held += len(tokens)
            if held >= CHUNK_TOKENS:
                yield chunk()
                numbers, docs, held, made = {b"": 0}, [], 0, made + 1
    if docs:
        yield chunk()


class Chunk:
    """A chunk's tokens, its different words and pairs, and the sorted hashes that stand for both."""

    def __init__(self, row: dict) -> None:
        self.doc_ids, self.lengths = row["doc_ids"], np.array(row["lengths"])
        self.held_out = np.array(row["held_out"], bool)
        words = _unpack(row["words"], np.uint64)
        self.token = _unpack(row["tokens"], np.int32).astype(np.int64)
        self.n_words = len(words)
        # The word before a document's first token is the end of a document.
        self.before = np.concatenate(([0], self.token[:-1]))
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        pairs, self.pair = np.unique(self.before * self.n_words + self.token, return_inverse=True)
        first, second = words[pairs // self.n_words], words[pairs % self.n_words]
        mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ (second + (first >> np.uint64(29)))) * np.uint64(0xD6E8FEB86659FD93)
        # The last bit tells words from pairs.
        keys = np.concatenate([words | np.uint64(1), (mixed ^ mixed >> np.uint64(32)) & ~np.uint64(1)])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def train_counts(self) -> np.ndarray:
        """How often the chunk's training documents hold each key."""
        learnt = ~self.held_out[self.doc]
        words = np.bincount(self.token[learnt], minlength=self.n_words)
        pairs = np.bincount(self.pair[learnt], minlength=len(self.keys) - self.n_words)
        return np.concatenate([words, pairs])[self.order]

    def with_totals(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts of each word and each pair, from those of the sorted keys."""
        counts = np.empty(len(totals), np.int64)
        counts[self.order] = totals
        return counts[: self.n_words], counts[self.n_words :]


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each range of hashes starts in sorted keys, and where the last one ends."""
    starts = [(i << 64) // parts for i in range(parts)]
    return np.append(np.searchsorted(keys, np.array(starts, np.uint64)), len(keys))


def _own_counts(doc: np.ndarray, what: np.ndarray) -> np.ndarray:
    """For each token, how often its own document holds ``what``."""
    _, at, n = np.unique(doc * (what.max() + 1) + what, return_inverse=True, return_counts=True)
    return n[at]


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts never seen are bucket 0; each further one holds counts up to twice as large."""
    return np.minimum(np.frexp(context.astype(np.float64))[1], _CONTEXT_BUCKETS - 1)


def _share(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    return np.where(part > 0, part / np.maximum(whole, 1), 0.0)


def learn_weights(histogram: pa.Table, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, even share) for each context bucket, by expectation-maximisation.

    A row of the histogram counts held-out tokens of a bucket whose pair and word estimates
    lie together, both as multiples of the even share. A bucket without tokens takes the
    weights of the one below.
    """
    weights = np.tile([0.0, 0.9, 0.1], (_CONTEXT_BUCKETS, 1))
    bucket, n = histogram["bucket"].to_numpy(), histogram["n"].to_numpy()
    estimates = np.stack([histogram["pair_sum"].to_numpy() / n, histogram["word_sum"].to_numpy() / n, np.ones(len(n))], axis=1)
    for b in range(_CONTEXT_BUCKETS):
        here = bucket == b
        if not here.any():
            weights[b] = weights[max(b - 1, 0)]
            continue
        mix = np.full(3, 1 / 3)
        for _ in range(rounds):
            parts = estimates[here] * mix
            mix = (parts / parts.sum(axis=1, keepdims=True) * n[here, None]).sum(axis=0) / n[here].sum()
        mix = np.maximum(mix, [0.0, 1e-6, 1e-6])
        weights[b] = mix / mix.sum()
    return weights


@dataclass(frozen=True)
class Totals:
    """Tokens of the training documents, and how many different ones."""

    tokens: int
    words: int


def score_documents(docs: DataFrame, held_out: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document's doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the documents that ``held_out`` doesn't mark. Tokens are the
    words, A-Z lower-cased, and one end. ``score`` is the model's log10 probability of the
    whole text; ``base_score`` that of single words with 0.1 added to every count;
    ``n_known`` counts the tokens that training documents hold. A null text is empty: one
    end token. Repeated rows count as often as they occur. Words are told apart by a
    63-bit hash.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_or_empty(text).cast("binary").alias("text"))
    chunks = stage(rows.mapInArrow(_pack_documents, _CHUNK), "language-chunks")
    parts = max(1, -(-(chunks.agg(F.sum("n_tokens")).first()[0] or 0) // RANGE_TOKENS))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("chunk", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]
        for row in (r for b in batches for r in b.to_pylist()):
            chunk = Chunk(row)
            counts = chunk.train_counts()
            bounds = _part_of(chunk.keys, parts)
            for part, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if a < b:
                    steps = np.diff(chunk.keys[a:b], prepend=np.uint64(0))
                    yield _batch([(row["chunk"], part, _pack(steps), _pack(counts[a:b]))], kinds)

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in asked["keys"]]
        counts = np.concatenate([_unpack(c.as_py(), np.int64) for c in asked["counts"]])
        different, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, weights=counts, minlength=len(different)).astype(np.int64)
        words = totals[(different & np.uint64(1)).astype(bool)]
        sizes = np.cumsum([len(k) for k in keys])[:-1]
        packed = [_pack(t) for t in np.split(totals[at], sizes)]
        # The range's own sums stand on its first row only.
        first = np.arange(len(packed)) == 0
        return pa.table({
            "chunk": asked["chunk"], "part": asked["part"], "totals": pa.array(packed, pa.binary()),
            "train_tokens": pa.array(first * int(words.sum())), "train_words": pa.array(first * int((words > 0).sum())),
        })

    answers = stage(chunks.mapInArrow(ask, _ASK).groupBy("part").applyInArrow(answer, _ANSWER), "language-counts")
    totals = Totals(*(int(x or 0) for x in answers.agg(F.sum("train_tokens"), F.sum("train_words")).first()))
    even = 1 / (totals.words + 1)

    def counted(left: pa.Table, right: pa.Table) -> tuple[Chunk, np.ndarray, np.ndarray]:
        chunk = Chunk(left.to_pylist()[0])
        found = right.sort_by("part")["totals"]
        return chunk, *chunk.with_totals(np.concatenate([_unpack(t.as_py(), np.int64) for t in found]))

    def held_out_counts(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk, words, pairs = counted(left, right)
        own_word = _own_counts(chunk.doc, chunk.token)
        own_pair = _own_counts(chunk.doc, chunk.pair)
        # A document's tokens before its tokens are the same ones, moved by one.
        starts = np.cumsum(chunk.lengths) - chunk.lengths
        own_before = np.concatenate(([0], own_word[:-1]))
        own_before[starts] = 1
        learnt = ~chunk.held_out[chunk.doc]
        context = (words[chunk.before] - own_before)[learnt]
        pair = _share((pairs[chunk.pair] - own_pair)[learnt], context) / even
        word = _share((words[chunk.token] - own_word)[learnt], (totals.tokens - chunk.lengths[chunk.doc])[learnt]) / even
        bins = [np.where(x > 0, np.floor(np.log2(np.maximum(x, 1e-30)) * _BINS_PER_OCTAVE), -999).astype(np.int64) for x in (pair, word)]
        key = (_bucket(context) * 4096 + bins[0] + 1024) * 4096 + bins[1] + 1024
        different, at, n = np.unique(key, return_inverse=True, return_counts=True)
        return pa.table({
            "bucket": pa.array((different >> 24).astype(np.int32)), "pair_bin": pa.array((different >> 12 & 4095).astype(np.int32)),
            "word_bin": pa.array((different & 4095).astype(np.int32)), "n": pa.array(n),
            "pair_sum": pa.array(np.bincount(at, pair, len(n)), pa.float64()), "word_sum": pa.array(np.bincount(at, word, len(n)), pa.float64()),
        })

    together = chunks.groupBy("chunk").cogroup(answers.select("chunk", "part", "totals").groupBy("chunk"))
    histogram = together.applyInArrow(held_out_counts, _HISTOGRAM).groupBy("bucket", "pair_bin", "word_bin")
    weights = learn_weights(histogram.agg(*[F.sum(c).alias(c) for c in ("n", "pair_sum", "word_sum")]).orderBy("bucket", "pair_bin", "word_bin").toArrow())

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk, words, pairs = counted(left, right)
        seen, context = words[chunk.token], words[chunk.before]
        mix = weights[_bucket(context)]
        likely = mix[:, 0] * _share(pairs[chunk.pair], context) + mix[:, 1] * _share(seen, totals.tokens) + mix[:, 2] * even
        base = np.log10((seen + ADDED) / (totals.tokens + ADDED * (totals.words + 1)))
        docs = len(chunk.lengths)
        return pa.table({
            "doc_id": pa.array(chunk.doc_ids, pa.int64()), "held_out": pa.array(chunk.held_out), "n_tokens": pa.array(chunk.lengths.astype(np.int64)),
            "n_known": pa.array(np.bincount(chunk.doc, seen > 0, docs).astype(np.int64)),
            "base_score": pa.array(np.bincount(chunk.doc, base, docs)), "score": pa.array(np.bincount(chunk.doc, np.log10(likely), docs)),
        })

    scored = together.applyInArrow(score, _SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(totals.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
