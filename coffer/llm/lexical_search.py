"""Ranked search for documents by the words they share with a query.

The index is a table of segments. A segment holds some thousand documents, in the order of
their ids, and for every term the documents that have it. Each task answers all queries for
its segments; the best documents of all segments are then ranked together.

Within a segment, a query's short lists are summed term by term into accumulators. These
then count as one more list, whose largest sum is known, beside the long lists. All of them
are read document at a time: once enough documents are found, lists that could not lift any
further document into the result by themselves are no longer read through, only looked up
for documents that the other lists bring near enough.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from coffer.llm.text import text_or_empty
from coffer.llm.worker import claim
from coffer.operators.stage import stage

# Terms, repeats included, after which a segment is complete.
SEGMENT_TERMS = 2_000_000
# A list is short if it holds at most this share of a segment's documents.
SHORT_LIST = 0.05
# Documents that are looked at in one step.
_STEP = 1024
# Queries and characters of queries that are sent to the executors at once.
_BLOCK_QUERIES, _BLOCK_CHARS = 1_000, 4_000_000

# ASCII characters but letters and digits end a term; capitals are lowered.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
_SEGMENT = "doc_ids array<bigint>, sizes array<bigint>, n_terms bigint, terms binary, ends binary, docs binary, counts binary"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return text.translate(_FOLD).split()


def _segment(ids: list[int | None], found: list[np.ndarray], terms: Iterable[bytes]) -> pa.RecordBatch:
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0))
    sizes = [len(found[i]) for i in order]
    where = np.repeat(np.arange(len(order)), sizes)
    keys, counts = np.unique(np.concatenate([found[i] for i in order]) << 32 | where, return_counts=True)
    ends = np.cumsum(np.bincount(keys >> 32))
    packed = [b" ".join(terms), ends.tobytes(), (keys & 0xFFFFFFFF).astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()]
    columns = [pa.array([[ids[i] for i in order]], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([sum(sizes)], pa.int64())]
    return pa.RecordBatch.from_arrays([*columns, *(pa.array([p], pa.binary()) for p in packed)], ["doc_ids", "sizes", "n_terms", "terms", "ends", "docs", "counts"])


def build_index(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The stored index of all documents with at least one term, as a table of segments for :func:`search`."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim()
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        ids: list[int | None] = []
        found: list[np.ndarray] = []
        total = 0
        for batch in batches:
            for key, body in zip(*batch.columns):
                terms = terms_of(body.as_py())
                if not terms:
                    continue
                ids.append(key.as_py())
                found.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)))
                total += len(terms)
                if total >= SEGMENT_TERMS:
                    yield _segment(ids, found, numbers)
                    numbers, ids, found, total = defaultdict(count().__next__), [], [], 0
        if ids:
            yield _segment(ids, found, numbers)

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).cast("binary").alias("text"))
    return stage(rows.mapInArrow(build, _SEGMENT), "search-index")


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents with the largest sum over ``lists``, and their sums; among equal ones, those that come first.

    Each list has documents in ascending order and their scores, above zero.
    """
    sums = np.zeros(documents, np.int64)
    for docs, scores in lists:
        if len(docs) <= SHORT_LIST * documents:
            sums[docs] += scores
    summed = np.flatnonzero(sums)
    iterators = [(docs, scores) for docs, scores in lists if len(docs) > SHORT_LIST * documents]
    if len(summed):
        iterators.append((summed, sums[summed]))
    iterators.sort(key=lambda x: x[1].max())
    bounds = np.cumsum([0] + [int(s.max()) for _, s in iterators])
    best = np.empty(0, np.int64), np.empty(0, np.int64)
    least = 0
    for start in range(0, documents, _STEP):
        # The first lists together cannot lift a document above ``least``: they are only looked up.
        optional = int(np.searchsorted(bounds, least, "right")) - 1
        if optional == len(iterators):
            break
        step = np.zeros(min(_STEP, documents - start), np.int64)
        for docs, scores in iterators[optional:]:
            low, high = np.searchsorted(docs, (start, start + _STEP))
            step[docs[low:high] - start] += scores[low:high]
        near = np.flatnonzero((step > 0) & (step + bounds[optional] > least))
        totals = step[near]
        near += start
        for i in range(optional - 1, -1, -1):
            docs, scores = iterators[i]
            at = np.minimum(np.searchsorted(docs, near), len(docs) - 1)
            totals = totals + np.where(docs[at] == near, scores[at], 0)
            still = totals + bounds[i] > least
            near, totals = near[still], totals[still]
        docs, scores = np.concatenate((best[0], near)), np.concatenate((best[1], totals))
        first = np.lexsort((docs, -scores))[:k]
        best = docs[first], scores[first]
        least = int(best[1][-1]) if len(first) == k else 0
    return best


class _Segment:
    """One segment in memory, with the lists of the terms that were asked for."""

    def __init__(self, row: dict, mean: Callable[[np.ndarray], np.ndarray]) -> None:
        self.numbers = {t: i for i, t in enumerate(row["terms"].split())}
        self.ends = np.frombuffer(row["ends"], np.int64)
        self.docs, self.counts = (np.frombuffer(row[c], np.int32) for c in ("docs", "counts"))
        self.saturation = 12 * mean(np.array(row["sizes"], np.int64))
        self.kept: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

    def list_of(self, term: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """The documents with a term, and how much it says about each."""
        if term not in self.kept and term in self.numbers:
            i = self.numbers[term]
            span = slice(self.ends[i - 1] if i else 0, self.ends[i])
            docs, counts = self.docs[span], self.counts[span].astype(np.int64)
            self.kept[term] = docs, 1_000_000_000 * counts // (1000 * counts + self.saturation[docs])
        return self.kept.get(term)


def _blocks(queries: DataFrame) -> Iterator[list[tuple[int, object, list[bytes]]]]:
    """The queries in blocks of bounded size, as number, id and terms."""
    block, chars = [], 0
    for number, (key, text) in enumerate(queries.toLocalIterator()):
        block.append((number, key, terms_of((text or "").encode("utf-8", "replace"))))
        chars += len(text or "")
        if len(block) == _BLOCK_QUERIES or chars >= _BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _owners(index: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How many documents have each of the terms."""

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for listed, ends in zip(*batch.columns):
                sizes = np.diff(np.frombuffer(ends.as_py(), np.int64), prepend=0)
                known = [(t, int(sizes[i])) for i, t in enumerate(listed.as_py().split()) if t in terms]
                yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in known], pa.binary()), pa.array([n for _, n in known], pa.int64())], ["term", "n"])

    counted = index.select("terms", "ends").mapInArrow(look_up, "term binary, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r["term"]): r["n"] for r in counted.collect()}


def search(index: DataFrame, queries: DataFrame, k: int, text: str = "text", query_id: str = "item_id") -> DataFrame:
    """The k best documents for every query: ``query_id``, rank (from 1), doc_id and score.

    A term's weight is floor(1000 * ln((2N + 2) / (2 df + 1))) for N documents, df of them
    with the term. A document of n terms, where the mean is a, gets from it the weight times
    10^9 tf / (1000 tf + 12 (75 + 25 n / a)), all in whole numbers. Terms that a query repeats count
    as often. Equal scores are ranked by ascending id, null last. Queries without a known
    term have no rows; repeated queries are answered each for itself. Queries are sent to the
    index in blocks, so their number is free.
    """
    spark = index.sparkSession
    id_type = queries.schema[query_id].dataType.simpleString()
    id_arrow = to_arrow_type(queries.schema[query_id].dataType)
    schema = f"number bigint, `{query_id}` {id_type}, doc_id bigint, score bigint"
    totals = index.agg(F.sum(F.size("doc_ids")).alias("documents"), F.sum("n_terms").alias("terms")).first()
    documents, all_terms = totals["documents"] or 0, totals["terms"] or 0
    answers = spark.createDataFrame([], schema)

    def weight(owners: int) -> int:
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * owners + 1)))

    def mean(sizes: np.ndarray) -> np.ndarray:
        return 75 + 25 * documents * sizes // all_terms

    for block in _blocks(queries.select(query_id, text)):
        weights = {t: weight(n) for t, n in _owners(index, {t for _, _, terms in block for t in terms}).items()}
        sent = spark.sparkContext.broadcast((block, weights))

        def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, weights = sent.value
            for batch in batches:
                for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                    ids = row.column("doc_ids")[0].values
                    segment = _Segment({c: row.column(c)[0].as_py() for c in ("terms", "ends", "docs", "counts", "sizes")}, mean)
                    for number, key, terms in block:
                        repeats: dict[bytes, int] = defaultdict(int)
                        for t in terms:
                            repeats[t] += weights.get(t, 0)
                        lists = [(found[0], found[1] * w) for t, w in repeats.items() if w and (found := segment.list_of(t))]
                        docs, scores = best_documents(lists, len(ids), k)
                        if len(docs):
                            same = pa.array([key] * len(docs), id_arrow)
                            yield pa.RecordBatch.from_arrays([pa.array([number] * len(docs), pa.int64()), same, ids.take(pa.array(docs)), pa.array(scores)], ["number", query_id, "doc_id", "score"])

        answers = answers.union(index.mapInArrow(answer, schema))
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(query_id, "rank", "doc_id", "score")
