"""Nearest vectors by inner product, with an inverted multi-index.

Vectors are cut into halves, and each half is assigned to the nearest of a few centroids
of its own, so that pairs of centroids make many small cells. A query walks the pairs
from the most promising on, with a heap over the two sorted lists of half scores, until
the cells it has passed hold a set share of all entries. Those entries are then ranked by
their exact inner product.

Equal vectors are one entry that carries the smallest ids, as no answer can need more.
Entries are dealt out once, into blocks of neighbouring cells; a large cell fills several. A
query is sent only to the blocks whose cells it visits, and each block returns its best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coffer.operators.stage import stage

# Entries in a block, about, and queries that are ranked against one at a time.
ENTRY_BLOCK = 10_000
QUERY_BLOCK = 1_000


@dataclass(frozen=True)
class Settings:
    """sample: the most vectors that centroids are fitted on, those with the lowest id hash.
    centroids: per half, at most. visit, least: share of all entries that a query ranks exactly,
    and their number at least.
    """

    sample: int = 20_000
    centroids: int = 64
    visit: float = 0.5
    least: int = 1_000


@dataclass(frozen=True)
class Index:
    """Centroids of the two halves, and how many entries each pair of them holds."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.left.shape[1]
        return _nearest(vectors[:, :half], self.left) * len(self.right) + _nearest(vectors[:, half:], self.right)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    found = points[np.random.default_rng(0).choice(len(points), count, replace=False)].copy()
    for _ in range(rounds):
        at = _nearest(points, found)
        for j in np.unique(at):
            found[j] = points[at == j].mean(axis=0)
    return found


def walk(left: np.ndarray, right: np.ndarray, counts: np.ndarray, wanted: int) -> list[int]:
    """Cells by falling sum of their half scores, until they hold ``wanted`` entries."""
    a, b = np.argsort(-left, kind="stable").tolist(), np.argsort(-right, kind="stable").tolist()
    left, right, counts = left.tolist(), right.tolist(), counts.tolist()
    # A pair is next in line once its neighbour with the better right half has been taken.
    heap = [(-left[a[0]] - right[b[0]], 0, 0)]
    cells, held = [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = a[i] * len(b) + b[j]
        held += counts[cell]
        cells.append(cell)
        if j + 1 < len(b):
            heapq.heappush(heap, (-left[a[i]] - right[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-left[a[i + 1]] - right[b[0]], i + 1, 0))
    return cells


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(array), -1)


def deal_cells(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first block of each cell and how many it fills: blocks hold about ``size`` entries."""
    blocks = np.maximum(1, -(-counts // size))
    first = np.empty(len(counts), np.int64)
    block = held = 0
    for cell, count in enumerate(counts.tolist()):
        if held and held + count > size:
            block, held = block + 1, 0
        first[cell] = block
        held += count
        if blocks[cell] > 1:
            block, held = block + int(blocks[cell]), 0
    return first, blocks


def _entries(vectors: DataFrame, key: str, vector: str, most_ids: int) -> DataFrame:
    """One row per different usable vector: entry (a number), vector and its smallest ids."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(usable & F.col("id").isNotNull())
    # Zero has two signs but is one number.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    first = Window.partitionBy("vector").orderBy("id")
    return (
        rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= most_ids)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .select(F.monotonically_increasing_id().alias("entry"), "vector", "ids")
    )


def build_index(entries: DataFrame, how: Settings) -> Index:
    """Fits the centroids on a bounded sample and counts every entry's cell."""
    sample = _matrix(entries.select("entry", "vector").orderBy(F.xxhash64("ids"), "vector").limit(how.sample).toArrow()["vector"])
    half = sample.shape[1] // 2
    count = min(how.centroids, len(sample))
    bare = Index(_centroids(sample[:, :half], count), _centroids(sample[:, half:], count), np.zeros(count * count, np.int64))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(bare.cells(_matrix(batch.column(0))))], ["cell"])

    found = entries.select("vector").mapInArrow(place, "cell bigint").groupBy("cell").count().toArrow()
    bare.counts[found["cell"].to_numpy()] = found["count"].to_numpy()
    return bare


def search(
    vectors: DataFrame, queries: DataFrame, k: int, how: Settings = Settings(), key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For every query its ``k`` nearest other vectors: query_id, rank, vec_id, score.

    ``queries`` holds rows of ``vectors``. Nearest is the largest inner product in double
    precision, then the smaller id; a query isn't its own neighbour, but rows with an equal
    vector are. Vectors that are null, zero or empty, or hold a null or a number that isn't
    finite, take no part, nor do rows without an id. Different vectors that share an id are
    queries of their own and no neighbours of each other. Vectors of different lengths are a
    ``ValueError``. An empty table gives no rows.
    """
    columns = "query_id bigint, rank int, vec_id bigint, score double"
    spark = vectors.sparkSession
    entries = stage(_entries(vectors, key, vector, k + 1), "vector-entries")
    asked = stage(_entries(queries, key, vector, 1).select(F.col("entry").alias("query"), "vector"), "vector-queries")
    total, questions = entries.count(), asked.count()
    if not total or not questions:
        return spark.createDataFrame([], columns)
    lengths = entries.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have from {lengths[0]} to {lengths[1]} components; they must have one length")
    fitted = build_index(entries, how)
    index = spark.sparkContext.broadcast((fitted, *deal_cells(fitted.counts, ENTRY_BLOCK)))
    wanted = max(int(np.ceil(how.visit * total)), how.least)
    # Entries come before the queries of their block.
    schema = "block bigint, is_query boolean, number bigint, vector array<double>, cells array<bigint>, ids array<bigint>"
    names = ["block", "is_query", "number", "vector", "cells", "ids"]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds each entry's cell and block."""
        at, first, blocks = index.value
        for batch in batches:
            number, vectors, ids = batch.columns
            cell = at.cells(_matrix(vectors)) if len(vectors) else np.zeros(0, np.int64)
            block = first[cell] + number.to_numpy() % blocks[cell]
            cells = pa.ListArray.from_arrays(pa.array(np.arange(len(cell) + 1), pa.int32()), pa.array(cell))
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(np.zeros(len(cell), bool)), number, vectors, cells, ids], names)

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each query for every block it visits, with the cells it visits there."""
        at, first, blocks = index.value
        half = at.left.shape[1]
        for batch in batches:
            for row in range(batch.num_rows):
                query = _matrix(batch.column(1).slice(row, 1))[0]
                cells = np.sort(walk(at.left @ query[:half], at.right @ query[half:], at.counts, wanted))
                cells = cells[at.counts[cells] > 0]
                visits = np.repeat(cells, blocks[cells])
                steps = np.arange(len(visits)) - np.repeat(np.cumsum(blocks[cells]) - blocks[cells], blocks[cells])
                block, starts = np.unique(first[visits] + steps, return_index=True)
                n = len(block)
                yield pa.RecordBatch.from_arrays([
                    pa.array(block), pa.array(np.ones(n, bool)), batch.column(0).take(pa.array(np.full(n, row))), batch.column(1).take(pa.array(np.full(n, row))),
                    pa.ListArray.from_arrays(pa.array(np.append(starts, len(visits)), pa.int32()), pa.array(visits)), pa.nulls(n, pa.list_(pa.int64())),
                ], names)

    def best(points: np.ndarray, cell: np.ndarray, ids: list[list[int]], asked: pa.RecordBatch) -> Iterator[tuple[int, int, float]]:
        """The best entries of a block for each query that visits it."""
        queries = _matrix(asked.column("vector"))
        scores = queries @ points.T
        for q, (number, cells) in enumerate(zip(asked.column("number").to_pylist(), asked.column("cells"))):
            row = np.where(np.isin(cell, cells.values.to_numpy()), scores[q], -np.inf)
            least = np.partition(row, len(row) - k - 1)[len(row) - k - 1] if len(row) > k + 1 else -np.inf
            near = np.flatnonzero((row >= least) & (row > -np.inf))
            exact = np.einsum("ij,j->i", points[near], queries[q])
            found = sorted((-s, i) for n, s in zip(near.tolist(), exact.tolist()) for i in ids[n])
            yield from ((number, i, -s) for s, i in found[: k + 1])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranks the queries of each block as they come, against the block's entries."""
        held: list[pa.RecordBatch] = []
        points = cell = ids = None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("is_query").to_numpy(zero_copy_only=False)
            for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1) if len(keys) else ():
                rows = batch.slice(part[0], len(part))
                if not rows.column("is_query")[0].as_py():
                    if held and held[0].column("block")[0] != rows.column("block")[0]:
                        held = []
                    held.append(rows)
                    points = None
                    continue
                if not held or held[0].column("block")[0] != rows.column("block")[0]:
                    # A large cell's entries need not reach all of its blocks.
                    continue
                if points is None:
                    table = pa.Table.from_batches(held)
                    points, cell, ids = _matrix(table["vector"]), _matrix(table["cells"])[:, 0].astype(np.int64), table["ids"].to_pylist()
                for start in range(0, len(part), QUERY_BLOCK):
                    query, vec, score = zip(*best(points, cell, ids, rows.slice(start, QUERY_BLOCK)))
                    yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(vec, pa.int64()), pa.array(score, pa.float64())], ["query", "vec_id", "score"])

    asking = asked.repartition("query").mapInArrow(route, schema)
    both = entries.select("entry", "vector", "ids").mapInArrow(place, schema).union(asking)
    blocks = int((index.value[1] + index.value[2]).max())
    found = both.repartition(blocks, "block").sortWithinPartitions("block", "is_query").mapInArrow(compare, "query bigint, vec_id bigint, score double")

    ranking = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    top = stage(found.withColumn("nth", F.row_number().over(ranking)).where(F.col("nth") <= k + 1), "nearest")
    # Queries with an equal vector share one answer, each without itself.
    same = queries.select(F.col(key).cast("bigint").alias("query_id"), F.transform(F.col(vector).cast("array<double>"), lambda x: x + F.lit(0.0)).alias("vector"))
    named = same.join(asked, "vector").select("query_id", "query")
    others = top.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("near"))
    mine = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (
        named.join(others, "query").select("query_id", F.posexplode(mine).alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", "near.score")
    )
