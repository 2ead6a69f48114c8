import numpy as np
import pytest

from coffer.llm import neighbours
from coffer.llm.neighbours import Settings


def made(count, dims=16):
    draw = np.random.default_rng(1)
    return [(i, v.tolist(), 0) for i, v in enumerate(draw.normal(size=(count, dims)).astype(np.float32))]


def brute(rows, k, every):
    usable = [(i, np.array(v, float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    for q, a in usable:
        if q % every == 0:
            near = sorted((-float(a @ b), i) for i, b in usable if i != q)[:k]
            yield from ((q, n + 1, i, -s) for n, (s, i) in enumerate(near))


def run(spark, rows, k, every, **how):
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank int")
    return sorted(map(tuple, neighbours.search(frame, frame.where(f"vec_id % {every} = 0"), k, Settings(**how)).collect()))


def test_visiting_every_cell_is_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 30)
    monkeypatch.setattr(neighbours, "ENTRY_BLOCK", 100)
    rows = made(400)
    rows += [(i, rows[3][1], 0) for i in range(400, 520)]  # one vector 121 times
    rows += [(600, None, 0), (620, [], 0), (640, [0.0] * 16, 0), (660, [None] * 16, 0), (680, [float("nan")] * 16, 0), (700, [float("inf")] * 16, 0)]
    found, wanted = run(spark, rows, 5, 20, visit=1.0), list(brute(rows, 5, 20))
    assert [f[:3] for f in found] == [w[:3] for w in sorted(wanted)]
    assert [f[3] for f in found] == pytest.approx([w[3] for w in sorted(wanted)])


def test_recall_on_real_embeddings(spark, data_dir):
    rows = [(r.vec_id, r.embedding, 0) for r in spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").collect()]
    found, wanted = run(spark, rows, 20, 20), list(brute(rows, 20, 20))
    hits = {f[::2][:2] for f in found} & {w[::2][:2] for w in wanted}
    assert len(found) == len(wanted) and len(hits) >= 0.9 * len(wanted)


def test_few_rows(spark):
    assert run(spark, [], 5, 1) == []
    assert run(spark, made(1), 5, 1) == []
    assert len(run(spark, made(3), 5, 1)) == 6


def test_walk_takes_cells_in_order():
    draw = np.random.default_rng(2)
    left, right = draw.normal(size=7), draw.normal(size=7)
    cells = neighbours.walk(left, right, np.ones(49, int), 49)
    sums = [left[c // 7] + right[c % 7] for c in cells]
    assert sorted(cells) == list(range(49)) and sums == sorted(sums, reverse=True)
    assert len(neighbours.walk(left, right, np.full(49, 10), 25)) == 3


def test_blocks_share_small_cells_and_split_large_ones():
    counts = np.array([3, 0, 4, 25, 2, 9, 1, 10])
    first, blocks = neighbours.deal_cells(counts, 10)
    assert blocks.tolist() == [1, 1, 1, 3, 1, 1, 1, 1]
    load = np.zeros(int((first + blocks).max()))
    for cell, count in enumerate(counts):
        load[first[cell] : first[cell] + blocks[cell]] += count / blocks[cell]
    assert load.max() <= 10 and len(load) <= 8


def test_ids_that_are_missing_or_shared(spark):
    rows = made(30) + [(None, [1.0] * 16, 0), (4, [0.5] * 16, 0)]
    found = run(spark, rows, 3, 4, visit=1.0)
    assert None not in {f[0] for f in found} | {f[2] for f in found}
    usable = [(i, np.array(v)) for i, v, _ in rows if i is not None]
    wanted = [
        (q, n + 1, i) for q, a in usable if q % 4 == 0
        for n, (_, i) in enumerate(sorted((-float(a @ b), i) for i, b in usable if i != q)[:3])
    ]
    assert sorted(f[:3] for f in found) == sorted(wanted)
    with pytest.raises(ValueError, match="one length"):
        run(spark, made(5) + [(9, [1.0], 0)], 3, 1)
