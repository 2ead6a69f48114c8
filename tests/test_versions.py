"""Differences between table versions, balances under corrections, and deposits booked twice."""

import datetime as dt
import random

import pytest

from coffer.operators import quality, versions
from coffer.operators.merge import VersionedTable
from tests.conftest import rows


def test_version_diff(spark):
    schema = "entry_id bigint, vault_id bigint, other bigint, content string"
    a = [(1, 1, 1, "x"), (1, 1, 1, "x"), (2, None, 5, "x"), (3, 1, 1, None), (4, 1, 1, "x"), (5, 1, 1, "x"), (None, 1, 1, "x")]
    b = [(1, 1, 1, "x"), (2, 5, None, "x"), (3, 1, 1, None), (4, 1, 1, "x "), (6, 1, 1, "x"), (None, 1, 1, "x")]
    a, b = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    found = rows(versions.version_diff(a, b))
    assert found == [(1, "changed", 2, 1), (2, "changed", 1, 1), (4, "changed", 1, 1), (5, "removed", 1, 0), (6, "added", 0, 1)]
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(versions.version_diff(b, a)) == sorted(((k, swap[c], y, x) for k, c, x, y in found), key=repr)
    assert versions.version_diff(a, a.repartition(3)).count() == 0


CHANGES = "entry_id bigint, version int, withdrawn boolean, vault_id bigint, content string"


def test_corrections_in_any_order(spark, tmp_path):
    # Made-up changes of forty entries: moved, reworded and withdrawn, in versions that arrive out of order.
    draw = random.Random(4)
    changes = [(e, v, draw.random() < 0.3, draw.choice([None, 1, 2, 3]), draw.choice(["gold", "silver euro euro", "", None])) for e in range(40) for v in range(1, 5)]
    draw.shuffle(changes)
    entries, stored = VersionedTable(str(tmp_path / "entries"), 4), VersionedTable(str(tmp_path / "balances"), 2)
    for i in range(0, len(changes), 60):
        for _ in range(2):
            versions.merge_corrections(entries, stored, spark.createDataFrame(changes[i : i + 60], CHANGES), f"batch {i}")
        wanted = {}
        newest = {e: c for e, *c in sorted(changes[: i + 60], key=lambda c: c[:2])}
        for _, withdrawn, vault, content in newest.values():
            if not withdrawn:
                total = wanted.setdefault(vault, [0, 0, 0, 0])
                total[0] += 1
                for j, coin in enumerate(("gold", "silver", "euro"), 1):
                    total[j] += (content or "").count(coin)
        assert rows(versions.corrected(stored.current(spark))) == sorted(((v, *t) for v, t in wanted.items()), key=repr)


def test_a_batch_that_stopped_halfway_is_completed(spark, tmp_path, monkeypatch):
    entries, stored = VersionedTable(str(tmp_path / "entries"), 2), VersionedTable(str(tmp_path / "balances"), 2)
    batches = [[(1, 1, False, 7, "gold"), (2, 1, False, 7, "euro")], [(1, 2, True, 7, "gold")]]
    for i, batch in enumerate(batches):
        batch = spark.createDataFrame(batch, CHANGES)
        with monkeypatch.context() as broken:
            broken.setattr(versions, "merge_sums", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                versions.merge_corrections(entries, stored, batch, f"{i}")
        versions.merge_corrections(entries, stored, batch, f"{i}")
    assert rows(versions.corrected(stored.current(spark))) == [(7, 1, 0, 0, 1)]


def test_double_bookings_match_a_plain_search(spark):
    draw = random.Random(9)
    start = dt.datetime(1969, 12, 28, tzinfo=dt.timezone.utc)
    bookings = [
        (i, draw.choice([None, 1, 1, 2]), draw.choice(["gold", "gold", "Gold", "silver euro", None]), start + dt.timedelta(hours=draw.randrange(600)))
        for i in range(250)
    ]
    wanted = []
    ordered = sorted(bookings, key=lambda b: (b[3], b[0]))
    for n, (i, vault, content, at) in enumerate(ordered):
        earlier = [b[0] for b in ordered[:n] if vault is not None and b[1:3] == (vault, content) and at - b[3] <= dt.timedelta(hours=24)]
        if earlier and content in ("gold", "silver euro"):
            wanted.append((i, vault, earlier[-1]))
    found = quality.double_bookings(spark.createDataFrame(bookings, "entry_id bigint, vault_id bigint, content string, booked_at timestamp"), 24)
    assert rows(found.select("entry_id", "vault_id", "earlier_entry_id")) == sorted(wanted, key=repr)


def test_double_bookings_of_odd_rows(spark):
    # 1970-01-05 is where bookings are cut apart for 24 hours: pairs on both sides of it are found all the same.
    cut, hour = dt.datetime(1970, 1, 5, tzinfo=dt.timezone.utc), dt.timedelta(hours=1)
    bookings = [
        (1, 1, "gold", cut - hour), (2, 1, "gold", cut + 23 * hour), (3, 1, "gold", cut + 47 * hour + dt.timedelta(microseconds=1)),
        (4, 2, "euro", cut - 24 * hour), (5, 2, "euro", cut), (5, 2, "euro", cut),
        (6, None, "gold", cut), (7, None, "gold", cut), (8, 1, None, cut), (9, 1, None, cut), (10, 1, "gold", None), (11, 1, "gold", None),
    ]
    schema = "entry_id bigint, vault_id bigint, content string, booked_at timestamp"
    found = quality.double_bookings(spark.createDataFrame(bookings, schema), 24)
    assert found.columns == ["entry_id", "vault_id", "content", "booked_at", "earlier_entry_id", "gold", "silver", "euro"]
    assert rows(found.drop("content", "booked_at")) == [(2, 1, 1, 1, 0, 0), (5, 2, 4, 0, 0, 1), (5, 2, 5, 0, 0, 1)]
    assert quality.double_bookings(spark.createDataFrame([], schema), 24).count() == 0


def test_double_bookings_move_their_rows_once(spark):
    bookings = spark.createDataFrame([], "entry_id bigint, vault_id bigint, content string, booked_at timestamp").repartition(3)
    plan = quality.double_bookings(bookings, 24)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_corrections_read_the_stored_entries_once(spark, tmp_path, monkeypatch):
    entries, stored = VersionedTable(str(tmp_path / "entries"), 2), VersionedTable(str(tmp_path / "balances"), 2)
    moves = []
    monkeypatch.setattr(versions, "merge_sums", lambda table, rows, *_: moves.append(rows))
    for i, change in enumerate([(1, 1, False, None, "gold"), (1, 2, False, 7, "gold euro")]):
        versions.merge_corrections(entries, stored, spark.createDataFrame([change], CHANGES), f"{i}")
    assert rows(moves[0]) == [(None, 1, 1, 0, 0)]
    assert rows(moves[1]) == [(7, 1, 1, 0, 1), (None, -1, -1, 0, 0)]
    assert moves[1]._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
