"""Streams over files written by the test, restarted from their checkpoint after every file."""

import datetime as dt

from pyspark.sql import functions as F

from coffer.operators import balances
from coffer.operators.merge import VersionedTable
from coffer.streaming import aggregates, changelog, dedup, leaders
from tests.conftest import rows

SCHEMA = "entry_id BIGINT, vault_id BIGINT, content STRING, booked_at TIMESTAMP, loaded_at TIMESTAMP"


def _batches():
    """Made-up deliveries: a repeat, a re-send a day later, a note that arrives two months late."""
    t = dt.datetime(2026, 1, 1)
    h = dt.timedelta(hours=1)
    return [
        [(1, 1, "gold gold", t, t + h), (2, None, "euro", t, t + h), (2, None, "euro", t, t + h)],
        [(3, 2, "silver gold", t + 2 * h, t + 3 * h), (1, 1, "gold gold", t, t + 30 * h)],
        [(4, 1, None, t - 24 * 60 * h, t + 40 * h), (5, 3, "goldgold", t + 41 * h, t + 41 * h)],
    ]


def _drive(spark, tmp_path, start):
    watched = tmp_path / "watched"
    watched.mkdir()
    everything = []
    for n, batch in enumerate(_batches()):
        everything += batch
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"stage{n}"))
        for i, p in enumerate(sorted((tmp_path / f"stage{n}").glob("part-*.parquet"))):
            p.rename(watched / f"b{n}-{i}.parquet")
        stream = spark.readStream.schema(SCHEMA).parquet(str(watched))
        start(stream).awaitTermination()
    return spark.createDataFrame(everything, SCHEMA)


def test_stream_balances_equal_batch(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    full = _drive(spark, tmp_path, lambda s: aggregates.start_balances(s, out, ck))
    assert rows(changelog.current(spark, out, ["vault_id"], aggregates.BALANCES_SCHEMA)) == rows(balances.vault_balances(full))


def test_compacted_changelog_reads_the_same(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    watched = tmp_path / "watched"
    full = None
    for n, batch in enumerate(_batches()):
        full = batch if full is None else full + batch
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"stage{n}"))
        for i, p in enumerate(sorted((tmp_path / f"stage{n}").glob("part-*.parquet"))):
            watched.mkdir(exist_ok=True)
            p.rename(watched / f"b{n}-{i}.parquet")
        aggregates.start_balances(spark.readStream.schema(SCHEMA).parquet(str(watched)), out, ck).awaitTermination()
        if n == 1:
            assert changelog.compact(spark, out, ["vault_id"], aggregates.BALANCES_SCHEMA)
            assert not changelog.compact(spark, out, ["vault_id"], aggregates.BALANCES_SCHEMA)
    expected = rows(balances.vault_balances(spark.createDataFrame(full, SCHEMA)))
    assert rows(changelog.current(spark, out, ["vault_id"], aggregates.BALANCES_SCHEMA)) == expected
    assert changelog.compact(spark, out, ["vault_id"], aggregates.BALANCES_SCHEMA)
    assert rows(changelog.current(spark, out, ["vault_id"], aggregates.BALANCES_SCHEMA)) == expected


def test_stream_hourly_keeps_late_rows(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    full = _drive(spark, tmp_path, lambda s: aggregates.start_hourly_flow(s, out, ck))
    got = changelog.current(spark, out, ["vault_id", "hour"], aggregates.HOURLY_SCHEMA)
    assert got.count() == full.select("vault_id", F.date_trunc("hour", "booked_at")).distinct().count()
    assert got.agg(F.sum("entries")).first()[0] == full.count()
    coins = got.groupBy("vault_id").agg(*[F.sum(c).alias(c) for c in ("gold", "silver", "euro")])
    assert rows(coins) == rows(balances.vault_balances(full))


def test_stream_dedup_keeps_first_arrival(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _drive(spark, tmp_path, lambda s: dedup.start_dedup(s, out, ck))
    kept = dedup.kept_rows(spark, out)
    assert sorted(r.entry_id for r in kept.collect()) == [1, 2, 3, 4, 5]
    first = [r for r in kept.collect() if r.entry_id == 1][0]
    assert first.loaded_at == dt.datetime(2026, 1, 1, 1)


def test_stream_location_leaders(spark, tmp_path):
    master = spark.createDataFrame([(1, "a", "North"), (2, "b", "South"), (3, "c", "South")], "vault_id BIGINT, name STRING, location STRING")
    table, ck = VersionedTable(str(tmp_path / "t")), str(tmp_path / "ck")
    _drive(spark, tmp_path, lambda s: leaders.start_location_totals(s, master, table, ck))
    got = rows(leaders.current_leaders(spark, table))
    assert got == sorted([("gold", "North", 4), ("silver", "South", 1), ("euro", "North", 0), ("euro", "South", 0)], key=repr)


def test_state_partitions_apply_to_the_query_only(spark, tmp_path):
    watched = tmp_path / "w"
    spark.createDataFrame(_batches()[0], SCHEMA).coalesce(1).write.parquet(str(watched))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = aggregates.start_balances(
        spark.readStream.schema(SCHEMA).parquet(str(watched)), str(tmp_path / "out"), str(tmp_path / "ck"), state_partitions=3
    )
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert q.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3


def test_stream_dedup_reads_only_the_ranges_of_a_batch(spark, tmp_path):
    schema = "entry_id BIGINT, vault_id BIGINT, content STRING, booked_at TIMESTAMP, loaded_at TIMESTAMP"
    path = tmp_path / "kept"
    write = dedup.deduper(str(path), ids_per_range=100)

    def batch(*ids):
        return spark.createDataFrame([(i, 1, "gold", None, None) for i in ids], schema)

    write(batch(5, 150, 250, 251), 0)
    # Made unreadable for the test: the range between an old entry that is sent again and the new ones.
    for file in (path / "batch_id=0" / "id_range=1").glob("*.parquet"):
        file.write_bytes(b"no table")
    for crc in (path / "batch_id=0" / "id_range=1").glob(".*.crc"):
        crc.unlink()
    for _ in range(2):
        write(batch(5, 6, 250, 310), 1)
    kept = spark.read.schema(dedup.KEPT_SCHEMA).parquet(str(path)).where("id_range != 1")
    assert rows(kept.select("entry_id", "batch_id")) == sorted([(5, 0), (250, 0), (251, 0), (6, 1), (310, 1)], key=repr)


def test_stream_dedup_reads_a_batch_once(spark, tmp_path):
    schema = "entry_id BIGINT, vault_id BIGINT, content STRING, booked_at TIMESTAMP, loaded_at TIMESTAMP"
    context, path, t = spark.sparkContext, str(tmp_path / "kept"), dt.datetime(2026, 1, 1)
    held, read = context._jsc.getPersistentRDDs().size(), context.accumulator(0)

    def arriving(row):
        read.add(1)
        return row

    write = dedup.deduper(path)
    batches = [[(1, 2, "euro", t, t), (1, None, "gold", t, t), (1, None, "gold", t, t), (2, None, None, None, t)], [(2, 7, "gold", t, t), (3, 1, "", t, t)], []]
    for n, batch in enumerate(batches):
        write(spark.createDataFrame(context.parallelize(batch, 2).map(arriving), schema), n)
    assert read.value == 6
    assert rows(dedup.kept_rows(spark, path)) == [(1, None, "gold", t, t), (2, None, None, None, t), (3, 1, "", t, t)]
    assert context._jsc.getPersistentRDDs().size() == held
