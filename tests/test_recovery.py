"""Crashes and replays: half-finished merges are ignored, replayed micro-batches change nothing."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from coffer.operators.merge import VersionedTable, merge_sums
from coffer.streaming import aggregates, changelog, dedup
from tests.conftest import rows

SCHEMA = "entry_id BIGINT, vault_id BIGINT, content STRING, booked_at TIMESTAMP, loaded_at TIMESTAMP"


def test_version_written_but_not_logged_is_ignored(spark, tmp_path):
    t = VersionedTable(str(tmp_path / "bal"))
    a = spark.createDataFrame([(1, 2)], "k BIGINT, v BIGINT")
    merge_sums(t, a, "a", "k", ["v"])
    # A merge that wrote its version and stopped before logging it.
    spark.createDataFrame([(1, 999)], "k BIGINT, v BIGINT").write.parquet(str(tmp_path / "bal" / "v000002-crashed"))
    assert rows(t.current(spark)) == [(1, 2)]
    merge_sums(t, spark.createDataFrame([(1, 3)], "k BIGINT, v BIGINT"), "b", "k", ["v"])
    assert rows(t.current(spark)) == [(1, 5)]


def test_replayed_dedup_batch_changes_nothing(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame([(1, 1, "gold", t, t), (2, 2, "euro", t, t)], SCHEMA)
    second = spark.createDataFrame([(1, 1, "gold", t, t + dt.timedelta(days=2)), (3, 3, None, t, t)], SCHEMA)
    write = dedup.deduper(str(tmp_path / "kept"))
    write(first, 0)
    write(second, 1)
    once = rows(dedup.kept_rows(spark, str(tmp_path / "kept")))
    write(second, 1)
    assert rows(dedup.kept_rows(spark, str(tmp_path / "kept"))) == once
    assert [r[0] for r in once] == [1, 2, 3]


def test_replayed_changelog_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "log")
    write = changelog.batch_writer(path)
    write(spark.createDataFrame([(1, 5), (None, 1)], "vault_id BIGINT, gold BIGINT"), 0)
    write(spark.createDataFrame([(1, 7)], "vault_id BIGINT, gold BIGINT"), 1)
    once = rows(changelog.current(spark, path, ["vault_id"], "vault_id BIGINT, gold BIGINT"))
    write(spark.createDataFrame([(1, 7)], "vault_id BIGINT, gold BIGINT"), 1)
    assert rows(changelog.current(spark, path, ["vault_id"], "vault_id BIGINT, gold BIGINT")) == once == sorted([(1, 7), (None, 1)], key=repr)


def test_a_copy_of_any_age_is_dropped(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    write = dedup.deduper(str(tmp_path / "kept"))
    write(spark.createDataFrame([(1, 1, "gold", t, t)], SCHEMA), 0)
    write(spark.createDataFrame([(1, 1, "gold", t, t + dt.timedelta(days=900)), (2, 2, "x", t, t)], SCHEMA), 1)
    assert sorted(r.entry_id for r in dedup.kept_rows(spark, str(tmp_path / "kept")).collect()) == [1, 2]
    assert dedup.kept_rows(spark, str(tmp_path / "nothing yet")).count() == 0


def test_a_stream_with_a_foreign_checkpoint_is_refused(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    source, out = str(tmp_path / "in"), str(tmp_path / "balances")
    spark.createDataFrame([(1, 1, "gold", t, t)], SCHEMA).write.parquet(source)

    def run(checkpoint):
        entries = spark.readStream.schema(SCHEMA).parquet(source)
        aggregates.start_balances(entries, out, str(tmp_path / checkpoint), state_partitions=2).awaitTermination()

    run("first")
    run("first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run("second")
    assert rows(changelog.current(spark, out, ["vault_id"], aggregates.BALANCES_SCHEMA)) == [(1, 1, 0, 0)]


def test_a_changelog_without_batches_is_empty(spark, tmp_path):
    path = str(tmp_path / "none yet")
    assert changelog.current(spark, path, ["vault_id"], aggregates.BALANCES_SCHEMA).count() == 0
    assert not changelog.compact(spark, path, ["vault_id"], aggregates.BALANCES_SCHEMA)
