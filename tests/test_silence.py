"""Alerts for silent vaults while a stream runs, over restarts and replayed batches."""

import datetime as dt

from coffer.operators.merge import VersionedTable
from coffer.streaming import silence
from tests.conftest import rows

DAY = dt.datetime(2026, 1, 1)


def at(days):
    return DAY + dt.timedelta(days=days)


def test_alerts_follow_the_arrivals(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "alerts")
    arrivals = VersionedTable(str(tmp_path / "arrivals"), 2)
    source.mkdir()
    # Vault and day of each arrival. Vault 1 pauses twice, vault 2 for exactly the limit, vault 3 for good.
    batches = [[(1, 0), (2, 0), (3, 1), (None, 2)], [(2, 10), (None, 10.5)], [(None, 11.5)], [(1, 12), (2, 20), (1, 23)], [(None, 60)]]
    wanted = [
        set(), {(1, 0, None)}, {(1, 0, None), (3, 1, None)}, {(1, 0, 12), (3, 1, None), (1, 12, 23)},
        {(1, 0, 12), (3, 1, None), (1, 12, 23), (1, 23, None), (2, 20, None)},
    ]
    schema = "vault_id bigint, loaded_at timestamp"
    for n, batch in enumerate(batches):
        spark.createDataFrame([(v, at(d)) for v, d in batch], schema).coalesce(1).write.mode("append").parquet(str(source))
        stream = spark.readStream.schema(schema).parquet(str(source))
        silence.start_alerts(stream, out, arrivals, str(tmp_path / "checkpoint"), days=10).awaitTermination()
        found = silence.current_alerts(spark, out)
        assert rows(found.select("vault_id", "last_loaded_at", "resumed_at")) == rows(
            spark.createDataFrame([(v, at(t), None if r is None else at(r)) for v, t, r in wanted[n]], "v bigint, t timestamp, r timestamp")
        )
    assert all(r.alert_at - r.last_loaded_at == dt.timedelta(days=10) for r in found.collect())
    silence.alerter(out, arrivals, 10)(spark.createDataFrame([(1, at(60))], schema), 4)
    assert rows(silence.current_alerts(spark, out)) == rows(found)
