"""Streaming per-vault balances and hourly inflow by booking time.

Both are stateful aggregations in update mode: Spark keeps the running sums per key
in its state store, checkpointed with the source offsets, so a restart resumes from
the last committed batch without repeating or missing rows. Each batch's changed keys
go to a changelog (see ``changelog``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coffer.functions.text import COINS, coin_columns
from coffer.session import RECOMMENDED_CONF
from coffer.streaming.changelog import batch_writer
from coffer.streaming.owner import owned

# Columns of the two changelogs.
BALANCES_SCHEMA = "vault_id BIGINT, gold BIGINT, silver BIGINT, euro BIGINT"
HOURLY_SCHEMA = "vault_id BIGINT, hour TIMESTAMP, entries BIGINT, gold BIGINT, silver BIGINT, euro BIGINT"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _start(agg: DataFrame, out_path: str, checkpoint: str, trigger: dict | None, name: str | None, state_partitions: int | None) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(owned(out_path, batch_writer(out_path))).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return start_with_partitions(writer, agg.sparkSession, state_partitions)


def start_with_partitions(writer, spark, state_partitions: int | None) -> StreamingQuery:
    """Start a stream whose state lies in RocksDB, off the heap, split into ``state_partitions`` partitions.

    A stateful query takes its kind of store, and its number of state partitions from
    ``spark.sql.shuffle.partitions``, when it first starts and keeps both in its
    checkpoint; adaptive execution does not resize it. The settings are changed only
    while the query starts (the query copies the session then) and restored after.
    """
    wanted = {_STATE_STORE: RECOMMENDED_CONF[_STATE_STORE]}
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def running_balances(entries: DataFrame) -> DataFrame:
    """Streaming sums of gold, silver and euro per vault id (null is one group)."""
    counted = entries.select("vault_id", *coin_columns("content"))
    return counted.groupBy("vault_id").agg(*[F.sum(c).alias(c) for c in COINS])


def start_balances(
    entries: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-vault balances current in the changelog at ``out_path``."""
    return _start(running_balances(entries), out_path, checkpoint, trigger, name, state_partitions)


def hourly_flow(entries: DataFrame) -> DataFrame:
    """Streaming per vault and UTC booking hour: entries and coins.

    There is no watermark, so a row updates its hour however late it arrives; the state
    holds one row per vault and hour with entries. Hour windows are aligned to the epoch,
    so they are UTC hours.
    """
    counted = entries.select(
        "vault_id", F.window("booked_at", "1 hour").alias("w"), *coin_columns("content")
    )
    agg = counted.groupBy("vault_id", "w").agg(F.count(F.lit(1)).alias("entries"), *[F.sum(c).alias(c) for c in COINS])
    return agg.select("vault_id", F.col("w.start").alias("hour"), "entries", *COINS)


# Entries and coins per vault and UTC booking hour over a whole ledger table.
HOURLY_FLOW_SQL = """
SELECT vault_id, to_timestamp(hour_s) AS hour, count(*) AS entries,
       CAST(sum(coalesce((length(content) - length(replace(content, 'gold', ''))) // 4, 0)) AS BIGINT) AS gold,
       CAST(sum(coalesce((length(content) - length(replace(content, 'silver', ''))) // 6, 0)) AS BIGINT) AS silver,
       CAST(sum(coalesce((length(content) - length(replace(content, 'euro', ''))) // 4, 0)) AS BIGINT) AS euro
FROM (SELECT *, epoch_us(booked_at) // 3600000000 * 3600 AS hour_s FROM vault_entries) t
GROUP BY vault_id, hour_s
"""


def start_hourly_flow(
    entries: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
    name: str | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep hourly inflow current in the changelog at ``out_path``; late rows update their booking hour."""
    return _start(hourly_flow(entries), out_path, checkpoint, trigger, name, state_partitions)
