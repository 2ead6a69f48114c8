"""Alerts for keys whose rows stop arriving, reported while the silence lasts.

Rows must arrive in the order of their arrival time; a batch may hold any stretch of it. Two
tables are kept: each key's last arrival, and a changelog of alerts. A batch reports the
keys whose silence has passed the limit since the batch before, and completes the alerts of
keys that are back. Alerts are written before the arrivals, under the batch's id, so a batch
that is replayed after a stop writes the same alerts again or is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coffer.functions.time import utc_day
from coffer.operators.merge import VersionedTable
from coffer.streaming import changelog
from coffer.streaming.owner import owned

ALERTS_SCHEMA = "vault_id BIGINT, last_loaded_at TIMESTAMP, alert_at TIMESTAMP, resumed_at TIMESTAMP"


def alerter(alerts: str, arrivals: VersionedTable, days: int) -> Callable[[DataFrame, int], None]:
    write = changelog.batch_writer(alerts)
    limit = F.make_dt_interval(F.lit(days))

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        head = arrivals.head(spark, f"batch-{batch_id}")
        if head.merged:
            return
        # No silence of a day or more lies within a day, so its first and last arrival are enough.
        daily = batch.groupBy("vault_id", utc_day("loaded_at").alias("day")).agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
        seen = daily.select("vault_id", F.explode(F.array("first", "last")).alias("at"))
        known = arrivals.current(spark)
        before = None
        if known is not None:
            before = known.agg(F.max("at")).first()[0]
            seen = seen.union(known.select("vault_id", "at"))
        newest = seen.agg(F.max("at")).first()[0]
        following = F.lead("at").over(Window.partitionBy("vault_id").orderBy("at"))
        gaps = seen.where("vault_id is not null").distinct().select(
            "vault_id", F.col("at").alias("last_loaded_at"), (F.col("at") + limit).alias("alert_at"), following.alias("resumed_at")
        )
        silent = gaps.where((F.col("alert_at") < F.lit(newest)) & (F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("alert_at"))))
        if before is not None:
            silent = silent.where(F.col("resumed_at").isNotNull() | (F.col("alert_at") >= F.lit(before)))
        write(silent, batch_id)
        last = daily.groupBy("vault_id").agg(F.max("last").alias("at"))
        arrivals.merge(last, f"batch-{batch_id}", "vault_id", lambda rows: rows.groupBy("vault_id").agg(F.max("at").alias("at")))

    return watch


def start_alerts(entries: DataFrame, alerts: str, arrivals: VersionedTable, checkpoint: str, days: int = 30, trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts at ``alerts`` current: vaults without a row for more than ``days`` (at least one) times 24 hours."""
    if days < 1:
        raise ValueError("days must be at least 1")
    return (
        entries.writeStream.foreachBatch(owned(alerts, alerter(alerts, arrivals, days)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Every silence so far: vault_id, last_loaded_at, alert_at, and resumed_at, null while it lasts."""
    return changelog.current(spark, alerts, ["vault_id", "last_loaded_at"], ALERTS_SCHEMA)
