"""Streaming deduplication of ledger deliveries: the first arrival of each entry id passes once.

Per micro-batch, copies within the batch collapse to the first by arrival order
(``loaded_at``, then vault id, content and booking time, nulls first); entry ids
already kept by an earlier batch are removed, and the rest is written under
``batch_id=<n>``, in one folder per range of entry ids. Only the ranges that the batch's own
ids fall into are read, so an old entry that is sent again costs the range it lies in.
They are semi-joined with the batch's ids (the small side, which adaptive execution
broadcasts when its measured size allows), and the batch is then anti-joined with those
few seen ids, so no batch shuffles the whole kept table. A replayed batch compares only
with earlier batches and overwrites its own partition, so it neither loses nor
repeats rows. A copy is dropped however long after the first delivery it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coffer.operators.balances import first_per_entry
from coffer.operators.stage import stored
from coffer.streaming.owner import owned

ARRIVAL_ORDER = ("loaded_at", "vault_id", "content", "booked_at")

# Layout of the deduplicated table: the kept row, the batch that wrote it and its range of ids.
KEPT_SCHEMA = "entry_id BIGINT, vault_id BIGINT, content STRING, booked_at TIMESTAMP, loaded_at TIMESTAMP, batch_id BIGINT, id_range BIGINT"
IDS_PER_RANGE = 1_000_000


def deduper(path: str, ids_per_range: int = IDS_PER_RANGE) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        id_range = F.floor(F.col("entry_id") / ids_per_range)
        # Used three times below, and each use would read all arrived files anew. On disk it takes no memory from the tasks.
        batch = batch.persist(StorageLevel.DISK_ONLY)
        try:
            ranges = [r[0] for r in batch.select(id_range).distinct().collect()]
            kept = stored(batch.sparkSession, path, KEPT_SCHEMA).where((F.col("batch_id") < F.lit(batch_id)) & F.col("id_range").isin(ranges))
            seen = kept.select("entry_id").join(batch.select("entry_id"), "entry_id", "left_semi")
            fresh = first_per_entry(batch, ARRIVAL_ORDER).join(seen, "entry_id", "left_anti")
            (
                fresh.select("entry_id", "vault_id", "content", "booked_at", "loaded_at")
                .withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "id_range": id_range})
                .sortWithinPartitions("id_range", "entry_id")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id", "id_range")
                .parquet(path)
            )
        finally:
            batch.unpersist()

    return write


def start_dedup(entries: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the first arrival of every entry id to the table at ``path``."""
    return (
        entries.writeStream.foreachBatch(owned(path, deduper(path)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def kept_rows(spark, path: str) -> DataFrame:
    """The deduplicated ledger: one row per entry id, its first arrival."""
    return stored(spark, path, KEPT_SCHEMA).select("entry_id", "vault_id", "content", "booked_at", "loaded_at")
