"""One stream per table: a table remembers the checkpoint whose batches it holds.

Batch ids start anew with a new checkpoint. A table that already holds batches of another
one would take new rows for replays, so a stream with a foreign checkpoint is refused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coffer.operators.stage import stored

_SCHEMA = "query_id STRING"


def claim(spark: SparkSession, path: str, query_id: str) -> None:
    """Binds the table at ``path`` to a stream's id, which its checkpoint keeps; an error if it is bound to another."""
    owner_path = f"{path.rstrip('/')}_stream"
    owner = stored(spark, owner_path, _SCHEMA).first()
    if owner is None:
        spark.createDataFrame([(query_id,)], _SCHEMA).coalesce(1).write.mode("append").parquet(owner_path)
    elif owner.query_id != query_id:
        raise ValueError(f"{path} holds the batches of another checkpoint; start its stream from that one, or write to a new table")


def owned(path: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write`` for ``foreachBatch``, after its stream has claimed ``path`` once per start."""
    claimed = []

    def checked(batch: DataFrame, batch_id: int) -> None:
        if not claimed:
            claim(batch.sparkSession, path, batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"))
            claimed.append(True)
        write(batch, batch_id)

    return checked
