"""Streaming ingest of delimited ledger or master files as they land in a watched folder.

The file source records which files each micro-batch read in its checkpoint, so a
restart resumes with the files not yet processed. Each batch validates its files'
records and writes valid and bad rows partitioned by source file with dynamic
partition overwrite, so a replayed batch rewrites the same files' rows. A batch takes all
files that have landed, up to a total size, so a backlog of many small files takes few batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coffer.plans.files import load_files
from coffer.sources import delimited

def loader(kind: str, table: str, quarantine: str, sep: str = ",") -> Callable[[DataFrame, int], None]:
    def load(files: DataFrame, batch_id: int) -> None:
        load_files(delimited.number_lines(files), kind, table, quarantine, sep)

    return load


def start_file_ingest(
    spark: SparkSession,
    watched: str,
    kind: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    bytes_per_batch: int = 4_000_000_000,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest each ``kind`` file landing in ``watched`` into ``table`` and ``quarantine``.

    A batch holds whole files, at least one, and otherwise stays within ``bytes_per_batch``.
    """
    files = delimited.file_lines(
        spark.readStream.format("text")
        .schema("value STRING")
        .option("lineSep", "\n")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .load(watched)
    )
    return (
        files.writeStream.foreachBatch(loader(kind, table, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
