"""An append-only changelog of aggregate updates and its current view.

A streaming aggregation in update mode emits, per micro-batch, the new value of every
key the batch changed. Those rows are written under ``batch_id=<n>`` with dynamic
partition overwrite, so a replayed batch replaces its own partition and nothing else.
The current table is, per key, the row of the highest batch id.

``compact`` writes the current table as a snapshot tagged with the last batch it
covers; later reads start from the newest snapshot and read only the batches after
it, which partition pruning skips to. Batches are never rewritten or removed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coffer.operators.merge import VersionedTable
from coffer.operators.stage import stored


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to the changelog at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def _snapshots(path: str) -> VersionedTable:
    return VersionedTable(f"{path.rstrip('/')}_compacted")


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v.batch_id").alias("batch_id"))


def _with_snapshot(spark: SparkSession, path: str, schema: str, head: Row) -> DataFrame:
    log = stored(spark, path, f"{schema}, batch_id BIGINT")
    if not head.paths:
        return log
    upto = int(head.batch.removeprefix("upto-"))
    return spark.read.parquet(*head.paths).unionByName(log.where(F.col("batch_id") > F.lit(upto)))


def current(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Per key (nulls are keys too), the values written by the latest batch; no rows before the first batch.

    ``schema`` names and types the columns that the batches hold.
    """
    return _latest(_with_snapshot(spark, path, schema, _snapshots(path).head(spark)), keys).drop("batch_id")


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> bool:
    """Snapshot the current table; False if no batch arrived since the last snapshot."""
    upto = stored(spark, path, f"{schema}, batch_id BIGINT").agg(F.max("batch_id")).first()[0]
    snaps = _snapshots(path)
    head = snaps.head(spark, f"upto-{upto}")
    if upto is None or head.merged:
        return False
    snapshot = _latest(_with_snapshot(spark, path, schema, head).where(F.col("batch_id") <= F.lit(upto)), keys)
    snaps.commit(snapshot, f"upto-{upto}", head)
    return True
