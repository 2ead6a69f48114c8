"""Streaming location leaders: location totals merged per micro-batch, leaders read from them.

Each batch is summed per vault, joined to the static master (one row per vault and
master record; null and unknown ids drop out), summed per location and merged into a
stored totals table under the batch id, so a replayed batch is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coffer.functions.text import COINS
from coffer.operators import balances, enrich, ranking
from coffer.operators.merge import VersionedTable, merge_sums
from coffer.streaming.owner import owned


def merger(master: DataFrame, table: VersionedTable) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, batch_id: int) -> None:
        per_vault = balances.vault_balances(batch)
        per_loc = enrich.totals_by(enrich.join_master(per_vault, master, fields=("location",)), "location")
        merge_sums(table, per_loc, f"batch-{batch_id}", "location", COINS)

    return merge


def start_location_totals(entries: DataFrame, master: DataFrame, table: VersionedTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-location coin totals current in ``table`` as ledger rows arrive."""
    return (
        entries.select("vault_id", "content")
        .writeStream.foreachBatch(owned(table.root, merger(master.select("vault_id", "location"), table)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_leaders(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """For each coin, the location(s) with the largest total: coin, location, total."""
    totals = table.current(spark)
    if totals is None:
        return spark.createDataFrame([], "coin STRING, location STRING, total BIGINT")
    long = ranking.unpivot_coins(totals, ["location"])
    maxima = long.groupBy("coin").agg(F.max("total").alias("_m"))
    return long.join(F.broadcast(maxima), "coin").where(F.col("total") == F.col("_m")).select("coin", "location", "total")
