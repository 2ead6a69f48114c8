"""One-pass figures about keys and values: distinct vaults and value quantiles, both estimated, and hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coffer.operators.stage import stage


def approx_distinct(df: DataFrame, key: str = "vault_id", rsd: float = 0.02, buckets: int = 64, name: str = "vaults") -> DataFrame:
    """One row: an estimate of distinct ``key`` values, plus one if a null is present.

    Keys are split by a Murmur3 hash (independent of the sketch's own xxHash64) into
    ``buckets`` disjoint sets; each set gets its own
    HyperLogLog++ sketch of relative standard deviation ``rsd``, and the estimates are
    summed. Independent sketches average out, so the sum's relative error is about
    ``rsd / sqrt(buckets)`` (0.25% by default), while each task holds only ``buckets``
    small sketches and the sketches are merged per bucket in parallel rather than in
    one task. A null key hashes to one fixed bucket, which counts it once. Sketches
    do not depend on row order or repeated rows.
    """
    bucket = F.pmod(F.hash(F.col(key)), F.lit(buckets)).alias("_bucket")
    per_bucket = (
        df.select(bucket, F.col(key))
        .groupBy("_bucket")
        .agg((F.approx_count_distinct(key, rsd) + F.max(F.col(key).isNull().cast("long"))).alias("_n"))
    )
    return per_bucket.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("double").alias(name))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 1_000) -> DataFrame:
    """One row per q: q and an approximate q-quantile of ``value`` (rank error about 1/accuracy).

    ``percentile_approx`` merges per-partition quantile summaries in one final task;
    their size grows with ``accuracy``, so it is kept at the precision needed (the
    default 1000 gives 0.1% rank error). The result is always one of the input values.
    """
    qs = [float(q) for q in qs]
    est = df.agg(F.percentile_approx(value, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias(value))
    return est.where(F.col("_v").isNotNull()).select(F.inline(pairs))


def hot_keys(df: DataFrame, key: str = "vault_id", share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows (null keys left out), with their exact row counts.

    One pass counts the rows per key, combined before the shuffle, and is staged; the
    total is the sum of those counts.
    """
    if not 0 < share < 1:
        raise ValueError("share must lie strictly between 0 and 1")
    counts = stage(df.groupBy(key).agg(F.count(F.lit(1)).alias("entries")), "key-counts")
    total = counts.agg(F.coalesce(F.sum("entries"), F.lit(0))).scalar()
    return counts.where(F.col(key).isNotNull() & (F.col("entries") >= F.lit(share) * total))
