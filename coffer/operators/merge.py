"""Stored tables kept current by merging batches into them, exactly once.

A table is cut into buckets by its key's hash. Without a transactional table format, a
merge writes the buckets that its batch touches anew and then appends one row to a commit
log: version, batch id and where each bucket now lies. Readers take the version the log
names last. A batch id already in the log is skipped, so re-running a batch after a stop
counts nothing twice; buckets written but never logged are ignored. Old versions stay
readable until removed by whoever owns the storage. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from coffer.operators.stage import stage, stored

_LOG_SCHEMA = "version BIGINT, batch STRING, paths ARRAY<STRING>"
_BUCKET = "_bucket"


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``root`` whose current contents are the version its commit log names last.

    The first merge makes ``buckets`` of them. Once they hold over ``bucket_rows`` rows each,
    the next merge doubles their number as often as needed and writes all anew, so a merge
    goes on to rewrite little more than the rows it touches however large the table gets.
    """

    root: str
    buckets: int = 16
    bucket_rows: int = 1_000_000

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/_commits"

    def _log(self, spark: SparkSession) -> DataFrame:
        return stored(spark, self.log_path, _LOG_SCHEMA)

    def head(self, spark: SparkSession, batch: str | None = None) -> Row:
        """version, batch and bucket paths of the newest commit, null before the first, and whether ``batch`` was ``merged`` before.

        The log is searched where it lies; only this row comes to the driver.
        """
        newest = F.max_by(F.struct("version", "batch", "paths"), "version").alias("newest")
        merged = F.coalesce(F.max(F.col("batch") == F.lit(batch)), F.lit(False)).alias("merged")
        return self._log(spark).agg(newest, merged).select("newest.*", "merged").first()

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The current contents, or None before the first commit."""
        return read_buckets(spark, self.head(spark).paths)

    def commit(self, df: DataFrame, batch: str, head: Row) -> None:
        """Write ``df`` whole as the version after ``head``, which the caller has read and found without ``batch``."""
        path = self._new_path(head)
        df.write.mode("errorifexists").parquet(path)
        self._log_commit(df.sparkSession, batch, head, [path])

    def merge(self, rows: DataFrame, batch: str, key: str, combine: Callable[[DataFrame], DataFrame]) -> bool:
        """Merge ``rows`` into the buckets that hold their keys; ``combine`` leaves one row for each key.

        Returns False (and changes nothing) if ``batch`` was merged before.
        """
        spark = rows.sparkSession
        head = self.head(spark, batch)
        if head.merged:
            return False
        paths = list(head.paths or [None] * self.buckets)
        stored_rows = read_buckets(spark, paths)
        count = len(paths)
        if stored_rows is not None:
            held = stored_rows.count()
            while held > count * self.bucket_rows:
                count *= 2
        grown = count > len(paths)
        if grown:
            paths = [None] * count
        bucket = F.pmod(F.xxhash64(key), F.lit(len(paths))).cast("int")
        incoming, earlier = combine(rows).withColumn(_BUCKET, bucket), stored_rows
        whole = grown or stored_rows is None
        if not whole:
            # Stored, since it is read twice: for the buckets it touches and for its rows.
            incoming = stage(incoming, "merge")
            touched = [r[0] for r in incoming.select(_BUCKET).distinct().collect()]
            earlier = read_buckets(spark, [paths[b] for b in touched])
        merged = incoming
        if earlier is not None:
            # At most two rows share a key, so rows are dealt out by it first and combined once, not before and after a shuffle.
            both = incoming.drop(_BUCKET).unionByName(earlier).repartition(key)
            merged = combine(both).withColumn(_BUCKET, bucket)
        path = self._new_path(head)
        merged.repartition(_BUCKET).write.mode("errorifexists").partitionBy(_BUCKET).parquet(path)
        if whole:
            touched = _written_buckets(spark, path)
        for b in touched:
            paths[b] = f"{path}/{_BUCKET}={b}"
        if not any(paths):
            # A first batch without rows: an empty table with its columns.
            spark.createDataFrame([], incoming.drop(_BUCKET).schema).write.parquet(f"{path}/empty")
            paths[0] = f"{path}/empty"
        self._log_commit(spark, batch, head, paths)
        return True

    def _new_path(self, head: Row) -> str:
        return f"{self.root.rstrip('/')}/v{(head.version or 0) + 1:06d}-{uuid.uuid4().hex}"

    def _log_commit(self, spark: SparkSession, batch: str, head: Row, paths: list[str | None]) -> None:
        entry = spark.createDataFrame([((head.version or 0) + 1, batch, paths)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)


def _written_buckets(spark: SparkSession, path: str) -> set[int]:
    """The buckets that a merge has written under ``path``, by the names of their folders."""
    files = spark.read.schema(f"{_BUCKET} INT").parquet(path).inputFiles()
    return {int(f.rsplit("/", 2)[1].removeprefix(f"{_BUCKET}=")) for f in files}


def read_buckets(spark: SparkSession, paths: Sequence[str | None] | None) -> DataFrame | None:
    """The rows of the buckets that exist, or None if none does."""
    found = [p for p in paths or [] if p]
    return spark.read.parquet(*found) if found else None


def merge_sums(table: VersionedTable, batch_df: DataFrame, batch: str, key: str, measures: Sequence[str]) -> bool:
    """Add ``batch_df``'s per-key sums of ``measures`` into the table: update existing keys, insert new ones.

    Null is one key. Returns False (and changes nothing) if ``batch`` was merged before.
    """
    return table.merge(batch_df, batch, key, lambda rows: rows.groupBy(key).agg(*[F.sum(m).alias(m) for m in measures]))


def latest_record(df: DataFrame, key: str, stamp: str, tie_break: Sequence[str]) -> DataFrame:
    """One row per key: the latest ``stamp``; ties go to the smallest ``tie_break`` values, nulls last.

    ``min`` over a struct whose first field is the negated stamp is associative,
    commutative and idempotent, so the result does not depend on merge order or
    batching, and merging a record twice changes nothing.
    """
    parts = [(-F.unix_micros(stamp)).alias("_neg")]
    for c in tie_break:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    others = [c for c in df.columns if c != key and c not in tie_break]
    parts += [F.col(c).alias(c) for c in others if c != stamp] + [F.col(stamp)]
    best = df.groupBy(key).agg(F.min(F.struct(*parts)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key])


def merge_latest(table: VersionedTable, batch_df: DataFrame, batch: str, key: str, stamp: str, tie_break: Sequence[str]) -> bool:
    """Merge records so that, per key, the latest ``stamp`` wins; an older record never replaces a newer one."""
    return table.merge(batch_df, batch, key, lambda rows: latest_record(rows, key, stamp, tie_break))
