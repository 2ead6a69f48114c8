"""Materialize an intermediate once, as a Parquet table in the shared folder.

Plans that read an aggregate more than once (a maximum and then the rows equal to
it, totals and then their ranks) would otherwise recompute it, and with it the scan
of the ledger, once per reader: Spark does not reuse an exchange across a scalar
subquery and its main query, nor across branches whose columns were pruned
differently. Writing the aggregate once cuts the lineage as well, so a lost
executor costs a re-read of the table rather than a rescan of the ledger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coffer.session import fresh_dir


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` computed once, written under a fresh path in the shared folder and read back.

    Unlike ``Dataset.checkpoint``, which computes its input once to count it and again
    to save it, the write computes it once; readers then prune its columns.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def with_position(df: DataFrame) -> DataFrame:
    """``df`` with ``position``: each row's number, from 0, in the order in which its table was written.

    Spark reads a table's files by size, so a sorted table does not come back in order. The
    files' names hold the number of the task that wrote them, and so the order. Rows that
    are not read from files are stored first.
    """
    place = [F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        placed = df.select("*", *place)
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        placed = stage(df, "in-order").select("*", *place)
    task = F.regexp_extract("_file", r"^part-(\d+)", 1)
    earlier = Window.orderBy(F.length(task), task, F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("_file").agg((F.max("_row") + 1).alias("rows"))
    # One small row per file; stored, its size is known and the join needs no shuffle of ``df``.
    starts = stage(files.select(F.col("_file").alias("_of"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start")), "file-starts")
    joined = placed.join(starts, F.col("_file") == F.col("_of"))
    return joined.withColumn("position", F.col("_start") + F.col("_row")).drop("_file", "_row", "_of", "_start")


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing has been written there yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
