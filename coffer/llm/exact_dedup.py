"""Exact deduplication with an extendible-hash index kept on shared files.

Texts are equal when they are the same bytes after white space is deleted. The index
holds one entry per distinct text:

1. The texts are counted by the leading bits of their hash. From these counts the directory
   is made, which maps the leading bits to buckets: a bucket that would hold more texts than
   its capacity is split by one more bit, which doubles the directory when the bucket was as
   deep as the directory; other buckets are left as they are.
2. One owner task per bucket, that is per range of hashes, gets its texts, puts those of
   the same bytes together and chains different ones of equal hash. It writes the bucket's file.
3. Documents look their text up in the bucket that the directory names for their hash.

A text copied a billion times cannot be split by its hash. Where one value of the leading
bits holds a good part of a bucket by itself, its copies are combined where they lie before
they are sent to the owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coffer.llm.text import text_or_empty, without_space
from coffer.operators.stage import stage
from coffer.session import fresh_dir

# Entries an index bucket may hold before it is split, and the most leading hash bits the
# directory may use. A larger index gets larger buckets, so the directory stays bounded.
BUCKET_CAPACITY = 5_000
MAX_DEPTH = 12


def _shifted(chars: Column) -> Column:
    """A text's length, moved above every 64-bit id."""
    return chars.cast("decimal(10,0)") * F.lit(str(2**64)).cast("decimal(20,0)")


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def split_buckets(slots: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The directory: for each value of the leading ``max_depth`` bits, its bucket's number.

    ``slots`` counts the entries by those bits. Starting from one bucket for everything,
    each overfull bucket is split in two by its next bit.
    """
    directory = [0] * 2**max_depth
    buckets = 0
    todo = [(0, 2**max_depth)]
    while todo:
        low, high = todo.pop()
        if high - low > 1 and sum(slots.get(s, 0) for s in range(low, high)) > capacity:
            middle = (low + high) // 2
            todo += [(middle, high), (low, middle)]
        else:
            directory[low:high] = [buckets] * (high - low)
            buckets += 1
    return directory


def _bucket(directory: list[int], key: str = "key") -> Column:
    return F.get(F.lit(directory), _slot(F.col(key)))


def build_index(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per distinct text: bucket, key, link, text_sha256, keep_id, group_size.

    ``keep_id`` is the document with the most code points in its original text, then the
    smallest id, a null id last; ``link`` numbers the texts that share a key. The rows are stored as one
    folder per bucket in the session's shared folder. No documents give no rows.
    """
    return _indexed(docs, text, doc_id)[0]


def _indexed(docs: DataFrame, text: str, doc_id: str) -> tuple[DataFrame, list[int]]:
    """The index, and the directory that names each text's bucket."""
    spark = docs.sparkSession
    norm = without_space(text)
    chars = F.char_length(text_or_empty(text))
    # Longest text first, then smallest id, as one number: both fit a fixed-width buffer,
    # so the grouping aggregates by hash instead of sorting whole texts.
    no_id = F.lit(str(2**63)).cast("decimal(20,0)")
    preference = (_shifted(chars) - F.coalesce(F.col(doc_id).cast("decimal(20,0)"), no_id)).cast("decimal(38,0)")
    slots = {r["slot"]: r["n"] for r in docs.groupBy(_slot(F.xxhash64(norm)).alias("slot")).agg(F.count(F.lit(1)).alias("n")).collect()}
    capacity = max(BUCKET_CAPACITY, 4 * sum(slots.values()) // 2**MAX_DEPTH)
    directory = split_buckets(slots, capacity)
    texts = docs.select(norm.alias("norm"), F.xxhash64(norm).alias("key"), chars.alias("chars"), preference.alias("preference"), F.lit(1).cast("bigint").alias("group_size"))
    texts = texts.withColumn("bucket", _bucket(directory))

    def joined(rows: DataFrame) -> DataFrame:
        sums = [F.sum("group_size").alias("group_size"), F.max("chars").alias("chars"), F.max("preference").alias("preference")]
        return rows.groupBy("bucket", "key", "norm").agg(*sums)

    # Different texts spread evenly, so a value far above the others has copies.
    crowded = [s for s, n in slots.items() if n > capacity // 16]
    if crowded:
        hot = F.array_contains(F.lit(crowded), _slot(F.col("key")))
        texts = texts.where(~hot).unionByName(joined(texts.where(hot)))
    owned = joined(texts.repartition(max(directory) + 1, "bucket"))
    keep_id = _shifted(F.col("chars")) - F.col("preference")
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    chained = owned.select(
        "bucket", "key", F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"),
        F.when(keep_id < no_id, keep_id).cast("bigint").alias("keep_id"), "group_size",
    ).withColumn("link", F.row_number().over(chain))
    path = fresh_dir(spark, "text-index")
    chained.write.partitionBy("bucket").parquet(path)
    return spark.read.schema(chained.schema).parquet(path), directory


def duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For every document, dropped ones too: doc_id, keep_id, group_size, kept, text_sha256.

    A null text counts as empty, and empty or blank texts are equal to each other. Rows
    that repeat both an id and a text are all in the group's size and share one verdict.
    Other columns are ignored. The documents of a hot text meet its one entry in a plain
    equi-join, which adaptive execution splits.
    """
    norm = without_space(text)
    index, directory = _indexed(docs, text, doc_id)
    probes = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(norm).alias("key"), F.sha2(norm.cast("binary"), 256).alias("text_sha256")
    )
    return probes.withColumn("bucket", _bucket(directory)).join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def deduplicated(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that stay, one full row per distinct text, with the columns of ``docs``.

    The rows are found by id, hash and digest, so each task gets its even share of the
    texts whatever the sizes of the groups.
    """
    norm = without_space(text)
    known = F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("keep")
    index, directory = _indexed(docs, text, doc_id)
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("keep"),
        F.xxhash64(norm).alias("key"), F.sha2(norm.cast("binary"), 256).alias("text_sha256"),
    )
    same = Window.partitionBy("keep", "key", "text_sha256").orderBy("key")
    places = ["bucket", "key", "text_sha256"]
    found = rows.withColumn("bucket", _bucket(directory)).join(index.select(known, *places), ["keep", *places])
    return found.withColumn("nth", F.row_number().over(same)).where("nth = 1").select("row.*")
