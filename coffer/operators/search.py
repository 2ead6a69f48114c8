"""A stored index of short texts, and the texts that best match a few words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
# Scores this close, relative to each other, differ only by rounding.
_ROUNDING = 1e-12


def words_of(text: Column | str) -> Column:
    """The words of a text in lower case: longest runs of letters, marks and digits of any script."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(notes: DataFrame, path: str, key: str = "entry_id", text: str = "content") -> None:
    """Writes the index of ``notes``, which have one row per ``key``, replacing the one at ``path``.

    ``notes`` holds every text with at least one word, ordered by key; ``words`` holds for each
    word the keys of its texts, how often it occurs and how long the text is, in buckets of
    words and ordered within, so a search reads only the row groups of its words.
    """
    found = notes.withColumn("n_words", F.size(words_of(text)).cast("bigint")).where("n_words > 0")
    found.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(f"{path}/notes")
    # A bucket goes to several tasks by key, and what is still too much for one, as with frequent words, is split again.
    columns = {"bucket": _bucket(F.col("word")), "_spread": F.pmod(F.xxhash64(key), F.lit(8))}
    filed = _postings(notes.sparkSession.read.parquet(f"{path}/notes"), key, text).withColumns(columns).hint("rebalance", "bucket", "_spread")
    filed.sortWithinPartitions("bucket", "word", key).drop("_spread").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/words")


def _postings(notes: DataFrame, key: str, text: str) -> DataFrame:
    """Each text's different words: key, word, occurs, n_words.

    A text's words are sorted and its runs of equal ones measured, so a task holds the words
    of one text at a time. Every text has a word; ``explode_outer`` only keeps Spark from
    testing that again, for which it would sort each text once more per word.
    """
    words, starts = F.col("_words"), F.col("_starts")
    first = F.filter(F.sequence(F.lit(0), F.col("n_words") - 1), lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1)))
    runs = F.transform(
        starts, lambda i, nth: F.struct(F.get(words, i).alias("word"), (F.coalesce(F.get(starts, nth + 1), F.col("n_words")) - i).cast("bigint").alias("occurs"))
    )
    sorted_words = notes.select(key, F.col("n_words").cast("int").alias("n_words"), F.sort_array(words_of(text)).alias("_words"))
    return sorted_words.withColumn("_starts", first).select(key, "n_words", F.explode_outer(runs).alias("_run")).select(key, "_run.word", "_run.occurs", "n_words")


def search(spark: SparkSession, path: str, query: str, k: int, key: str = "entry_id") -> DataFrame:
    """The ``k`` texts of the index at ``path`` that match ``query`` best, and all that tie with the last, with ``score``.

    A word counts more the fewer texts have it, more if it repeats, and less in longer texts
    (BM25 with k1 = 1.2 and b = 0.75). Texts without any of the words are not found.
    """
    words = spark.range(1).select(F.array_distinct(words_of(F.lit(query))).alias("w")).first()["w"]
    notes = spark.read.parquet(f"{path}/notes")
    size = notes.agg(F.count(F.lit(1)).alias("n"), F.avg("n_words").alias("mean")).first()
    postings = spark.read.parquet(f"{path}/words")
    buckets = [r[0] for r in spark.createDataFrame([(w,) for w in words], "word string").select(_bucket(F.col("word"))).distinct().collect()] if words else []
    hits = postings.where(F.col("bucket").isin(buckets) & F.col("word").isin(words))
    owners = {r["word"]: r["n"] for r in hits.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    mean = F.lit(size["mean"])
    part = {
        w: F.log(1 + (F.lit(size["n"]) - F.lit(n) + 0.5) / (F.lit(n) + 0.5)) * 2.2 * F.col("occurs") / (F.col("occurs") + 0.3 + 0.9 * F.col("n_words") / mean)
        for w, n in owners.items()
    }
    # One sum per word, added in the order of the query: equal texts get equal scores.
    sums = [F.coalesce(F.max(F.when(F.col("word") == w, s)), F.lit(0.0)) for w, s in part.items()]
    score = sum(sums[1:], sums[0]) if sums else F.lit(0.0)
    scored = hits.groupBy(key).agg(score.alias("score"))
    lowest = scored.orderBy(F.col("score").desc()).limit(k).agg(F.min("score")).first()[0] or 0.0
    return notes.drop("n_words").join(scored.where(F.col("score") >= F.lit(lowest * (1 - _ROUNDING))), key)
