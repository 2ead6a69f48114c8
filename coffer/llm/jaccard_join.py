"""Near-duplicates by the exact Jaccard similarity of their word n-grams.

N-grams have one global order, by their hash, that is cut into fragments of equal width.
What two documents share is counted in each fragment apart and summed per pair, so no task
needs a whole long document. Which pairs are worth counting is found first:

1. Documents with equal n-gram sets are one class from here on.
2. In the first fragments, each class's n-grams that no other class has are counted. A class
   with more of them than two similar sets may differ by has no partner and leaves. Most do.
3. In two similar sets, ordered by how many classes have an n-gram, rarest first, the first
   few n-grams already share one. Classes meet at those, and the places of the shared n-gram
   bound what the pair can still have in common.
4. First each class is compared with one hub at each such n-gram: the class with the fewest
   rarer n-grams, in a group of edited copies the one closest to what all were made from.
   This connects a large group without comparing all its pairs. Then all pairs that meet and
   are not connected yet are compared, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coffer.llm.components import components
from coffer.llm.text import text_or_empty
from coffer.llm.worker import claim
from coffer.operators.stage import stage

# The global order is cut into two to this power fragments, at the hash's leading bits.
FRAGMENT_BITS = 2
# The part of the order in which unshared n-grams are looked for first, in sixteenths: more than two similar sets may differ by.
_FIRST = 5
# Keys are looked for in a map of two to this power bits before rows are moved to them.
_MAP_BITS = 24


def ngram_set(text: bytes, length: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams; fewer words than that are one n-gram, no words none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    width = min(length, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-width])).tolist()
    stops = (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(line[a:b]) for a, b in zip(starts, stops)), np.uint64, len(starts))).view(np.int64)


def _fragment(gram: Column) -> Column:
    return F.shiftrightunsigned(gram, 64 - FRAGMENT_BITS).cast("int")


def _sets(docs: DataFrame, length: int, sixteenths: int) -> DataFrame:
    """doc_id, text_key, set_key (a digest of the whole set), size, and grams: those in so many sixteenths of the order."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        claim()
        for batch in batches:
            found = [ngram_set(t.as_py(), length) for t in batch.column(2)]
            # They are sorted as unsigned numbers.
            kept = [g[: np.searchsorted(g.view(np.uint64) >> np.uint64(60), sixteenths)] for g in found]
            ends = np.cumsum([0] + [len(g) for g in kept])
            keys = np.array([xxhash.xxh64_intdigest(g.tobytes()) for g in found], np.uint64).view(np.int64)
            grams = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *kept])))
            sizes = pa.array([len(g) for g in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(keys), sizes, grams], ["doc_id", "text_key", "set_key", "size", "grams"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(
        compute, "doc_id bigint, text_key bigint, set_key bigint, size bigint, grams array<bigint>"
    )


def _needed(size: str, percent: int) -> Column:
    """How many n-grams a set of this size shares with any similar one, at least."""
    return F.ceil(F.col(size) * percent / 100)


def _with_partners(classes: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """The classes without those that have too many n-grams to themselves, as far as ``heads`` shows them."""
    owners = heads.select("set_key", F.explode("grams").alias("gram")).groupBy("gram").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
    alone = owners.where("set_key = other").groupBy("set_key").agg(F.count(F.lit(1)).alias("alone"))
    few = F.coalesce("alone", F.lit(0)) <= F.col("size") - _needed("size", percent)
    return classes.where("size > 0").join(alone, "set_key", "left").where(few)


def _likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose 64-bit ``key`` is not the one of a row in ``wanted``.

    One bit of a map stands for many keys, so the rows still need a join, but few are moved
    for it. The map has at most 2^18 rows however many keys there are.
    """

    def place(column: str) -> tuple[Column, Column]:
        bits = F.col(column).bitwiseAND(2**_MAP_BITS - 1)
        return F.shiftright(bits, 6), F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")

    (word, bit), (key_word, key_bit) = place(wanted.columns[0]), place(key)
    known = wanted.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return rows.join(F.broadcast(known), (key_word == F.col("_word")) & (key_bit.bitwiseAND(F.col("_bits")) != 0)).select(*rows.columns)


def _meeting_points(sets: DataFrame, percent: int) -> DataFrame:
    """gram, set_key, size, rest: the rarest n-grams of each set, as many as have to hold one that a similar set shares.

    ``rest`` is how many n-grams of the set come from this one on.
    """
    single = sets.select("set_key", "size", F.explode("grams").alias("gram"))
    counts = single.groupBy("gram").agg(F.count(F.lit(1)).alias("owners"))
    place = F.row_number().over(Window.partitionBy("set_key").orderBy("owners", "gram"))
    placed = single.join(counts, "gram").withColumn("rest", F.col("size") - place + 1)
    return placed.where((F.col("rest") >= _needed("size", percent)) & (F.col("owners") > 1)).select("gram", "set_key", "size", "rest")


def _enough(a: str, b: str, percent: int) -> Column:
    """Whether two sets that first meet at an n-gram may share enough: all before it is unshared, so the rests bound it."""
    rest = F.least(F.col(f"{a}.rest"), F.col(f"{b}.rest"))
    return rest * (100 + percent) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * percent


def _pairs(met: DataFrame) -> DataFrame:
    """The distinct pairs a, b of the rows x and y, with their sizes' total."""
    a, b = F.col("x.set_key"), F.col("y.set_key")
    return stage(met.select(a.alias("a"), b.alias("b"), (F.col("x.size") + F.col("y.size")).alias("total")).distinct(), "set-pairs")


def _similar(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose sets are similar: partial overlaps by fragment, summed."""
    left = segments.select(F.col("set_key").alias("a"), "fragment", F.col("grams").alias("left"))
    right = segments.select(F.col("set_key").alias("b"), "fragment", F.col("grams").alias("right"))
    left, right = _likely(left, "a", pairs.select("a")), _likely(right, "b", pairs.select("b"))
    shared = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "total", F.size(F.array_intersect("left", "right")).alias("shared"))
    summed = shared.groupBy("a", "b", "total").agg(F.sum("shared").alias("shared"))
    return summed.where(F.col("shared") * (100 + percent) >= F.col("total") * percent).select("a", "b")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b between the ``set_key`` of similar sets that connect exactly those which chains of similar sets connect."""
    points = stage(_meeting_points(sets, percent), "meeting-points")
    numbers = F.sequence(F.lit(0), F.lit(2**FRAGMENT_BITS - 1))
    fragments = F.transform(numbers, lambda i: F.struct(i.alias("fragment"), F.filter("grams", lambda g: _fragment(g) == i).alias("grams")))
    segments = stage(_likely(sets, "set_key", points.select("set_key")).select("set_key", F.explode(fragments).alias("cut")).select("set_key", "cut.*").where(F.size("grams") > 0), "ngram-fragments")

    entry = F.struct("set_key", "size", "rest")
    hubs = points.groupBy("gram").agg(F.min(F.struct((F.col("size") - F.col("rest")).alias("rarer"), F.xxhash64("set_key").alias("draw"), entry.alias("x")))["x"].alias("x"))
    with_hubs = points.select("gram", entry.alias("y")).join(hubs, "gram").where((F.col("x.set_key") != F.col("y.set_key")) & _enough("x", "y", percent))
    links = stage(_similar(_pairs(with_hubs), segments, percent), "hub-links")

    # What still meets without being connected: the components at an n-gram that may hold such
    # a pair, from the one with fewer members there to the one with more.
    names = components(links).withColumnRenamed("node", "set_key")
    named = stage(points.join(names, "set_key", "left").select("gram", entry.alias("x"), F.coalesce("component", "set_key").alias("component")), "named-points")
    best = F.struct(F.count(F.lit(1)).alias("members"), F.min("x.size").alias("size"), F.max("x.rest").alias("rest"), F.first("component").alias("component"))
    at = named.groupBy("gram", "component").agg(best.alias("few")).select("gram", "few")
    fewer = (F.col("few.members") < F.col("many.members")) | (F.col("few.members") == F.col("many.members")) & (F.col("few.component") < F.col("many.component"))
    apart = at.alias("l").join(at.withColumnRenamed("few", "many").alias("r"), (F.col("l.gram") == F.col("r.gram")) & fewer & _enough("few", "many", percent))
    apart = apart.select("l.gram", F.col("few.component").alias("component"), F.col("many.component").alias("other"))
    members = named.select(F.col("gram").alias("_gram"), F.col("x").alias("y"), F.col("component").alias("_other"))
    pair = (F.col("gram") == F.col("_gram")) & (F.col("other") == F.col("_other")) & _enough("x", "y", percent)
    met = apart.join(named, ["gram", "component"]).join(members, pair)
    return links.union(_similar(_pairs(met), segments, percent))


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document's doc_id, n_shingles (its set's size) and component_id, the smallest doc_id it is linked to.

    Documents are linked when what their n-gram sets share is at least ``percent`` of what
    they have together; links chain. A text shorter than an n-gram is one n-gram. Null texts
    and texts without words have no n-grams and are linked to nothing. Rows that repeat an id
    stay, each with its own text's result; a group without any id has a null component_id.
    Other columns are ignored.
    """
    body = text_or_empty(text)
    base = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(body).alias("text_key"), body.cast("binary").alias("text"))
    heads = stage(_sets(base, length, _FIRST), "ngram-heads")
    one = F.min(F.struct("doc_id", "text_key"))
    classes = stage(heads.groupBy("set_key", "size").agg(F.min("doc_id").alias("first_id"), one.alias("one")), "ngram-classes")
    wanted = stage(_with_partners(classes, heads, percent).select(F.col("one.doc_id").alias("wanted_id"), F.col("one.text_key").alias("wanted_key")), "open-classes")
    # One document of each class that is left, read again for its whole set.
    # A semi join would be moved ahead of the bit map's filter, and with it all texts.
    same = (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("wanted_id"))
    texts = _likely(base, "text_key", wanted.select("wanted_key")).join(wanted, same)
    sets = stage(_sets(texts, length, 16).select("set_key", "size", "grams").dropDuplicates(["set_key"]), "ngram-sets")
    names = components(linked_sets(sets, percent))
    named = classes.join(names, classes["set_key"] == names["node"], "left").select(
        "set_key", "first_id", F.coalesce("component", "set_key").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = stage(named.join(smallest, "component").select("set_key", "component_id"), "ngram-components")
    component = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    return heads.select("doc_id", "set_key", "size").join(result, "set_key").select("doc_id", F.col("size").alias("n_shingles"), component)
