"""Mix sources to target weights along a curriculum, with repeats where a source is short.

Every source has a weight schedule over the training run, from 0 (start) to 1 (end),
linear between its knots. The area under the schedule is the source's weight in the whole
mix and sets its target, in words; no target exceeds a fixed multiple of what the source
has, and what that leaves over goes to the other sources by weight.

Within a source, documents queue in a fixed pseudo-random order, again and again, until
the target is met. The schedule's running area says how many of the source's words the
run has consumed by any moment; inverted, it turns a document's place in the queue into
its moment in the run. Sorting by that moment gives the training order.

Queues are summed in two levels, blocks and documents within a block, with about as many
blocks as a block has documents. A source that holds a third of all rows is so spread
over many tasks, and none holds more than the square root of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coffer.operators.stage import stage


def _source_key(source: str) -> Column:
    """A text that is never null and differs for a null source and every named one."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_targets(sources: DataFrame, share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """``sources`` (with source_size and weight) and each one's target in words.

    The targets sum to ``share`` of all words unless every source is at its limit of
    ``max_repeats`` times its size. Each pass fixes the sources above their limit and
    shares the rest among the others by weight, until none is above.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = float(total or 0) * share
    per_weight = budget / weights if weights else 0.0
    while True:
        above = F.col("weight") * F.lit(per_weight) >= limit
        fixed, free = sources.agg(F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if not free:
            break
        raised = (budget - (fixed or 0.0)) / free
        if raised <= per_weight * (1 + 1e-12):
            break
        per_weight = raised
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(per_weight)))


def _segments(knots: Column) -> Column:
    """The schedule's pieces: start, end, weight at both, and the area under it before the piece."""
    pieces = F.transform(
        F.slice(knots, 2, F.size(knots) - 1),
        lambda right, i: F.struct(
            knots[i]["at"].alias("start"), right["at"].alias("end"), knots[i]["weight"].alias("from"), right["weight"].alias("to")
        ),
    )
    return F.transform(
        pieces,
        lambda p, i: p.withField("before", F.aggregate(F.slice(pieces, F.lit(1), i), F.lit(0.0), lambda s, q: s + _area(q))),
    )


def _area(piece: Column) -> Column:
    return (piece["end"] - piece["start"]) * (piece["from"] + piece["to"]) / 2


def _moment(segments: Column, area: Column) -> Column:
    """When the running area under a schedule reaches ``area``."""
    piece = F.element_at(F.filter(segments, lambda p: (p["before"] <= area) & (_area(p) > 0)), -1)
    rest = area - piece["before"]
    slope = (piece["to"] - piece["from"]) / (piece["end"] - piece["start"])
    root = F.sqrt(F.greatest(piece["from"] * piece["from"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(piece["start"] + F.coalesce(F.try_divide(2 * rest, piece["from"] + root), F.lit(0.0)), piece["end"])


def place_documents(
    docs: DataFrame, schedules: DataFrame, size: Column, share: float = 1.5, max_repeats: float = 2.0,
    doc_id: str = "doc_id", source: str = "source",
) -> DataFrame:
    """Every document with its part in the mix: row, size, source_size, target, moments.

    ``row`` holds the document's own columns, so their names never clash with the others.
    ``schedules`` has one row per source: the source column and ``knots``, an array of
    (at, weight) that starts at 0, ends at 1 and rises strictly in ``at``. Sources without
    a schedule get weight 0 and a null source is a source of its own. ``moments`` has one
    entry per time the document is read: none, one or several, at most ``max_repeats``
    rounded up. A copy is read if its middle word lies inside the target, so a source
    misses its target by half a document at most. Documents without words cost nothing and
    follow the same rule. Rows that repeat an id are documents of their own.
    """
    sized = docs.select(
        F.struct("*").alias("row"), _source_key(source).alias("source_key"), F.xxhash64(doc_id).alias("draw"), size.alias("size")
    )
    blocks = math.isqrt(docs.count()) + 1
    block = F.pmod("draw", F.lit(blocks)).alias("block")
    sizes = stage(sized.groupBy("source_key", block).agg(F.sum("size").alias("block_size")), "mix-blocks")
    weighted = schedules.select(_source_key(source).alias("source_key"), _segments(F.col("knots")).alias("segments"))
    sources = sizes.groupBy("source_key").agg(F.sum("block_size").alias("source_size")).join(weighted, "source_key", "left")
    weight = F.coalesce(F.aggregate("segments", F.lit(0.0), lambda s, p: s + _area(p)), F.lit(0.0))
    targets = source_targets(stage(sources.withColumn("weight", weight), "mix-sources"), share, max_repeats)
    earlier = Window.partitionBy("source_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0))).join(targets, "source_key")

    ahead = Window.partitionBy("source_key", "block").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    queued = (
        sized.withColumn("block", block)
        .join(offsets, ["source_key", "block"])
        .withColumn("middle", F.col("block_start") + F.coalesce(F.sum("size").over(ahead), F.lit(0)) + F.col("size") / 2)
    )
    copies = F.transform(F.sequence(F.lit(0), F.lit(math.ceil(max_repeats))), lambda n: n * F.col("source_size") + F.col("middle"))
    taken = F.filter(copies, lambda at: at < F.col("target"))
    moments = F.transform(taken, lambda at: _moment(F.col("segments"), at / F.col("target") * F.col("weight")))
    return queued.select("row", "size", "source_size", "target", moments.alias("moments"))


def mixed(placed: DataFrame) -> DataFrame:
    """The mix itself: documents in training order, each as often as it is read, with its own columns."""
    return placed.select("row", F.explode("moments").alias("moment")).orderBy("moment").select("row.*")


def cyclic_schedules(docs: DataFrame, shapes: list[list[tuple[float, float]]], source: str = "source") -> DataFrame:
    """A schedule for every source of ``docs``: the sources by code point, null last, take the shapes in turn."""
    names = docs.select(source).distinct()
    turn = (F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1) % len(shapes)
    knots = F.array(*[
        F.array(*[F.struct(F.lit(float(at)).alias("at"), F.lit(float(w)).alias("weight")) for at, w in shape]) for shape in shapes
    ])
    return names.select(source, F.get(knots, turn).alias("knots"))
