"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof for each row.

Every row is a leaf. The leaves of a part (a language, a shard) are hashed in runs of eight,
the runs' digests again in runs of eight, and so on up to the part's subroot; the subroots
are hashed the same way up to the root. The manifest stores one table row per run, with its
children's digests and a link to the run above.

A row is verified by climbing from its leaf along those links in a recursive query: each
step puts the digest found so far in its place among its siblings and hashes the run. The
leaves of one run share all runs above them, so they climb in one table row, each with its
own digest. A run high in the tree is stored once for every block of leaves below it, which
keeps a climb from sending all rows of a large part to the task of one key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coffer.operators.stage import stage, with_position

FANOUT = 8
# Leaves whose climbs may meet at one copy of a run.
BLOCK = 4096
# A run's number is its height times the first figure, plus its place and its tree's first
# leaf. The tree of subroots stands above all others, from the second figure on.
_HEIGHT = 2**56
_SUBROOTS = 40

_CLIMB = """
WITH RECURSIVE climb (run, block, above, slot, folded, siblings) AS (
  SELECT run, block, above, slot, folded, '' FROM {starts}
  UNION ALL
  SELECT c.run, c.block, n.above, n.slot,
    transform_values(c.folded, (k, d) -> sha2(array_join(transform(n.children, (x, i) -> if(i = c.slot, d, x)), ''), 256)),
    concat(c.siblings, array_join(filter(n.children, (x, i) -> i != c.slot), ''))
  FROM climb c JOIN {runs} n ON c.above = n.run AND c.block = n.block
)
SELECT run, block, folded, siblings FROM climb WHERE above IS NULL LIMIT ALL
"""


@dataclass(frozen=True)
class Manifest:
    """A stored tree. ``root`` is its digest, None without rows.

    leaves: each row as ``row``, with leaf (its digest), run, slot and block (where it hangs) and subroot.
    runs: run, block, children (their digests), above and slot (the run above and the place in it).
    """

    leaves: DataFrame
    runs: DataFrame
    root: str | None


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row's fields in order: each its length in bytes, a colon and its text, or ``-`` for null."""

    def framed(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)).cast("binary"), 256)


def _grow(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs above ``nodes``, one stored table per level, and the top node of each tree.

    A node has tree, place and size (its place among the tree's nodes of its height, and
    how many they are), height, digest, and first and last, the leaves below it.
    """
    levels = []
    tops = nodes.where("size = 1").select("tree", "digest")
    while not nodes.where("size > 1").isEmpty():
        height += 1
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.ceil(F.first("size") / FANOUT).alias("size"), F.lit(height).alias("height"),
            F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"),
            F.min("first").alias("first"), F.max("last").alias("last"),
        )
        nodes = stage(runs.withColumn("digest", F.sha2(F.array_join("children", "").cast("binary"), 256)), "manifest-level")
        levels.append(nodes)
        tops = tops.union(nodes.where("size = 1").select("tree", "digest"))
    return levels, tops


def _number(height: Column | int, tree: Column, place: Column) -> Column:
    return (F.lit(height) * F.lit(_HEIGHT) + tree + place).cast("bigint")


def _above(nodes: DataFrame, subroots: DataFrame, parts: int) -> DataFrame:
    """``nodes`` with the run above and the slot in it; a subroot hangs in the tree of subroots, the root nowhere."""
    inside = F.col("size") > 1
    top_run = _number(_SUBROOTS + 1, F.lit(0), F.floor(F.col("rank") / FANOUT))
    run = _number(F.col("height") + 1, F.col("tree"), F.floor(F.col("place") / FANOUT))
    return nodes.join(subroots, "tree").withColumns({
        "above": F.when(inside, run).when(F.lit(parts > 1), top_run),
        "slot": (F.when(inside, F.col("place")).otherwise(F.col("rank")) % FANOUT).cast("int"),
    })


def build_manifest(rows: DataFrame, leaf: str, part: str, key: str) -> Manifest:
    """The manifest of ``rows``, whose column ``leaf`` holds their digests.

    Parts follow each other in the order of ``part``, their rows in that of ``key``, null
    first; rows with the same key are ordered by digest, so any order of the input gives the
    same tree. Repeated rows are leaves of their own. Other columns are kept and ignored. No
    rows give no root.
    """
    found = rows.select(F.struct("*").alias("row"))
    order = [F.col("row")[part].asc_nulls_first(), F.col("row")[key].asc_nulls_first(), F.col("row")[leaf]]
    # Equal rows may be a large share of all; numbered, they spread over the tasks of the sort.
    leaves = with_position(stage(stage(found, "leaves").orderBy(*order, F.monotonically_increasing_id()), "ordered-leaves"))
    extent = leaves.groupBy(F.col("row")[part].alias("part")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    extent = stage(with_position(stage(extent.orderBy("tree"), "parts")).withColumnRenamed("position", "rank"), "ranked-parts")
    parts = extent.count()
    placed = leaves.join(extent, F.col("row")[part].eqNullSafe(F.col("part"))).select(
        "row", "tree", (F.col("position") - F.col("tree")).alias("place"), "size", F.lit(0).alias("height"),
        F.col("row")[leaf].alias("digest"), F.col("position").alias("first"), F.col("position").alias("last"),
    )
    levels, tops = _grow(placed, 0)
    subroots = stage(tops.withColumnRenamed("digest", "subroot").join(extent.select("tree", "rank", F.col("size").alias("rows")), "tree"), "subroots")
    upper, root = _grow(
        subroots.select(
            F.lit(0).cast("bigint").alias("tree"), F.col("rank").alias("place"), F.lit(parts).cast("bigint").alias("size"),
            F.col("subroot").alias("digest"), F.col("tree").alias("first"), (F.col("tree") + F.col("rows") - 1).alias("last"),
        ), _SUBROOTS,
    )
    columns = [_number(F.col("height"), F.col("tree"), F.col("place")).alias("run"), "above", "slot", "children", "first", "last"]
    linked = [_above(level, subroots, parts).select(columns) for level in levels]
    run = _number(F.col("height") + 1, F.col("tree"), F.floor(F.col("place") / FANOUT))
    for level in upper:
        linked.append(level.withColumns({"above": F.when(F.col("size") > 1, run), "slot": (F.col("place") % FANOUT).cast("int")}).select(columns))
    spark = rows.sparkSession
    runs = spark.createDataFrame([], "run bigint, above bigint, slot int, children array<string>, first bigint, last bigint")
    for level in linked:
        runs = runs.union(level)
    blocks = F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))).alias("block")
    top = root.first()
    return Manifest(
        _above(placed, subroots, parts).select(
            "row", F.col("digest").alias("leaf"), F.col("above").alias("run"), "slot", F.floor(F.col("first") / BLOCK).alias("block"), "subroot"
        ),
        stage(runs.select("run", blocks, "above", "slot", "children"), "manifest"),
        top and top["digest"],
    )


def verify(manifest: Manifest, found: str) -> DataFrame:
    """Every row with its proof, and whether the digest in its column ``found`` still leads to the root.

    Columns: row, leaf, subroot, siblings (the digests of the proof, from the leaf's own run
    up to the root's, joined), folded_root and verified. A null digest never verifies.
    """
    spark = manifest.leaves.sparkSession
    leaves = manifest.leaves.withColumn("found", F.coalesce(F.col("row")[found], F.lit("")))
    members = leaves.where("run is not null").groupBy("run", "block").agg(F.map_from_entries(F.collect_list(F.struct("slot", "found"))).alias("found"))
    starts = members.join(manifest.runs, ["run", "block"]).select(
        "run", "block", "above", "slot",
        F.expr("transform_values(found, (s, d) -> sha2(array_join(transform(children, (x, i) -> if(i = s, d, x)), ''), 256))").alias("folded"),
    )
    climbed = spark.sql(_CLIMB, starts=stage(starts, "climb-starts"), runs=manifest.runs)
    own = manifest.runs.select("run", "block", "children")
    proofs = leaves.join(climbed.join(own, ["run", "block"]), ["run", "block"], "left")
    beside = F.expr("array_join(filter(children, (x, i) -> i != slot), '')")
    folded = F.coalesce(F.col("folded")[F.col("slot")], F.col("found"))
    return proofs.select(
        "row", "leaf", "subroot", F.coalesce(F.concat(beside, "siblings"), F.lit("")).alias("siblings"),
        folded.alias("folded_root"), (folded == F.lit(manifest.root)).alias("verified"),
    )
