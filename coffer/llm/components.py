"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coffer.operators.stage import stage

# Random 64-bit masks: node ids are compared after XOR with the round's mask, so no chain
# of ids is in an unlucky order every time.
_MASKS = (0, 0x5DEECE66D1CE4E5B, 0x2545F4914F6CDD1D, -0x61C8864680B583EB, 0x369DEA0F31A53F85, -0x3B5A9E21C0D7F493)


def components(edges: DataFrame) -> DataFrame:
    """node and component for every node on an edge (bigint columns a and b).

    Nodes share a component exactly when edges connect them; the component is named by
    one of its nodes. Each round renames every node to the smallest of itself and its
    neighbours and contracts the edges, which leaves fewer nodes, until no edge is left.
    Every round is written to the shared folder, so a lost executor costs one round. Edges
    from a node to itself only name the node; no edges give no rows.
    """
    spark = edges.sparkSession
    left = stage(edges.select("a", "b").distinct(), "edges")
    names = None
    turn = 0
    while names is None or not left.isEmpty():
        mask = F.lit(_MASKS[turn % len(_MASKS)]).cast("bigint")
        both = left.union(left.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("low"))
        step = stage(
            lowest.select(F.col("a").alias("old"), F.least("low", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask).alias("new")), "renamed"
        )
        if names is None:
            names = step.select(F.col("old").alias("node"), F.col("new").alias("component"))
        else:
            names = names.join(step, names["component"] == step["old"], "left").select("node", F.coalesce("new", "component").alias("component"))
        first = step.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        second = step.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        contracted = left.join(first, "a").join(second, "b").where("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        left = stage(contracted.distinct(), "edges")
        turn += 1
    return names
