"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.runs import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Names each node's component by the smallest node in it.

    ``edges`` has bigint columns ``left`` and ``right``; direction, repeats, loops and
    nulls don't matter. Returns ``node``, ``component`` for every node with an edge to
    another node, and no rows for an empty table.

    Each pass lets every node follow its first neighbour and merges the edges
    accordingly, until none are left. Passes order nodes by value, which folds a star
    around its smallest node at once, and by a hash in turn, which halves long chains.
    Nothing but a count of the remaining edges reaches the driver.
    """
    edges = materialise(
        edges.select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right"))
        .where("left < right")
        .distinct()
    )
    passes = []
    while not edges.isEmpty():
        order = F.lit(0) if len(passes) % 2 == 0 else F.xxhash64("other", F.lit(len(passes)))
        both = edges.select(F.explode(F.array(
            F.struct(F.col("left").alias("node"), F.col("right").alias("other")),
            F.struct(F.col("right").alias("node"), F.col("left").alias("other")),
            F.struct(F.col("left").alias("node"), F.col("left").alias("other")),
            F.struct(F.col("right").alias("node"), F.col("right").alias("other")),
        )).alias("e")).select("e.*")
        follows = materialise(
            both.groupBy("node").agg(F.min(F.struct(order.alias("rank"), "other"))["other"].alias("next"))
        )
        passes.append(follows)
        edges = materialise(
            edges.join(follows.select(F.col("node").alias("left"), F.col("next").alias("a")), "left")
            .join(follows.select(F.col("node").alias("right"), F.col("next").alias("b")), "right")
            .where("a <> b")
            .select(F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right"))
            .distinct()
        )
    if not passes:
        return edges.select(F.col("left").alias("node"), F.col("left").alias("component"))
    found = passes.pop()
    while passes:
        later = found.select(F.col("node").alias("next"), F.col("next").alias("end"))
        found = (
            passes.pop().join(later, "next", "left")
            .select("node", F.coalesce("end", "next").alias("next"))
        )
    found = materialise(found)
    names = materialise(found.groupBy("next").agg(F.min("node").alias("component")))
    return found.join(names, "next").select("node", "component")
