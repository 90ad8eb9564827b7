"""Connected components of an edge table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.frames import saved


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; component is one of its nodes.

    Each round moves every node to the first one among itself and its neighbours, in an
    order drawn anew, and keeps only the edges between different ones, until none is left;
    the moves are then followed back from the last round to the first. The drawn order
    makes chains shrink by a constant share a round. Minima are combined before the
    shuffle, so a node with very many edges costs one row per task.

    Rounds are saved as files: the planner's guesses of sizes would multiply with each join.
    """
    def between(a: Column, b: Column) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    moves = []
    edges = saved(edges.where("a != b").select(*between(F.col("a"), F.col("b"))).distinct(), "edges")
    while edges.take(1):
        salt = F.lit(len(moves))
        place = {c: F.struct(F.xxhash64(c, salt).alias("place"), F.col(c).alias("node")) for c in "ab"}
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(place["b"]).alias("first"))
        move = saved(first.select(F.col("a").alias("node"), F.least(place["a"], "first")["node"].alias("to")), "moves")
        moves.append(move)
        left, right = move.toDF("a", "to_a"), move.toDF("b", "to_b")
        edges = saved(edges.join(left, "a").join(right, "b").where("to_a != to_b")
                      .select(*between(F.col("to_a"), F.col("to_b"))).distinct(), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[-1].toDF("node", "component")
    for move in reversed(moves[:-1]):
        found = saved(move.join(found.toDF("to", "_end"), "to", "left")
                      .select("node", F.coalesce("_end", "to").alias("component")), "moves")
    return found
