"""Connected components of large graphs whose node ids are random numbers, such as hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a long, b long); loops are isolated nodes.

    Each round points every node to the smallest id next to it and contracts the graph along these
    pointers. As ids are random, the graph shrinks geometrically, whatever its shape. Every round is
    written to the shared folder, so lineage stays short and a lost executor repeats little.
    """
    left = materialize(edges.select("a", "b").distinct())
    rounds = []
    while True:
        both = left.union(left.select("b", "a"))
        pointers = materialize(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")))
        rounds.append(pointers)
        left = materialize(
            left.join(pointers.withColumnsRenamed({"to": "x"}), "a")
            .join(pointers.withColumnsRenamed({"a": "b", "to": "y"}), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if left.isEmpty():
            break
    found = rounds.pop().select(F.col("a").alias("node"), F.col("to").alias("component"))
    while rounds:
        found = rounds.pop().join(found.withColumnRenamed("node", "to"), "to", "left").select(
            F.col("a").alias("node"), F.coalesce("component", "to").alias("component"))
    return found
