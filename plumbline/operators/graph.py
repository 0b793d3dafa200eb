"""Iterative graph operators: reachability with hop counts and parent-chain roots.

Each step is a join of the current frontier with the edge table; the accumulated result is
checkpointed to the shared checkpoint folder every step, so lineage stays short and a lost
executor only repeats the last step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import materialize


def reachability(edges: DataFrame, scope: Sequence[str] = (), src: str = "src", dst: str = "dst",
                 max_steps: int | None = None) -> DataFrame:
    """All (src, dst) pairs joined by a path of one or more edges, with the shortest length `hops`.

    A node reaches itself only through a cycle. Breadth-first: the frontier of step k holds the
    pairs first reached with k hops; the loop ends when a step reaches nothing new.
    """
    e = edges.select(*scope, F.col(src).alias("_s"), F.col(dst).alias("_d")).distinct()
    reached = e.select(*scope, "_s", "_d", F.lit(1).alias("hops")).checkpoint(eager=True)
    frontier = reached
    step = 1
    while True:
        if max_steps is not None and step >= max_steps:
            break
        nxt = (
            frontier.select(*scope, "_s", F.col("_d").alias("_m"))
            .join(e.withColumnRenamed("_s", "_m"), [*scope, "_m"], "inner")
            .select(*scope, "_s", "_d").distinct()
            .join(reached.select(*scope, "_s", "_d"), [*scope, "_s", "_d"], "left_anti")
            .withColumn("hops", F.lit(step + 1))
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
        step += 1
    return reached.select(*scope, F.col("_s").alias(src), F.col("_d").alias(dst), F.col("hops").cast("int"))


def chain_roots(nodes: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """Follow parent links from every node to its top ancestor.

    Returns node, `root` and `depth` (parent steps). A parent that is null or names no node
    ends the chain; a chain that revisits a node gives null root and depth.
    """
    links = nodes.select(F.col(node).alias("_n"), F.col(parent).alias("_p")).distinct()
    known = links.select(F.col("_n").alias("_p"), F.lit(True).alias("_exists"))
    parents = links.join(known, "_p", "left").select(
        "_n", F.when(F.col("_exists"), F.col("_p")).alias("_p"))
    state = parents.select(
        F.col("_n").alias("_start"), F.col("_n").alias("_cur"), F.lit(0).alias("depth"),
        F.array(F.col("_n")).alias("_path"), F.lit(False).alias("_cycle"), F.col("_p").alias("_next"),
    ).checkpoint(eager=True)
    while True:
        moving = F.col("_next").isNotNull() & ~F.col("_cycle")
        if state.where(moving).isEmpty():
            break
        stepped = state.join(parents.withColumnRenamed("_n", "_next").withColumnRenamed("_p", "_after"), "_next", "left")
        state = stepped.select(
            "_start",
            F.when(moving, F.col("_next")).otherwise(F.col("_cur")).alias("_cur"),
            F.when(moving & ~F.array_contains("_path", F.col("_next")), F.col("depth") + 1)
            .otherwise(F.col("depth")).alias("depth"),
            F.when(moving, F.array_append("_path", F.col("_next"))).otherwise(F.col("_path")).alias("_path"),
            (F.col("_cycle") | (moving & F.array_contains("_path", F.col("_next")))).alias("_cycle"),
            F.when(moving, F.col("_after")).otherwise(F.col("_next")).alias("_next"),
        ).checkpoint(eager=True)
    return state.select(
        F.col("_start").alias(node),
        F.when(~F.col("_cycle"), F.col("_cur")).alias("root"),
        F.when(~F.col("_cycle"), F.col("depth")).cast("int").alias("depth"),
    )


def cyclic_groups(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) of every node on a circle; nodes that reach each other share the smallest one as component.

    First nodes that nothing leads to or that lead nowhere are peeled off, which ends the search where there are no
    circles. Then every node learns the smallest node that reaches it. Those that lead back to this node form its
    group; they are taken out and the rest is searched again.
    """
    left = materialize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    found = left.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    while True:
        left = _peeled(left)
        if left.isEmpty():
            return found
        label = _least_source(left)
        inside = materialize(left.join(label.withColumnsRenamed({"node": "a", "least": "_la"}), "a").join(
            label.withColumnsRenamed({"node": "b", "least": "_lb"}), "b").where("_la = _lb").select("a", "b", F.col("_la").alias("component")))
        group = materialize(inside.where("b = component").select(F.col("a").alias("node"), "component").distinct())
        front = group
        while not front.isEmpty():
            front = materialize(inside.join(front.select(F.col("node").alias("b")), "b").select(F.col("a").alias("node"), "component").distinct().join(
                group.select("node"), "node", "left_anti"))
            group = materialize(group.union(front))
        found = found.union(group)
        for end in ("a", "b"):
            left = left.join(group.select(F.col("node").alias(end)), end, "left_anti")
        left = materialize(left.select("a", "b"))


def _peeled(edges: DataFrame) -> DataFrame:
    """The edges between nodes that have edges in and out, until no other is left."""
    n = edges.count()
    while n:
        edges = materialize(edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").join(
            edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b"))
        before, n = n, edges.count()
        if n == before:
            break
    return edges


def _least_source(edges: DataFrame) -> DataFrame:
    """(node, least): the smallest node that reaches it, itself included."""
    label = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("least", F.col("node"))
    while True:
        come = edges.join(label.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(F.min("least").alias("_new"))
        label = materialize(label.join(come, "node", "left").select(
            "node", F.least("least", "_new").alias("least"), (F.col("_new") < F.col("least")).alias("_moved")))
        moved = not label.where("_moved").isEmpty()
        label = label.select("node", "least")
        if not moved:
            return label
