"""Hash-tree manifest of a data set: one digest for all rows, one per group, and for each row the proof that it belongs.

Rows are the leaves. In each group every `fanout` consecutive nodes have a parent, whose digest is the hash of theirs,
up to one node per group; the groups' nodes form the top of the tree in the same way. A level is one grouping by parent in
which conditional aggregates spread the children into `fanout` columns, one per slot. Joined, these columns are hashed
to the parent's digest; without a child's own column they are its siblings. Groups of any size are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.operators.joins import materialize, small_side

FANOUT = 16
PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """sha256 of the values in order, each as its UTF-8 length, a colon and the value; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """`rows` with their place `at` in their group (from 0, by `order`, nulls first) and the `size` of the group.

    Rows are sorted across all tasks; a task's place within a group follows from the counts of the tasks before
    it, one row per task and group. So a group that holds most rows needs no task of its own.
    """
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    keys = [group, *order, "_tie"]
    placed = materialize(tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie").withColumn(
        "_row", F.monotonically_increasing_id()))
    part = F.shiftright("_row", 33)
    counts = materialize(placed.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n")))
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = materialize(counts.select("_group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size")))
    return placed.join(small_side(starts), F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part"))).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("at"), "size")


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """Parents of nodes (tree, at, size, node): their children spread into slot columns, and their own digest as `node`."""
    slots = [F.max(F.when(F.col("at") % fanout == i, F.col("node"))) for i in range(fanout)]
    spread = nodes.groupBy("tree", F.floor(F.col("at") / fanout).cast("long").alias("at")).agg(
        F.ceil(F.first("size") / fanout).cast("long").alias("size"), *[s.alias(f"s{i}") for i, s in enumerate(slots)])
    return spread.withColumn("node", F.struct(F.sha2(F.concat_ws("", *[F.col(f"s{i}.digest") for i in range(fanout)]), 256).alias("digest")))


def _children(parents: DataFrame, fanout: int) -> DataFrame:
    """Each child of parents with a `path` (tree, at, node, path): its siblings, then its parent's path."""
    def side(slots: range) -> Column:
        return F.concat_ws("", *[F.col(f"s{i}.digest") for i in slots])

    each = F.array(*[F.struct(
        (F.col("at") * fanout + i).alias("at"), F.col(f"s{i}").alias("node"),
        F.struct(side(range(i)).alias("before"), side(range(i + 1, fanout)).alias("after")).alias("own")) for i in range(fanout)])
    return parents.select("tree", "path", F.explode(F.filter(each, lambda c: c["node"].isNotNull())).alias("c")).select(
        "tree", "c.at", "c.node", F.concat(F.array("c.own"), "path").alias("path"))


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents from the lowest up, and the top node (tree, node) of every tree."""
    levels, tops = [], nodes.where("size = 1").select("tree", "node.digest")
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        nodes = materialize(_parents(nodes.where("size > 1").select("tree", "at", "size", "node"), fanout))
        levels.append(nodes)
        tops = tops.union(nodes.where("size = 1").select("tree", "node.digest"))
        most = -(-most // fanout)
    return levels, tops


def _descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """(tree, node, path) of every leaf in `nodes`, from the paths of the trees' top nodes in `tops` (tree, path)."""
    alone = nodes.where("size = 1").join(small_side(tops), "tree").select("tree", "node", "path")
    below = None
    for level in reversed(levels):
        reached = level.where("size = 1").join(small_side(tops), "tree")
        if below is not None:
            reached = reached.unionByName(level.where("size > 1").join(below.select("tree", "at", "path"), ["tree", "at"]))
        below = _children(reached, fanout)
    return alone if below is None else alone.union(below.select("tree", "node", "path"))


def manifest(rows: DataFrame, digest: str, group: str, order: str, keep: Sequence[str] = (), fanout: int = FANOUT) -> DataFrame:
    """`order`, the columns in `keep`, leaf, subroot, root and path of every row.

    `digest` is the row's own digest (see `row_digest`), the leaf. Leaves ascend by `order` within their group, then by
    digest; groups ascend with null first. A group of one row has its leaf as `subroot`, and a single group has
    its subroot as `root`. `path` holds, from the leaf's level up to the root, the joined digests of the siblings
    before and after the node; it is empty for a lone row. An empty table gives no rows.
    """
    own = F.struct(F.col(digest).alias("digest"), *[F.col(c) for c in dict.fromkeys([order, *keep])])
    leaves = rows.select(F.col(group).alias("_tree"), F.col(order).alias("_order"), F.col(digest).alias("_digest"), own.alias("node"))
    placed = ranked(leaves, "_tree", ["_order", "_digest"])
    groups = ranked(placed.where("at = 0").select(F.lit(0).alias("_all"), "_tree"), "_all", ["_tree"])
    numbered = materialize(groups.select(F.col("_tree").alias("_name"), F.col("at").alias("tree"), F.col("size").alias("n_trees")))
    nodes = materialize(placed.join(small_side(numbered), F.col("_tree").eqNullSafe(F.col("_name"))).select(
        "tree", "at", "size", "node"))

    levels, tops = _grow(nodes, fanout)
    tops = materialize(tops)
    trees = materialize(tops.join(numbered, "tree").select(
        F.lit(0).alias("tree"), F.col("tree").alias("at"), F.col("n_trees").alias("size"),
        F.struct("digest", F.col("tree").alias("number")).alias("node")))
    upper, root = _grow(trees, fanout)
    whole = root.first()
    start = root.select("tree", F.array().cast(PATH).alias("path"))
    paths = materialize(_descend(trees, upper, start, fanout).select(
        F.col("node.number").alias("tree"), F.col("node.digest").alias("subroot"), "path"))
    found = _descend(nodes, levels, paths.select("tree", "path"), fanout).join(small_side(paths.select("tree", "subroot")), "tree")
    return found.select(*[F.col(f"node.{c}").alias(c) for c in dict.fromkeys([order, *keep])], F.col("node.digest").alias("leaf"),
                        "subroot", F.lit(whole["digest"] if whole else None).alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """sha256 of all sibling digests on a path, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def verify(rows: DataFrame, delivered: Mapping[str, str], columns: Sequence[str], key: str = "doc_id", group: str = "source",
           fanout: int = FANOUT) -> DataFrame:
    """Whether each row, as delivered, still fits the manifest of the data set.

    The manifest covers `columns`; `delivered` names, for some of them, the column with the value that arrived. Returns
    the key, leaf, subroot, root, proof_sha256 (all sibling digests, joined), folded_root (from the delivered row
    and the siblings in the manifest) and verified. Rows are told apart by their digests where keys repeat or are null.
    """
    arrived = [F.col(delivered.get(c, c)) for c in columns]
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(d)) for c, d in delivered.items()], F.lit(False))
    digests = rows.select(key, group, row_digest(*map(F.col, columns)).alias("_digest"), F.when(differs, row_digest(*arrived)).alias("_arrived"))
    found = manifest(digests, "_digest", group, key, keep=["_arrived"], fanout=fanout)
    checked = found.select(key, "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                           folded(F.coalesce("_arrived", "leaf"), F.col("path")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
