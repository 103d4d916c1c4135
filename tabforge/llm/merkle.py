"""Merkle manifest of a table: a digest for every row, a tree for every group and one root for all.

Rows of a group, in order, are the leaves of its tree; ``arity`` neighbours hash into one parent until one
node is left, the group's subroot. The subroots, ordered by group, are the leaves of a last tree. Every level
is built by self-joins: a node computes the positions of its siblings and looks them up, and the nodes at
slot zero then emit the parents. Each row keeps its siblings' digests, its proof: with them anyone can fold a
row up to the root and see whether it was altered, without reading any other row.

Trees of all groups grow together, level by level, so a group that holds most rows is spread like the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.storage import broadcast_if_small, saved

SMALL_TABLE_ROWS = 100_000


def row_digest(*columns: Column) -> Column:
    """Lower-case hex SHA-256 of a row's values, each framed by its length in bytes; ``-`` stands for NULL."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to through its siblings, both in hex."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(_hex(level["before"]), node, _hex(level["after"])), 256))


def proof_text(proof: Column) -> Column:
    """All siblings of a proof in hex, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda level: _hex(F.concat(level["before"], level["after"]))), "")


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: list[str], arity: int = 3) -> DataFrame:
    """Every row's ``keep`` columns with leaf, subroot, root (hex) and proof, an array of (before, after).

    ``leaf`` is the row's digest in hex. Groups ascend by value, NULL first, as do rows inside a group; rows
    with equal keys follow their digests. A proof level without siblings is empty on both sides. A table
    without rows gives none.
    """
    leaves = saved(rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.unhex(leaf).alias("digest"),
                               F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("copy")), "leaves")
    leaves = saved(_place(leaves, "group", ["order", "digest", "copy"])
                   .select("tree", "position", "size", "digest", "kept"), "leaves")
    paths, subroots = _grow(leaves.drop("kept"), arity)
    branches = subroots.select(F.lit(0).alias("group"), F.col("tree").alias("branch"), "digest")
    tops = saved(_place(branches, "group", ["branch"]).select("tree", "position", "size", "digest", "branch"), "branches")
    top_paths, roots = _grow(tops.drop("branch"), arity)
    root = roots.select(_hex("digest")).first()
    tops = saved(tops.join(top_paths, ["tree", "position"]).select(
        F.col("branch").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("top_path")), "subroots")
    return (leaves.select("tree", "position", "digest", "kept").join(paths, ["tree", "position"])
            .join(broadcast_if_small(tops, SMALL_TABLE_ROWS), "tree")
            .select("kept.*", _hex("digest").alias("leaf"), _hex("subroot").alias("subroot"),
                    F.lit(root[0] if root else None).cast("string").alias("root"),
                    F.concat("path", "top_path").alias("proof")))


def _place(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds each row's tree (a number that ascends with the group), its position there and the tree's size.

    Rows are sorted over all partitions by range, so one large group spans many; positions then follow
    from row counts for each partition and group.
    """
    keys = [F.col(name).asc_nulls_first() for name in [group, *order]]
    placed = saved(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("row", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("row", 33)
    runs = placed.groupBy(group, part.alias("part")).agg(F.min("row").alias("start"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = saved(runs.select(F.col(group).alias("run_group"), F.col("part").alias("run_part"),
                             F.min("start").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
                             (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift")), "runs")
    return (placed.join(broadcast_if_small(runs), F.col(group).eqNullSafe(F.col("run_group")) & (part == F.col("run_part")))
            .withColumn("position", F.col("row") + F.col("shift")))


def _sibling(shift: int, arity: int) -> Column:
    """Position of the sibling ``shift`` slots further on, starting again after the last slot."""
    position = F.col("position")
    if arity == 2:
        return position.bitwiseXOR(F.lit(1).cast("long"))
    slot = position % arity
    return position - slot + (slot + shift) % arity


def _grow(nodes: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Builds all trees from their leaves: (tree, position, path) of every leaf, and (tree, digest) of the roots."""
    roots, levels = [nodes.where("size = 1")], []
    leaves = nodes.select("tree", "position")
    nodes = nodes.where("size > 1")
    while not nodes.isEmpty():
        linked = nodes
        for shift in range(1, arity):
            other = nodes.select("tree", F.col("position").alias("sibling"), F.col("digest").alias(f"digest_{shift}"))
            linked = linked.withColumn("sibling", _sibling(shift, arity)).join(other, ["tree", "sibling"], "left")
        slot = F.col("position") % arity
        none = F.lit(b"")
        after = [F.when(slot + s < arity, F.col(f"digest_{s}")) for s in range(1, arity)]
        before = [F.when(slot + s >= arity, F.col(f"digest_{s}")) for s in range(1, arity)]
        level = saved(linked.select("tree", "position", "size", "digest",
                                    F.concat(*[F.coalesce(d, none) for d in before]).alias("before"),
                                    F.concat(*[F.coalesce(d, none) for d in after]).alias("after")), "level")
        levels.append(level)
        parents = level.where(slot == 0).select(
            "tree", F.expr(f"position div {arity}").alias("position"),
            F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
            F.unhex(F.sha2(F.concat(_hex("digest"), _hex("after")), 256)).alias("digest"))
        roots.append(parents.where("size = 1"))
        nodes = parents.where("size > 1")
    paths = None
    for level in reversed(levels):
        siblings = F.array(F.struct("before", "after"))
        if paths is None:
            paths = level.select("tree", "position", siblings.alias("path"))
            continue
        above = paths.select("tree", F.col("position").alias("parent"), F.col("path").alias("above"))
        paths = (level.withColumn("parent", F.expr(f"position div {arity}")).join(above, ["tree", "parent"], "left")
                 .select("tree", "position", F.concat(siblings, F.coalesce("above", F.array())).alias("path")))
    empty = F.expr("cast(array() as array<struct<before: binary, after: binary>>)")
    if paths is None:
        paths = leaves.select("tree", "position", empty.alias("path"))
    else:
        paths = paths.unionByName(roots[0].select("tree", "position", empty.alias("path")))
    return paths, reduce(DataFrame.unionByName, roots).select("tree", "digest")
