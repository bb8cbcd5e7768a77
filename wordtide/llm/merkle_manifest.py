"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are leaves, in order within their group. Every ``ARITY`` consecutive nodes of a level
become one node, until a group has one left, its subroot; the subroots form a last tree in
the same way. A row's witness is the list of siblings met on the way from its leaf to the
root: whoever holds a row, its witness and the root can tell that the row is unchanged.

Leaves are appended in order. An open subtree keeps its leaves' witnesses so far, and the
completion of a run of siblings extends them all. This is done in aligned blocks of leaves,
each by itself, so a group of any size is dealt over all tasks; the roots of the blocks are
then appended as the leaves of a next, much smaller tree whose witnesses continue theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.llm.tables import WorkTables, join_groups

ARITY = 3
BLOCK_LEVELS = 6
BLOCK = ARITY**BLOCK_LEVELS
WITNESS = "array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """SHA-256, as lower-case hex digits, of the values laid end to end."""
    return F.sha2(F.concat(*values), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null.
    No two different rows of the same columns give the same bytes."""
    texts = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``witness``."""
    return F.aggregate(witness, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def witness_digest(witness: Column) -> Column:
    """Digest of all siblings, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class OpenTree:
    """A tree that grows by one leaf at a time. ``levels`` has, for each level, the nodes that
    still wait for siblings, each with the witnesses of all leaves below it."""

    def __init__(self, n_levels: int):
        self.levels: list[list[tuple[str, list[list]]]] = [[] for _ in range(n_levels + 1)]

    def append(self, node: str, witnesses: list[list], level: int = 0) -> None:
        self.levels[level].append((node, witnesses))
        if len(self.levels[level]) == ARITY and level < len(self.levels) - 1:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Join the waiting nodes of a level; each is a sibling to the leaves of the others."""
        run, self.levels[level] = self.levels[level], []
        nodes = [node for node, _ in run]
        for i, (_, witnesses) in enumerate(run):
            step = ("".join(nodes[:i]), "".join(nodes[i + 1 :]))
            for witness in witnesses:
                witness.append(step)
        self.append(hashlib.sha256("".join(nodes).encode()).hexdigest(), [one for _, own in run for one in own], level + 1)

    def root(self) -> str:
        """Complete all levels from the lowest on."""
        for level in range(len(self.levels) - 1):
            if self.levels[level]:
                self.complete(level)
        return self.levels[-1][0][0]


def levels_of_block(size: int) -> int:
    """The levels above the leaves of a block in a tree of ``size`` leaves."""
    levels = 0
    while levels < BLOCK_LEVELS and ARITY**levels < size:
        levels += 1
    return levels


def append_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``witness`` and ``block_root`` to nodes that come block by block, in order."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
        position, size = table["position"].to_numpy(), table["size"].to_numpy()
        ends = np.flatnonzero((position + 1 == size) | ((position + 1) % BLOCK == 0)) + 1
        whole = int(ends[-1]) if len(ends) else 0
        rest = table.slice(whole).to_batches()
        waiting = rest[0] if rest else None
        if not whole:
            continue
        nodes, witnesses, roots, begin = table["node"].to_pylist(), [[] for _ in range(whole)], [], 0
        for end in ends.tolist():
            tree = OpenTree(levels_of_block(int(size[begin])))
            for i in range(begin, end):
                tree.append(nodes[i], [witnesses[i]])
            roots += [tree.root()] * (end - begin)
            begin = end
        steps = [step for witness in witnesses for step in witness]
        sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
        cuts = np.cumsum([0, *map(len, witnesses)]).astype(np.int32)
        found = pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(sides, ["left", "right"]))
        done = table.slice(0, whole).append_column("witness", found).append_column("block_root", pa.array(roots, pa.string()))
        yield from done.combine_chunks().to_batches()


def in_order(rows: DataFrame, work: WorkTables, name: str, *order: str) -> DataFrame:
    """Add ``position`` in the row's ``tree``, by ``order``, and the tree's ``size``.

    Rows are sorted over all tasks; then only the first place and the number of rows of each
    tree in each partition are needed to number them.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = work.save(rows.withColumn("at", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("part", F.shiftright("at", 33))  # the upper bits number the partition
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(runs, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def with_witnesses(nodes: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """Add ``witness`` and ``root`` to the nodes (``tree``, ``position``, ``size``, ``node``) of all trees."""
    nodes = nodes.withColumn("block", F.floor(F.col("position") / BLOCK))
    schema = StructType.fromDDL(f"witness {WITNESS}, block_root string")
    ordered = nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")
    blocks = work.save(ordered.mapInArrow(append_leaves, StructType([*ordered.schema, *schema])), name)
    above = blocks.where((F.col("size") > BLOCK) & (F.col("position") % BLOCK == 0)).select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block_root").alias("node")
    )
    if above.isEmpty():
        return blocks.withColumnRenamed("block_root", "root")
    above = with_witnesses(above, work, f"{name}-above")
    above = above.select("tree", F.col("position").alias("block"), F.col("witness").alias("further"), "root")
    joined = blocks.join(above, ["tree", "block"], "left")
    witness = F.when(F.col("further").isNull(), F.col("witness")).otherwise(F.concat("witness", "further"))
    return joined.withColumn("witness", witness).withColumn("root", F.coalesce("root", "block_root")).drop("further", "block_root")


def merkle_tree(rows: DataFrame, group_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """The tree over ``rows``, whose leaves are the digests in ``leaf_col``.

    Groups are ordered by their value as text, null first, and rows within a group by id, null
    first, then by leaf. Returns ``row`` (all columns of the input as one struct), ``subroot``,
    ``root`` and ``witness``, the left and right siblings from the leaf up. Equal rows have a
    leaf each. An empty table gives an empty result.
    """
    work = WorkTables(rows.sparkSession, "merkle")
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # sorts as the group does, null first
    leaves = work.save(rows.select(F.struct("*").alias("row"), group.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("node")), "leaves")
    leaves = with_witnesses(in_order(leaves, work, "ordered", "id", "node"), work, "groups")
    leaves = leaves.select("row", "tree", "position", "witness", F.col("root").alias("subroot"))
    groups = leaves.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("subroot").alias("node"))
    groups = with_witnesses(in_order(groups, work, "subroots", "group"), work, "top")
    groups = groups.select(F.col("group").alias("tree"), F.col("witness").alias("further"), "root")
    joined = join_groups(leaves, groups, "tree", "position")
    return joined.select("row", "subroot", "root", F.concat("witness", "further").alias("witness"))
