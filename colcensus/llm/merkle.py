"""Merkle manifest of a dataset: one root digest, and a proof for every record.

Records of a tree stand in a fixed order. They are dealt into aligned blocks of
``BLOCK``, and each block is built by appending its digests one after the other:
a new digest opens a subtree of its own, and as soon as two neighbouring
subtrees are as high as each other they join. At that moment every record below
them has its witness extended by the digest of the sibling. What is left open at
the end of a tree is carried up alone. The roots of the blocks are then appended
in the same way, and so on, until each tree has one root; the witness of a
block's root goes on the end of the witnesses of its records.

So no task holds more than one block, and a tree of any size takes as many passes
as its size has digits to the base ``BLOCK``, all but the first over small tables.

A digest is the lower-case hex SHA-256 of its inputs, one after the other; those of
inner nodes take their children's digests as text. A witness holds one step per
level: ``<`` and the digest of a left sibling, ``>`` and that of a right one, or an
empty string where the node went up alone.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colcensus.functions.udf_support import ship_by_value
from colcensus.session import materialise

ship_by_value(__name__)

LEVELS = 12
BLOCK = 2 ** LEVELS
ROW_BITS = 33  # of an id that Spark gives: the row within its partition


def record_digest(*fields: Column) -> Column:
    """The digest of a record: each field as ``<bytes>:<value>`` in UTF-8, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class OpenSubtrees:
    """The open subtrees of one block, and the witnesses of what has been appended so far."""

    def __init__(self, size: int):
        self.nodes: list[str] = []  # every digest that is somebody's sibling, behind its side
        self.witness = np.full((size, LEVELS), -1)  # per record and level: its sibling in ``nodes``
        self.open: list[tuple[int, int, int, str]] = []  # height, first record, past the last, digest

    def _join(self, left: tuple, right: tuple) -> tuple[int, int, int, str]:
        height, first, middle, a = left
        _, _, last, b = right
        self.witness[first:middle, height] = len(self.nodes)
        self.witness[middle:last, height] = len(self.nodes) + 1
        self.nodes += [">" + b, "<" + a]
        return height + 1, first, last, hashlib.sha256((a + b).encode()).hexdigest()

    def append(self, digest: str) -> None:
        at = self.open[-1][2] if self.open else 0
        tree = (0, at, at + 1, digest)
        while self.open and self.open[-1][0] == tree[0]:
            tree = self._join(self.open.pop(), tree)
        self.open.append(tree)

    def close(self, whole_tree: bool) -> tuple[int, str]:
        """Carry up what stands open: to a single root, or to the full height if other blocks follow or precede."""
        tree = self.open.pop()
        while self.open or (not whole_tree and tree[0] < LEVELS):
            if self.open and self.open[-1][0] == tree[0]:
                tree = self._join(self.open.pop(), tree)
            else:
                height, first, last, digest = tree
                tree = height + 1, first, last, hashlib.sha256(digest.encode()).hexdigest()
        return tree[0], tree[3]


def _block(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    digests = table["digest"].to_pylist()
    trees = OpenSubtrees(len(digests))
    for digest in digests:
        trees.append(digest)
    height, root = trees.close(table["size"][0].as_py() <= BLOCK)
    steps = pa.array([*trees.nodes, ""]).take(pa.array(trees.witness[:, :height].ravel() % (len(trees.nodes) + 1)))
    witness = pa.ListArray.from_arrays(pa.array(np.arange(len(digests) + 1) * height, pa.int32()), steps)
    return table.drop_columns(["size"]).append_column("witness", witness).append_column(
        "root", pa.array([root] * len(digests), pa.string()))


def in_order(records: DataFrame, *order: str) -> DataFrame:
    """``records`` (``tree, ...``) with ``place``, counted from 0 in each tree, and ``size``, the tree's number of records.

    Rows are sorted over ranges of (tree, order), so one tree may fill many tasks.
    """
    rows = materialise(records.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("_row", F.monotonically_increasing_id()), "merkle_order")
    part = F.shiftright("_row", ROW_BITS).alias("_part")
    runs = rows.groupBy("tree", part).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")  # a row for each task that holds records of the tree
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = materialise(runs.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                                   F.sum("_n").over(tree).alias("size")), "merkle_runs")
    return rows.withColumn("_part", part).join(runs, ["tree", "_part"]).withColumn(
        "place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def grow(records: DataFrame) -> DataFrame:
    """``records`` (``tree, place, size, digest``, and others) with ``witness`` and the ``root`` of their tree, without ``size``."""
    kept = [f for f in records.schema if f.name != "size"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", witness array<string>, root string"
    block = F.floor(F.col("place") / BLOCK).cast("long")
    built = materialise(records.groupBy("tree", block).applyInArrow(_block, schema), "merkle_blocks")
    roots = built.where(F.col("place") % BLOCK == 0).select("tree", block.alias("place"), F.col("root").alias("digest"))
    sizes = materialise(roots.groupBy("tree").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "merkle_sizes")
    if sizes.isEmpty():
        return built
    above = grow(roots.join(sizes, "tree")).select(
        "tree", F.col("place").alias("_block"), F.col("witness").alias("_above"), F.col("root").alias("_root"))
    none = F.array().cast("array<string>")
    return built.withColumn("_block", block).join(above, ["tree", "_block"], "left").withColumn(
        "witness", F.concat("witness", F.coalesce("_above", none))).withColumn(
        "root", F.coalesce("_root", "root")).drop("_block", "_above", "_root")


def fold(digest: Column, witness: Column) -> Column:
    """The root that a record's digest leads to by its witness."""
    return F.aggregate(witness, digest, lambda node, step: F.sha2(
        F.when(step.startswith("<"), F.concat(F.substring(step, 2, 64), node))
        .otherwise(F.concat(node, F.substring(step, 2, 64))), 256))


def siblings(witness: Column) -> Column:
    """The digests of a witness in one text, from the record up."""
    return F.array_join(F.transform(witness, lambda step: F.substring(step, 2, 64)), "")


def manifest(records: DataFrame, group: str, *order: str) -> DataFrame:
    """``records`` (``digest`` and others) with ``subroot``, ``root`` and ``witness``, which leads from the digest to the root.

    Every value of ``group`` has a tree of its own, whose records stand by
    ``order``, NULL first and ties by digest. The roots of these trees, by
    ``group`` in byte order with NULL first, are the records of the last tree.
    No records give no rows. Records must not have columns ``tree``, ``place``,
    ``size``, ``subroot``, ``root`` or ``witness``.
    """
    named = records.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")))
    below = grow(in_order(named, *order, "digest")).withColumnRenamed("root", "subroot").drop("place")
    tops = below.groupBy("tree").agg(F.first("subroot").alias("digest")).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    last = materialise(grow(in_order(tops, "name")).select(
        F.col("name").alias("tree"), F.col("witness").alias("_last"), "root"), "merkle_trees")
    return below.join(last, "tree").withColumn("witness", F.concat("witness", "_last")).drop("tree", "_last")
