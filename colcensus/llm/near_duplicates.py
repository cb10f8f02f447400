"""Near-duplicate documents by min-max hashing, with every link confirmed on whole shingle sets.

Texts are lower-cased (A-Z), cut at ASCII white space, and turned into the set
of their distinct runs of ``words`` words; a text with fewer words has one run,
all of it. Documents with equal sets form a class, and only one document of each
class goes on. For each of ``PERMUTATIONS`` permutations of the hashed shingles
both the least and the greatest value are kept: two signature values for one
hash evaluation. Bands of ``ROWS`` values make buckets.

Documents that meet in buckets, directly or through others, form a cluster of
candidates. A cluster is dealt into blocks of bounded size, each with the
cluster's first document as a guest, and all sets of a block are compared. That
joins a group of near copies of any size in linear time. Only documents that still
stand apart from their cluster's largest group are then compared with the blocks
they haven't met. Every pair of blocks is one task's work, which returns a
spanning forest of the links it confirms, so no link is lost to a cap.

NULL and empty texts have no shingles and are linked with nothing. Rows with a
NULL id can join a component but never name one. A pair at the least similarity
that counts misses all buckets about once in a million times.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colcensus.functions.udf_support import ship_by_value
from colcensus.llm import membership
from colcensus.llm.text import RangeHasher, chunks, flat_bytes, large_text, mix
from colcensus.operators.graph import connected_components
from colcensus.session import materialise

ship_by_value(__name__)

PERMUTATIONS, ROWS = 60, 4
#: Documents and shingles in a block of a cluster.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 500_000
SKETCHED_BYTES = 500_000
SKETCH = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,bands:array<bigint>>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = mix(np.arange(1, PERMUTATIONS + 8, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Likeness:
    """Words in a shingle, and the least similarity that links two documents, in hundredths."""

    words: int = 5
    percent: int = 80


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted."""
    out = []
    for a, b in chunks(texts):
        data, offsets = flat_bytes(texts, a, b)
        inside = np.append(~_SPACES[data], False)
        first = np.zeros(len(inside), bool)
        first[offsets[:-1]] = True
        begins = inside & (first | ~np.append(False, inside[:-1]))
        first[offsets[-1]] = True
        ends = inside[:-1] & (first[1:] | ~inside[1:])
        starts = np.flatnonzero(begins)
        hashed = RangeHasher(_LOWER[data])(starts, np.flatnonzero(ends) + 1)
        bounds = np.searchsorted(starts, offsets)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = hashed[low:high]
            width = min(words, len(own))
            if not width:
                out.append(own)
                continue
            runs = np.full(len(own) - width + 1, width, np.uint64)
            for k in range(width):
                runs += own[k:len(own) - width + 1 + k] * _ODD[PERMUTATIONS + k % 7] + (runs << np.uint64(7))
            out.append(np.unique(mix(runs)))
    return out


def sketch(sets: list[np.ndarray]) -> pa.Array:
    """Size, identity and band keys of each set."""
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    bands = 2 * PERMUTATIONS // ROWS
    keys = np.zeros((len(full), bands), np.uint64)
    same = np.zeros((2, len(sets)), np.uint64)
    if len(full):
        flat = np.concatenate([sets[k] for k in full])
        begin = np.cumsum(sizes[full]) - sizes[full]
        same[0, full] = np.add.reduceat(flat, begin)
        same[1, full] = np.add.reduceat(mix(flat ^ _ODD[0]), begin)
        for k in range(PERMUTATIONS):
            permuted = (flat ^ _ODD[k - 1]) * _ODD[k]
            for side, extreme in enumerate((np.minimum, np.maximum)):
                band = (2 * k + side) % bands
                keys[:, band] = mix(keys[:, band] + extreme.reduceat(permuted, begin) + np.uint64(band))
    lists = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(np.where(sizes > 0, bands, 0))), pa.int32()), pa.array(keys.ravel().view(np.int64)))
    none = sizes == 0
    a, b = (pa.array(x.view(np.int64), mask=none) for x in same)
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), a, b, lists], ["n_shingles", "set_a", "set_b", "bands"])


def _sketches(words: int):
    def run(texts: pa.Array) -> pa.Array:
        texts = large_text(texts)
        # A few texts at a time: every permutation passes over all their shingles.
        parts = [sketch(shingle_sets(large_text(texts[a:b]), words)) for a, b in chunks(texts, SKETCHED_BYTES)]
        return pa.concat_arrays(parts) if parts else sketch([])

    return F.arrow_udf(run, SKETCH)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs whose sets are similar enough."""
    sizes = np.array([len(s) for s in sets], np.int64)
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((len(sets), min(width, int(column[b - 1]) - start + 1)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _forest(nodes: np.ndarray, links: np.ndarray) -> pa.Table:
    """Each node with the first one that links lead to."""
    root = np.full(len(nodes), -1)
    for k in range(len(nodes)):
        if root[k] < 0:
            reached = np.zeros(len(nodes), bool)
            reached[k] = True
            edge = reached
            while edge.any():
                edge = links[edge].any(axis=0) & ~reached
                reached |= edge
            root[reached] = k
    other = root != np.arange(len(nodes))
    return pa.table({"src": nodes[other], "dst": nodes[root[other]]})


def _compare(likeness: Likeness):
    """Links between the groups that the documents of one cell belong to."""

    def run(table: pa.Table) -> pa.Table:
        groups, own = np.unique(table["group"].to_numpy(), return_inverse=True)
        sets = shingle_sets(large_text(table["text"].combine_chunks()), likeness.words)
        one, other = np.nonzero(linked(sets, likeness.percent))
        links = np.zeros((len(groups), len(groups)), bool)
        links[own[one], own[other]] = True
        return _forest(groups, links)

    return run


def _blocks(count: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(count / BLOCK_DOCS, shingles / BLOCK_SHINGLES)).cast("int")


def _candidates(classes: DataFrame) -> DataFrame:
    """``node, cluster`` of all nodes that share a bucket with another one."""
    members = classes.select("node", F.explode("bands").alias("bucket"))
    leaders = materialise(members.groupBy("bucket").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n"))
                          .where("n > 1").select("bucket", "leader"), "near_duplicates_buckets")
    # A node leads to the least of its buckets' leaders, and so do the others: large groups share their leaders.
    met = members.join(leaders, "bucket").groupBy("node").agg(F.collect_set("leader").alias("leaders"))
    edges = met.select(F.explode(F.array_union("leaders", F.array("node"))).alias("src"), F.array_min("leaders").alias("dst"))
    return connected_components(edges.where("src != dst").distinct()).withColumnRenamed("label", "cluster")


def _link_candidates(candidates: DataFrame, likeness: Likeness) -> DataFrame:
    """``node, label`` of linked documents among ``cluster, node, n_shingles, text``."""
    edge = "src bigint, dst bigint"
    sized = materialise(candidates.groupBy("cluster").agg(_blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks")),
                        "near_duplicates_blocks")
    placed = candidates.join(sized, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    guest = F.when(F.col("node") == F.col("cluster"), F.expr("sequence(0, blocks - 1)")).otherwise(F.array("block"))
    within = placed.select("cluster", F.explode(guest).alias("block"), F.col("node").alias("group"), "text")
    found = connected_components(within.groupBy("cluster", "block").applyInArrow(_compare(likeness), edge))

    # What is left: clusters of several blocks whose documents don't all hang together yet.
    split = candidates.select("cluster", "node", "n_shingles").join(sized.where("blocks > 1"), "cluster").join(
        found, "node", "left").select("cluster", "node", "n_shingles", F.coalesce("label", "node").alias("group"))
    split = materialise(split, "near_duplicates_groups")
    groups = split.groupBy("cluster", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    totals = groups.groupBy("cluster").agg(F.max(F.struct("n", "group", "shingles")).alias("main"), F.sum("n").alias("n"),
                                           F.sum("shingles").alias("shingles"), F.count(F.lit(1)).alias("groups"))
    apart = materialise(totals.where("groups > 1").select(
        "cluster", F.col("main.group").alias("main"), _blocks(F.col("main.n"), F.col("main.shingles")).alias("main_blocks"),
        _blocks(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("blocks")), "near_duplicates_apart")
    if apart.isEmpty():
        return found
    # Blocks of the others come first; each of them meets all blocks, those of the largest group don't meet each other.
    is_main = F.col("group") == F.col("main")
    block = F.when(is_main, F.col("blocks") + F.pmod(F.xxhash64("node"), F.col("main_blocks"))).otherwise(
        F.pmod(F.xxhash64("node"), F.col("blocks"))).cast("int")
    meets = F.when(is_main, F.expr("sequence(0, blocks - 1)")).otherwise(F.expr("sequence(0, blocks + main_blocks - 1)"))
    cells = candidates.select("node", "text").join(split.join(apart, "cluster"), "node").select(
        "cluster", "group", "text", block.alias("block"), F.explode(meets).alias("other")).select(
        "cluster", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "group", "text")
    joined = materialise(connected_components(cells.groupBy("cluster", "a", "b").applyInArrow(_compare(likeness), edge)).select(
        F.col("node").alias("group"), F.col("label").alias("joined")), "near_duplicates_joined")
    alone = joined.select(F.col("group").alias("node"), F.col("group").alias("label"))
    return found.unionByName(alone).distinct().join(joined.withColumnRenamed("group", "label"), "label", "left").select(
        "node", F.coalesce("joined", "label").alias("label")).distinct()


def _grouped(documents: DataFrame, likeness: Likeness) -> DataFrame:
    """:func:`near_duplicates` with ``text_key``, a hash of each text."""
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = materialise(texts.select("doc_id", "text_key", _sketches(likeness.words)("text").alias("s"))
                           .select("doc_id", "text_key", "s.*"), "near_duplicates_sketches")
    same = ["set_a", "set_b"]
    # Nodes have numbers of their own, since an id may stand on several texts.
    classes = materialise(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same, "n_shingles", "bands")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select(*same, "n_shingles", "bands", "first.*")
        .withColumn("node", F.monotonically_increasing_id()), "near_duplicates_classes")
    clusters = materialise(_candidates(classes).join(
        classes.select("node", "n_shingles", "doc_id", "text_key"), "node"), "near_duplicates_clusters")

    # Only texts of candidates are shuffled, and always: so a job needs disk in proportion to its input.
    wanted = membership.build(clusters.select("text_key"), "text_key")
    candidates = materialise(
        texts.where(membership.may_hold(wanted, F.col("text_key"))).join(clusters.hint("merge"), ["doc_id", "text_key"])
        .dropDuplicates(["doc_id", "text_key", "node"]).select("cluster", "node", "n_shingles", "text"), "near_duplicates_candidates")
    linked_nodes = _link_candidates(candidates, likeness)

    labelled = materialise(classes.join(linked_nodes, "node", "left").select(
        *same, "doc_id", F.coalesce("label", "node").alias("label")), "near_duplicates_labels")
    named = materialise(labelled.select(*same, "label").join(
        labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")), "label").drop("label"), "near_duplicates_components")
    return sketches.join(named, same, "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """One row for each row of ``documents`` (``doc_id, text``).

    Columns ``doc_id, n_shingles, component_id`` (the least id that links lead
    to, its own included) and ``kept`` (whether that is the row's own). Rows that
    repeat an id with another text are compared for themselves.
    """
    return _grouped(documents, likeness).drop("text_key")


def keep_one(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, all columns as they were.

    Of rows that repeat both id and text, any one stays. Rows without an id all stay.
    """
    key = ["doc_id", "text_key"]
    found = materialise(_grouped(documents, likeness).where("doc_id IS NOT NULL"), "near_duplicates_found")
    gone = found.where("NOT kept").select(*key).distinct()
    repeated = found.groupBy(*key).count().where("count > 1").select(*key)
    touched = membership.build(materialise(gone.unionByName(repeated), "near_duplicates_touched"), "text_key")
    # Rows that the filter rules out stay as they are, without a shuffle of their texts.
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    asked = F.col("doc_id").isNotNull() & membership.may_hold(touched, F.col("_text_key"))
    gone = gone.withColumnsRenamed({"doc_id": "_gone_id", "text_key": "_gone_key"})
    left = keyed.where(asked).join(gone.hint("merge"), (F.col("doc_id") == F.col("_gone_id")) & (F.col("_text_key") == F.col("_gone_key")),
                                   "left_anti").dropDuplicates(["doc_id", "_text_key"])
    return keyed.where(~asked).unionByName(left).drop("_text_key")
