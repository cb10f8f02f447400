"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts labelled with its
own id; each round a node takes the least label among itself and its
neighbours, then jumps to its label's label. Labels only decrease and always
name a node of the same component, so at the fixed point every component is
labelled with its least node. Pointer jumping makes long chains converge in a
logarithmic number of rounds. Each round is a grouped ``min`` (pre-aggregated
per task) and two joins. Both steps are written to the shared checkpoint folder:
that keeps the plan short, survives lost executors, and leaves the rows without
a partitioning that a later join would take over. So each join shuffles both
sides, and adaptive execution can split a node or label that very many rows share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colcensus.session import materialise


def connected_components(edges: DataFrame, nodes: DataFrame = None) -> DataFrame:
    """Label every node with the least node id of its component.

    ``edges`` has columns ``src, dst`` (undirected); ``nodes`` (column ``node``)
    may add isolated nodes. Returns ``node, label``.

    One round is one join (labels sent along edges), one grouped ``min`` that
    also keeps each node's previous label, a hooking step (a node whose label
    dropped hands the new label to its old label's node, as in Shiloach-Vishkin)
    and one join that jumps each label to its label's label. The loop ends when
    no label changed.
    """
    both = materialise(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).where(F.col("src") != F.col("dst")).distinct(), "component_edges")
    all_nodes = both.select(F.col("src").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select("node"))
    labels = materialise(all_nodes.distinct().withColumn("label", F.col("node")), "component_labels")

    while True:
        sent = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label", F.lit(False).alias("own"))
        mine = labels.select("node", "label", F.lit(True).alias("own"))
        stepped = sent.unionByName(mine).groupBy("node").agg(
            F.min("label").alias("label"),
            F.min(F.when(F.col("own"), F.col("label"))).alias("previous"))
        # Hooking: a node whose label dropped hands the new label to its old
        # label's node, so whole label trees move at once.
        hooks = stepped.where(F.col("label") < F.col("previous")).select(
            F.col("previous").alias("node"), "label", F.lit(None).cast(stepped.schema["previous"].dataType)
            .alias("previous"))
        merged = materialise(stepped.unionByName(hooks).groupBy("node").agg(
            F.min("label").alias("label"), F.min("previous").alias("previous")), "component_steps")
        # A node that is its own label has nowhere to jump.
        parent = merged.where("node != label").select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = materialise(merged.join(parent, "label", "left").select(
            "node", F.coalesce("grand", "label").alias("label"), "previous"), "component_labels")
        labels = jumped.select("node", "label")
        if jumped.where("label != previous").isEmpty():
            return labels
