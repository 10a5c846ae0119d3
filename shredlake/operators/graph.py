"""Connected components of people linked through shared values.

The graph is kept bipartite: (node, group) memberships, where all nodes of a group are
linked.  Listing every pair of a group would grow with the square of a hot group (an
address shared by a third of all people); instead labels alternate between the two sides.
A group takes the smallest label of its nodes, a node the smallest label of its groups
and then the label of that label (pointer jumping), until no label changes.  Each half
step is a grouped minimum with partial aggregation, so a hot group costs one row per map
task.  Each round is checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredlake.workspace import freeze, growing


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Component of every node: (node, component, size), component being its smallest node id.

    ``nodes`` lists every node (so isolated nodes form components of one); ``memberships``
    holds (node, group) pairs.
    """
    edges = freeze(memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).where(F.col("g").isNotNull()).distinct())
    labels = freeze(nodes.select(F.col(node).alias("n")).distinct().withColumn("label", F.col("n")))
    while True:
        group_label = edges.join(growing(labels), "n").groupBy("g").agg(F.min("label").alias("gl"))
        offered = edges.join(growing(group_label), "g").groupBy("n").agg(F.min("gl").alias("nl"))
        spread = labels.join(growing(offered), "n", "left").select(
            "n", F.col("label").alias("_old"), F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        # Pointer jumping: a node also takes its label's label, so a long chain of shared
        # values collapses in a logarithmic number of rounds instead of one per two hops.
        jumped = spread.join(growing(spread.select(F.col("n").alias("label"), F.col("label").alias("_next"))), "label", "left")
        new_label = F.least(F.col("label"), F.coalesce(F.col("_next"), F.col("label")))
        updated = freeze(jumped.select("n", new_label.alias("label"), (new_label < F.col("_old")).alias("_moved")))
        moved = updated.where(F.col("_moved")).limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(growing(sizes), "label").select(F.col("n").alias(node), F.col("label").alias("component"), "size")
