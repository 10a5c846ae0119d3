"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredlake.workspace import freeze


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every node takes the smallest label among its neighbours and then the label of that label,
    so long chains collapse in a logarithmic number of rounds.  Each step is a grouped minimum
    with partial aggregation: a node with very many links costs one row per task.  Labels are
    checkpointed each round.  No links give an empty result.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = freeze(both.where("a <> b").distinct())
    labels = freeze(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("label")))
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        own = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        of_label = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = freeze(own.join(of_label, "label").select("node", F.least("label", "next").alias("label"), "old"))
        labels = moved.select("node", "label")
        if moved.where("label < old").limit(1).count() == 0:
            return labels.select("node", F.col("label").alias("component"))
