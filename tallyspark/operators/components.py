"""Connected components of an undirected graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node reachable from each node of ``edges``.

    The frame's first two columns are the ends of an edge.  Every node starts
    with its smallest neighbour's label.  Each round a node offers the smallest
    label around it to itself and to the node that it is labelled with, and then
    jumps to its label's label, so that whole groups merge and even a long chain
    takes few rounds.  Rounds go on until no label changes.  Each round is
    checkpointed, so that a lost executor never replays earlier ones.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns[:2]
    both = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).union(edges.select(b, a)).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), "label"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("near"))
        )
        seen = labels.join(near, "node")
        offers = seen.select("node", F.least("label", "near").alias("to")).union(seen.select("label", "near"))
        least = offers.groupBy("node").agg(F.min("to").alias("to"))
        onward = labels.select(F.col("node").alias("to"), F.col("label").alias("onward"))
        moved = (
            labels.withColumnRenamed("label", "before")
            .join(least, "node")
            .join(onward, "to")
            .select("node", "before", F.least("to", "onward").alias("label"))
            .checkpoint()
        )
        if moved.filter("label <> before").isEmpty():
            return moved.select("node", F.col("label").alias("component"))
        labels = moved.select("node", "label")
