"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the edges ``a``, ``b`` (long).

    Each pass moves every node to the neighbour, or itself, that comes first in
    a random order, and keeps the edges that still join different nodes. A
    constant share of the nodes goes with each new order, so the passes grow
    with the logarithm of the graph. An order serves two passes: the first
    turns a star into one round its first node, the second folds that up.
    Every pass is a table in the shared folder; nothing is collected. The
    component is one of its nodes.
    """
    edges = stored(edges.where("a <> b").distinct(), "component-edges")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    step = 0
    while not edges.isEmpty():
        order = F.xxhash64(F.lit(step // 2), F.col("to"))
        ends = edges.select(F.col("a").alias("from"), F.col("b").alias("to")).union(edges.select("b", "a"))
        # Each node also stands among its own neighbours.
        near = ends.union(ends.select("from", F.col("from").alias("to"))).groupBy("from").agg(F.min_by("to", F.struct(order, "to")).alias("to"))
        moves = stored(near, "component-moves")
        a, b = moves.toDF("a", "new_a"), moves.toDF("b", "new_b")
        moved = edges.join(a, "a").join(b, "b").select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        edges = stored(moved.where("a <> b").distinct(), "component-edges")
        renamed = moves.toDF("component", "next")
        labels = stored(
            labels.join(renamed, "component", "left").select("node", F.coalesce("next", "component").alias("component")), "component-labels"
        )
        step += 1
    return labels
