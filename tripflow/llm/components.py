"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import cut_afresh


def components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)``, each linked node with the smallest node it can reach: ``(node, label)``.

    Every pass hangs each node on its smallest neighbour, leads all to the roots of the trees
    that this makes in doubling steps, and goes on with the links between trees. Each pass at
    least halves the trees. Only whether links are left comes to the driver. NULL nodes are left out; no links give no rows.
    """
    edges = cut_afresh(links.select("a", "b").where("a <> b").distinct())
    both = edges.union(edges.select("b", "a"))
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = cut_afresh(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")))
        moved = True
        while moved:  # until all nodes know the root of their tree
            above = parent.select(F.col("a").alias("up"), F.col("up").alias("top"))
            parent = cut_afresh(parent.select("a", "up").join(above, "up").select("a", F.col("top").alias("up"), F.expr("top <> up").alias("moved")))
            moved = not parent.where("moved").isEmpty()
        parent = parent.select("a", "up")
        labels = cut_afresh(
            labels.join(parent, labels["label"] == parent["a"], "left").select("node", F.coalesce("up", "label").alias("label"))
        )
        left, right = parent.toDF("a", "a_up"), parent.toDF("b", "b_up")
        edges = cut_afresh(
            edges.join(left, "a").join(right, "b").where("a_up <> b_up").select(F.col("a_up").alias("a"), F.col("b_up").alias("b")).distinct()
        )
    return labels
