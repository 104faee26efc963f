"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashgrove.workspace import store


def connected_components(edges: DataFrame, home: str) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (``a``, ``b``); the
    component is its smallest node.

    Each round gives every node the smallest label among its neighbours and then
    the label of that label, so long chains shrink fast. Rounds are kept as
    tables under ``home``, a new folder that every executor reaches.
    """
    both = edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct()
    both = store(both, f"{home}/edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component"), F.lit(True).alias("changed")
    )
    labels, n = store(labels, f"{home}/0"), 0
    while not labels.where("changed").isEmpty():
        n += 1
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near")
        )
        best = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("best"))
        parents = labels.select(F.col("node").alias("best"), F.col("component").alias("parent"))
        labels = best.join(parents, "best").select(
            "node", F.least("best", "parent").alias("component"), (F.least("best", "parent") != F.col("old")).alias("changed")
        )
        labels = store(labels, f"{home}/{n}")
    return labels.select("node", "component")
