"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns (node, label).  Each pass takes the smallest label among a node's neighbours and then the label of
    that label, so long chains shrink to a fraction of their length.  Labels are checkpointed after every pass,
    which keeps plans short and lets a lost executor's part be read again.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = both.union(both.select("other", "node")).distinct().checkpoint()
    labels = (
        both.groupBy("node").agg(F.min("other").alias("other"))
        .select("node", F.least("node", "other").alias("label")).checkpoint()
    )
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("other"), "label"), "other")
            .groupBy("node").agg(F.min("label").alias("near"))
        )
        hooked = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        jumps = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        passed = hooked.join(jumps, "label").select(
            "node", "old", F.least("label", "next").alias("label")
        ).checkpoint()
        labels = passed.select("node", "label")
        if passed.where("old != label").isEmpty():
            return labels
