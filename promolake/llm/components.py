"""Connected components of links between rows, as joins that Spark spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.llm.texts import settled


def components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): each linked node with the smallest one it is connected to.

    In each round a node takes the smallest label among its neighbours and
    then its label's own label, so that paths halve; it ends when no label changes.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = settled(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                     .select(F.col("a").alias("node"), "component"), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("lower"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("jumped"))
        after = settled(lower.join(jump, "lower").select(
            "node", F.least("lower", "jumped").alias("component"), (F.least("lower", "jumped") < F.col("component")).alias("moved")), "labels")
        labels = after.select("node", "component")
        if after.where("moved").isEmpty():
            return labels
