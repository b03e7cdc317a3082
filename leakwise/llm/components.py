"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of `edges` (a, b).

    Every node takes the smallest label among its neighbours and then the label of that label, so
    the number of passes grows with the logarithm of a component's length. Labels are checkpointed
    after each pass.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        moved = (
            labels.join(jump, "component")
            .join(near, "node")
            .select("node", F.least("far", "near").alias("component"), (F.least("far", "near") < F.col("component")).alias("moved"))
            .checkpoint()
        )
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels
