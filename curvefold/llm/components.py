"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvefold.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for links ``a, b``; a component is its smallest node.

    In each round a node takes the smallest label among itself and its
    neighbours, then the label of that label, until nothing changes. Nodes with
    many links are pre-aggregated, and their joins can be split.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = cut_lineage(both.where("a is not null and b is not null").distinct())
    labels = cut_lineage(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component"))
                         .withColumnRenamed("a", "node"))
    changed = True
    while changed:
        offers = edges.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        best = (labels.select("node", "component", F.col("component").alias("old"))
                .unionByName(offers.withColumn("old", F.lit(None).cast("bigint")))
                .groupBy("node").agg(F.min("component").alias("near"), F.max("old").alias("old")))
        above = labels.select(F.col("node").alias("near"), F.col("component").alias("up"))
        labels = cut_lineage(best.join(above, "near", "left").select(
            "node", F.least("near", "up").alias("component"), "old"))
        changed = bool(labels.where("component <> old").limit(1).count())
        labels = labels.select("node", "component")
    return labels
