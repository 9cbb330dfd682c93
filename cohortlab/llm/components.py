"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for links between columns a and b.

    Every round gives each node the smallest label among its neighbours and
    then the label of that label, so that paths shorten by half.  Labels are
    written to the shared work folder after each round; nothing is collected
    but the number of changes.  Nodes without links don't appear.
    """
    both = written(
        links.where(F.col("a") != F.col("b"))
        .select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        .select("l.a", "l.b")
        .distinct(),
        "links",
    )
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        lowest = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("lowest"))
            .join(labels, F.col("a") == labels["node"])
            .select("node", "component", F.least("lowest", "component").alias("target"))
        )
        onward = labels.select(F.col("node").alias("target"), F.col("component").alias("further"))
        stepped = written(
            lowest.join(onward, "target").select("node", F.col("component").alias("before"), F.least("target", "further").alias("component")),
            "labels",
        )
        labels = stepped.select("node", "component")
        if stepped.where(F.col("before") != F.col("component")).isEmpty():
            return labels
