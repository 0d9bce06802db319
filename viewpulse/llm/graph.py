"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.session import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: the smallest node that it can reach.

    links has two long columns, in either direction and with repeats. Each round
    hands the smallest label over every link and then takes the label's own
    label, so that long chains shorten quickly. Only tables move: no node's
    neighbours meet in one task, because minima are combined before the shuffle.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.col(a).alias("node"), F.col(b).alias("other"))
    pairs = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
    pairs = stored(pairs, "links")
    labels = stored(pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        told = pairs.join(labels, "node").select(F.col("other").alias("node"), "component")
        nearer = labels.unionByName(told).groupBy("node").agg(F.min("component").alias("component"))
        nearer = stored(nearer, "labels")
        further = nearer.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = stored(nearer.join(further, "component").select("node", F.col("further").alias("component")), "labels")
