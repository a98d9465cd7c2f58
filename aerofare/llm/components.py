"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofare.workspace import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.filter("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links``, whose two columns hold ids.

    The component is the smallest id reachable. Links of a node to itself and links
    with a null end are ignored; repeated links count once; without links the result
    is empty. Each step is written to the workspace, so no lineage builds up, and the
    steps end when one leaves all links as they were: every node then hangs directly
    on the smallest node of its component.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, before = stored(spark, links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "component")
        before = state
        links = stored(spark, _small_star(_large_star(links)), "links")
