"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import discard, stored


def components(links: DataFrame) -> DataFrame:
    """Every node of links (left, right) with the smallest node it can reach.

    Alternates two steps until the links stop changing: hang the larger
    neighbours of each node, then the smaller ones and the node itself, on its
    smallest neighbour. That needs few rounds for chains and stars alike, and a
    node with many links is only ever aggregated or joined.
    Returns node and component.
    """
    links = stored(links.where("left <> right").select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("to")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("least"))
        hung = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        hung = hung.where("node <> to").distinct()
        low = hung.groupBy("node").agg(F.min("to").alias("least"))
        moved = hung.join(low, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        old, links = links, stored(moved.unionByName(low.withColumnRenamed("least", "to")).distinct(), "links")
        discard(old)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return links.groupBy("node").agg(F.min("to").alias("component")).unionByName(
                links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            )
        before = now
