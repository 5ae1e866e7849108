"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlog.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node of its neighbourhood."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = stored(both.groupBy("node").agg(F.min("other").alias("m"))
                   .select("node", F.least("node", "m").alias("root")), "star")
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = stored(links.groupBy("high").agg(F.min("low").alias("root")), "star")
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(least).filter("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` holds pairs ``high``, ``low`` of comparable node ids with
    ``high > low``. Each round keeps the components and shortens their
    paths, so the number of rounds grows with the logarithm of the longest
    path. Every round is a stored table: no lineage builds up, and both
    sides of each join arrive by a plain shuffle that Spark can split when
    one node has very many links. Nodes without links are not returned.
    """
    links = stored(links.select("high", "low").distinct(), "links")
    before = None
    while True:
        links = stored(_small_star(stored(_large_star(links), "links")), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
