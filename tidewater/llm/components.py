"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a long, b long``); the component is its smallest node.

    Links are rewired, in turns, from every node's larger and from its smaller neighbours to the
    smallest node next to them, until each component is a star around its smallest node. The number
    of turns grows with the logarithm of the longest path. Minima are aggregated before
    they are joined back, so a node with very many links is spread over tasks.
    """
    edges = checkpoint(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct())
    before = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpoint(smaller.union(lowest.select("u", F.col("m").alias("v"))).filter("u <> v").distinct())
        # The links are stars, and stay as they are, once a turn changes neither number nor sum.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.col("v").cast("decimal(38,0)")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
