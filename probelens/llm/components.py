"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a, b) but the components' own.

    A component is named by its smallest node, which gets no row itself; rows
    with a null node or a = b are ignored.  Alternates two steps until nothing
    changes: every node links its larger neighbours to the smallest one, then
    its smaller neighbours.  The number of steps grows with the logarithm of
    the longest chain, and no node's links are ever collected.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.union(least).distinct(), "links")
