"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.store import saved


def _stars(links: DataFrame, kept) -> DataFrame:
    """Link the neighbours of each node ``u`` to the least of them and ``u``; ``kept`` picks which neighbours."""
    least = saved(links.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("least")), "least")
    return links.join(least, "u").where(kept).select(F.col("v").alias("u"), F.col("least").alias("v"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a link; ``component`` is its least node.

    Links are turned into stars around ever smaller nodes until nothing changes:
    first each node links its larger neighbours to its least neighbour, then its
    smaller ones. The number of rounds grows with the logarithm of a chain's
    length. Links with a null end or to the node itself are ignored; an empty
    table gives no rows. A node with very many links is only ever aggregated or
    joined to a stored table, both of which Spark spreads over many tasks.
    """
    links = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u != v")
    links = saved(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        large = saved(_stars(both, F.col("v") > F.col("u")).distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("v"))
        small = _stars(large, F.lit(True)).where("u != v")
        links = saved(small.union(least).distinct(), "links")
