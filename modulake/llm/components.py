"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modulake.sources.store import cut_lineage


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link neighbours to the least node around them: those above each node, or those up to it."""
    if not small:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    met = edges.join(least, "u")
    if small:
        met = met.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
    else:
        met = met.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return met.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node that has an edge: columns node, component.

    ``edges`` has columns u and v of one ordered type; loops and repeated edges are allowed, rows
    with a null are ignored. Alternating large-star and small-star rounds keep at most one row per
    node and neighbour, so a huge component is spread over all tasks. Rounds go on until nothing
    changes; each is written to the shared checkpoint folder.
    """
    now = cut_lineage(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        now = cut_lineage(_star(_star(now, small=False), small=True))
        new = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    found = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
