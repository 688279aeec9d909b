"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.groups import with_least
from feedlens.llm.storage import stored


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges with the larger end in ``u``; loops and null ends go."""
    return edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = with_least(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), "u", "v", "v", "m")
    return _ordered(both.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    near = with_least(edges, "u", "v", "v", "m")
    # The smallest neighbour's own row ties the node itself.
    return _ordered(near.select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every end of
    an edge ``u``-``v``.

    Alternates large-star and small-star steps, which keep the number of edges
    from growing, until every component is one star around its smallest node.
    The rounds grow with the logarithm of the graph's longest path, and the edges
    of a node with very many are spread over tasks.  An empty edge table gives an
    empty result."""
    edges, before = stored(_ordered(edges), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = stored(_small_star(_large_star(edges)), "links")
    hubs = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return hubs.unionByName(edges.select(F.col("u").alias("node"), F.col("v").alias("component")))
