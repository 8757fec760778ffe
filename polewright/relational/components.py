"""Connected components of a graph represented as an edge list.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). A path of n edges takes about log n iterations, the edge count never grows,
and each iteration uses only aggregations and lookup joins, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.relational.joins import union_by_name, lookup
from polewright.runtime.scratch import IterationCheckpointer, materialize


def connected_components(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the smallest node in that component.

    Edges are undirected. Edges with a null endpoint are ignored.
    """
    links = links.dropna(subset=[src_column, dst_column]).select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    links = materialize(links.distinct())
    stars = links.where(F.col("high") != F.col("low"))
    checkpointer = IterationCheckpointer(links.sparkSession)
    while not _has_converged(stars):
        stars = checkpointer.next(_small_star(_large_star(stars)))

    self_loops = links.select(
        F.explode(F.array("high", "low")).alias("high")
    ).withColumn("low", F.col("high"))
    return (
        union_by_name(stars, self_loops)
        .groupBy(F.col("high").alias("node"))
        .agg(F.min("low").alias("component"))
    )


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("high", "low")
    return lookup(links, min_neighbours, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(links, _get_min_neighbours(links), ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("links")
    )
    return nodes.where((F.col("has_lower") == 1) & (F.col("links") > 1)).isEmpty()
