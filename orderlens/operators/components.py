"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths halve
with every step and the edge count never grows. Each step is an aggregation and a join, so no task
ever holds a whole component or all neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from orderlens.operators.joins import join_lookup
from orderlens.storage.scratch import IterationCheckpointer, stage


def connected_components(
    nodes: DataFrame, id_col: str, raw_edges: DataFrame
) -> DataFrame:
    """Add ``component``, the lowest ``id_col`` value in each node's connected component.

    ``raw_edges`` has two columns of node ids. Edge direction and duplicates are ignored.
    """
    src, dst = (col(name) for name in raw_edges.columns)
    checkpointer = IterationCheckpointer()
    edges = checkpointer.stage(
        _distinct_edges(
            raw_edges.filter(src != dst), greatest(src, dst), least(src, dst)
        )
    )
    while not _is_star_forest(edges):
        edges = checkpointer.stage(_small_star(_large_star(edges)))
    roots = edges.select(col("high").alias(id_col), col("low").alias("component"))
    return nodes.join(roots, id_col, "left").withColumn(
        "component", coalesce("component", id_col)
    )


def with_component_totals(members: DataFrame, *aggs: Column) -> DataFrame:
    """Join per-component aggregates onto ``members`` without shuffling a whole component to one task."""
    members = stage(members)
    return join_lookup(
        members, members.groupBy("component").agg(*aggs), ["component"], "inner"
    )


def _distinct_edges(df: DataFrame, high: Column, low: Column) -> DataFrame:
    return df.select(high.alias("high"), low.alias("low")).distinct()


def _lowest_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_alias, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    joined = join_lookup(edges, _lowest_neighbours(edges, "low"), ["low"])
    return _distinct_edges(joined, col("high"), coalesce("lowest", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    joined = join_lookup(edges, _lowest_neighbours(edges, "high"), ["high"], "inner")
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _distinct_edges(joined, child, col("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(count("*").alias("links"), bool_or(col("end") == "high").alias("hangs"))
        .filter(col("hangs") & (col("links") > 1))
        .isEmpty()
    )
