"""Connected components, by alternating small-star and large-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
converges in a polylogarithmic number of steps regardless of graph diameter, and never adds edges.
"""

from __future__ import annotations

from contextlib import ExitStack
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize, scratch_scope


def connected_components_by_value(
    df: DataFrame, node_col: str, value_col: str, root_col: str
) -> DataFrame:
    """Find connected components, treating nodes that share a non-null value as connected.

    Returns ``node_col`` and ``root_col``, the minimum node of its component. Root nodes and
    isolated nodes are omitted.
    """
    node_values = materialize(
        df.filter(col(value_col).isNotNull())
        .select(col(node_col).alias("high"), col(value_col).alias("value"))
        .distinct()
    )
    # Link each node to the minimum node with the same value to avoid generating all pairs.
    min_nodes = node_values.groupBy("value").agg(
        F.min("high").alias("low"), count("*").alias("holders")
    )
    shared_values = min_nodes.filter(col("holders") > 1).drop("holders")
    edges = lookup_join(node_values, shared_values, "value", "inner")
    return connected_components(edges.select("high", "low"), node_col, root_col)


def connected_components(
    edge_list: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Find the connected components of the undirected graph in the two-column ``edge_list``.

    Returns ``node_col`` and ``root_col``, the minimum node of its component. Roots are omitted.
    """
    endpoints = [edge_list[name] for name in edge_list.columns]
    edges = edge_list.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")))

    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    with ExitStack() as latest_scope:
        while unchanged_steps < 2:
            with scratch_scope() as scope:
                result = materialize(next(steps)(edges))
                latest_scope.close()
                latest_scope.enter_context(scope.pop_all())
            unchanged_steps = (
                unchanged_steps + 1 if result.filter("moved").isEmpty() else 0
            )
            edges = result.drop("moved")
        return materialize(
            edges.select(col("high").alias(node_col), col("low").alias(root_col))
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    moved = col("low") != col("least")
    return lookup_join(edges, _min_neighbours(edges), "high").select(
        when(moved, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        moved.alias("moved"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        lookup_join(edges, min_neighbours, "low")
        .groupBy("high", coalesce("least", "low").alias("low"))
        .agg(bool_or(col("least").isNotNull()).alias("moved"))
    )
