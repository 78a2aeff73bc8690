"""Connected components of a graph of any size and diameter.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows, and in practice the
number of iterations is logarithmic in the size of the largest component. Each step is a min
aggregation and a skew-tolerant join, so no task ever holds a node's whole neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringrank.functions.columns import named
from ringrank.operators.joins import lookup_join, skew_join
from ringrank.storage.scratch import ScratchFolder


def link_by_shared_value(
    node_values: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Build an edge from each node to the minimum node sharing its value, avoiding all pairs.

    ``node_values`` is read twice and should be materialized.
    """
    min_nodes = (
        node_values.groupBy(value_col)
        .agg(*named(low=f"min({node_col})", top=f"max({node_col})"))
        .filter("low < top")
    )
    return lookup_join(node_values, min_nodes, value_col).selectExpr(
        f"{node_col} AS high", "low"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to ``root``, its component's minimum node.

    Root nodes have no row of their own in the output.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    scratch = ScratchFolder(edges.sparkSession)
    edges = scratch.keep(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while True:
        edges = scratch.supersede(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*named(parent="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with its parent (minimum lower neighbour), if any."""
    parents = _find_parents(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, parents, "low", "left").selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum node among them."""
    return (
        skew_join(edges, _find_parents(edges), "high")
        .groupBy(*named(high="if(low = parent, high, low)", low="parent"))
        .agg(*named(moved="bool_or(moved OR low != parent)"))
    )
