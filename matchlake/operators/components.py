"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths shrink
geometrically, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from matchlake.operators.joins import skew_safe_join
from matchlake.sources.scratch import materialize


def with_connected_component(
    df: DataFrame, node_column: str, edges: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column` with the minimum node in each row's connected component, given two-column `edges`."""
    components = _contract_to_stars(edges.toDF("a", "b")).toDF(
        node_column, output_column
    )
    return skew_safe_join(df, components, [node_column]).withColumn(
        output_column, coalesce(output_column, node_column)
    )


def build_group_edges(
    df: DataFrame, group_columns: list[str], node_column: str
) -> DataFrame:
    """Return edges that connect every node in a group to the group's minimum node."""
    group_bounds = df.groupBy(*group_columns).agg(
        F.min(node_column).alias("_least"), F.max(node_column).alias("_greatest")
    )
    return skew_safe_join(
        df, group_bounds.filter("_least != _greatest"), group_columns, "inner"
    ).select(node_column, "_least")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return edges (high, low) that link each component's minimum node directly to all its other nodes."""
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, leads_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(leads_down) AND count(*) > 1 AS busy"))
        .filter("busy")
        .isEmpty()
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = skew_safe_join(
        edges, _find_min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = skew_safe_join(edges, _find_min_neighbours(edges), ["high"], "inner")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
