"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in a roughly logarithmic number of iterations regardless of graph diameter. It uses only
aggregations and joins, so no component has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from navledger.operators.joins import join_lookup
from navledger.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its connected component.

    Input and output have the columns ``node`` and ``lower``, with ``lower < node``. The minimum
    node of a component has no row of its own.
    """
    edges = materialize(edges.select("node", "lower").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["node", "lower"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("degree"), bool_or(col("end") == "node").alias("points_down")
    )
    return degrees.filter(col("points_down") & (col("degree") > 1)).isEmpty()


def _with_lowest_neighbour(edges: DataFrame, endpoint_col: str, how: str) -> DataFrame:
    """Add ``lowest``, the minimum of the smaller neighbours of the node in ``endpoint_col``.

    Uses a skew-aware join to split the edges of high-degree nodes across tasks.
    """
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("lower").alias("lowest")
    )
    lookup_df = materialize(
        min_neighbours.toDF(endpoint_col, "lowest"), "lowest-neighbours"
    )
    return join_lookup(edges, lookup_df, [endpoint_col], how)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    joined = _with_lowest_neighbour(edges, "lower", "left")
    return joined.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = _with_lowest_neighbour(edges, "node", "inner")
    src_node = when(col("lower") == col("lowest"), col("node")).otherwise(col("lower"))
    return joined.select(
        src_node.alias("node"), col("lowest").alias("lower")
    ).distinct()
