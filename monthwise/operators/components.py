"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in a
logarithmic number of iterations even on a long chain, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from monthwise.operators.skew import salted_join
from monthwise.scratch import checkpoint_to_scratch


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, parent)``, mapping each non-root node to its component's minimum node."""
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    graph = checkpoint_to_scratch(oriented_edges.distinct())
    while not _is_star_forest(graph):
        graph = checkpoint_to_scratch(
            _small_star(checkpoint_to_scratch(_large_star(graph)))
        )
    return graph


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: connect each node to its parent's minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    # Salt the join: the root of a large component is the parent of most of its nodes (a hot key).
    joined = salted_join(
        edges, grandparents, ["parent"], spread_by=["node"], how="left"
    )
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Run the small-star step: connect each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _min_parents(edges), ["node"], spread_by=["parent"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with a single parent."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("n_links")
    )
    return degrees.filter((col("end") == 0) & (col("n_links") > 1)).isEmpty()
