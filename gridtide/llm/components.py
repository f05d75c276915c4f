"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from gridtide.llm.execution import materialize
from gridtide.llm.hot_groups import with_group_summary


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the smallest reachable id) for edges from ``a`` to ``b``.

    The smallest node of each component is omitted. The number of edges never grows, and the number
    of iterations is O(log^2 n), where n is the size of the largest component.
    """
    oriented = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    edges = materialize(oriented.filter("node != other").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "edges")
    return edges.select(col("node").alias("id"), col("other").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    to_larger = _with_min_neighbour(_symmetrize_edges(edges)).filter("other > node")
    return to_larger.select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return _with_min_neighbour(edges).select(
        source.alias("node"), col("least").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    nodes = by_node.agg(F.min("other").alias("least"), count("*").alias("n"))
    return nodes.filter("least < node and n > 1").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_summary(
        edges, "node", {"least": F.min("other")}, spread_by=["other"]
    )
