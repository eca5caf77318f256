"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewise.llm.frames import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its smallest reachable ``root``, given edges with ``root < node``.

    The smallest node of a component has no output row. The iteration count is logarithmic in the
    component size, the edge count never grows, and a node's neighbours are only combined through
    partial aggregation.
    """
    edges = scratch.keep(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = scratch.keep(_small_star(_large_star(edges, scratch)))
        scratch.discard(previous_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_roots = scratch.keep(_min_neighbours(edges).withColumnRenamed("node", "root"))
    return edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edge_exprs = "if(root = lowest, node, root) AS node", "lowest AS root"
    return edges.join(_min_neighbours(edges), "node").selectExpr(*edge_exprs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_child)")
    role_counts = endpoints.groupBy("id").agg(
        F.expr("sum(is_child) + max(1 - is_child) AS roles")
    )
    return role_counts.filter("roles > 1").count() == 0
