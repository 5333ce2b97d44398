"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of steps grows only logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import materialise
from shelfcast.llm.skew import with_group_aggregates


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrise_edges(edges), ["node"], "other", low=F.min("other")
    )
    new_edges = neighbours.filter("other > node").select(
        "other", F.least("node", "low")
    )
    return new_edges.toDF("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_aggregates(
        edges, ["node"], "root", low=F.min("root")
    )
    new_edges = smaller_neighbours.selectExpr("if(root = low, node, root)", "low")
    return new_edges.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    degrees = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.min("other").alias("low"))
    )
    return degrees.filter("edges > 1 AND low < node").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Root nodes have no row of their own in the result.
    """
    endpoints = edges.toDF("one", "other").filter("one != other")
    directed_edges = endpoints.select(
        F.greatest("one", "other"), F.least("one", "other")
    )
    edges = materialise(directed_edges.toDF("node", "root").distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "components")
    return edges
