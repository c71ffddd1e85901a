"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, least, posexplode

from tiffin.operators.skew import salted_join
from tiffin.sources.scratch import Scratch


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to the smallest node in its component as ``root``.

    Roots themselves have no output row. The number of iterations is logarithmic in the component size,
    and a node's neighbours are only aggregated or joined, never collected into a list.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    edges = scratch.keep(edges.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(_large_star(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return edges.join(_min_neighbours(edges), "node").selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_neighbours, "root", "left", spread_by="node")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return (
        endpoints.groupBy("end")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
