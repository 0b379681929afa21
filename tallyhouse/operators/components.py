"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter. Each step
aggregates a minimum per node and joins it back, so a high-degree node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
)

from tallyhouse.operators.joins import balanced_join
from tallyhouse.storage.scratch import materialize


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``undirected_edges`` (columns ``a``, ``b``) with the minimum node of its ``component``."""
    edges = undirected_edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("neighbour")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    roots = edges.select(col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood. Edges point to the smaller node."""
    min_neighbours = edges.groupBy(col("node").alias("neighbour")).agg(
        F.min("neighbour").alias("least")
    )
    joined = balanced_join(edges, min_neighbours, "neighbour", "left")
    return joined.select("node", coalesce("least", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    neighbour_edges = (
        balanced_join(edges, min_neighbours, "node")
        .filter("neighbour != least")
        .select("neighbour", "least")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "neighbour").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edge, incoming or outgoing."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count_if(col("end") == 0).alias("outgoing"), count("*").alias("degree")
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()
