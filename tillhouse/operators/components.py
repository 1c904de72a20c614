"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The iteration count is logarithmic in the longest path length, and the edge count never grows.
A node's neighbours are only aggregated to their minimum, never collected.
"""

from __future__ import annotations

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

from tillhouse.operators.joins import lookup, union_all
from tillhouse.scratch import spool


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node ID in its ``component``.

    ``edges`` must have two non-null columns. Direction, self-loops and duplicates are ignored.
    """
    node_cols = edges.columns
    graph = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    graph = spool(graph.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(graph):
        graph = spool(_small_star(_large_star(graph)))
    roots = graph.select(col("low").alias("high"), "low").distinct()
    return union_all(graph, roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _min_neighbours(edges), ["high"])
    return joined.select(source.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
