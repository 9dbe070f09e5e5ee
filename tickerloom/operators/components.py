"""Connected components of an undirected graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, minimum node of its component)`` for the two-column ``edges``. Minimum nodes get no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never grows, and even a long chain converges in a logarithmic number of iterations.
    """
    src, dst = edges.columns
    pairs = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    while True:
        pairs = materialize(
            pairs.filter(F.col("high") != F.col("low")).distinct(), "edges"
        )
        if _is_star_forest(pairs):
            return pairs
        pairs = _small_star(_large_star(pairs))


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge new edges into the task-local union-find array ``roots`` and return each node's minimum connected node."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_min_neighbours(pairs: DataFrame, node_column: str) -> DataFrame:
    return pairs.groupBy("high").agg(F.min("low")).toDF(node_column, "lowest")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours.

    The root of a giant star is a hot key, and Spark splits the skewed join only if both sides are materialized.
    """
    joined = pairs.join(
        materialize(_find_min_neighbours(pairs, "low"), "lowest"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(pairs, "high")
    return min_neighbours.union(
        pairs.join(min_neighbours, "high").select("low", "lowest")
    ).toDF("high", "low")


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = pairs.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_high") * F.count("*")).alias("edges"))
        .filter("edges > 1")
        .isEmpty()
    )
