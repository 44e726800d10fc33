"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of steps grows with the
logarithm of a component's size, not with its diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotwatch.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to the minimum node in its ``component``; the minimum node itself is omitted.

    ``edges`` has the columns ``left`` and ``right``.
    """
    parent_edges = edges.filter(F.col("left") != F.col("right")).select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("parent"),
    )
    while not _is_star_forest(parent_edges):
        parent_edges = scratch.save(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "component")


def _find_min_parents(edges: DataFrame, of: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", of)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = edges.join(_find_min_parents(edges, of="parent"), "parent", "left")
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_find_min_parents(edges, of="node"), "node")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("links") > 1)).isEmpty()
