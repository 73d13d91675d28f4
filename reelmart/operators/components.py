"""Connected components by alternating star operations (Kiveris et al., SoCC 2014).

Each iteration halves path lengths instead of traversing one edge at a time. The number of edges
never grows, and no step collects a whole component or adjacency list in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from reelmart.operators.joins import lookup_join
from reelmart.operators.sizing import limit_partitions
from reelmart.sources.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the minimum node of its component.

    Root nodes have no row of their own in the result.
    """
    src, dst = edges.columns
    checkpointer = IterationCheckpointer()
    edges = edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    edges = checkpointer.materialize(
        limit_partitions(edges.filter("high != low").distinct())
    )
    while True:
        for star_operation in (_large_star, _small_star):
            edges = checkpointer.materialize(limit_partitions(star_operation(edges)))
        if edges.filter("moved").isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    return lookup_join(
        edges, _get_min_neighbours(edges, "low"), ["low"], "left"
    ).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to its minimum neighbour."""
    needs_rewiring = col("low") != col("lowest")
    return (
        lookup_join(edges, _get_min_neighbours(edges, "high"), ["high"])
        .groupBy(
            when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
        )
        .agg(bool_or(col("moved") | needs_rewiring).alias("moved"))
    )
