"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in a chain's length and the number of edges never grows. Each step is a ``min``
aggregate and a join, so no task has to hold all the neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, materialize_with_metrics


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the ``lowest`` node in its component.

    The lowest node of each component has no row of its own.
    """
    endpoint_cols = links.columns
    edges = links.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.where(F.col("high") != F.col("low")).distinct(), "edges")
    while True:
        next_edges = _small_star(_large_star(edges))
        edges, metrics = materialize_with_metrics(
            next_edges, "edges", moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("lowest")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's higher neighbours to its lowest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return skew_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and its lower neighbours, to its lowest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_unchanged = F.col("low") == F.col("lowest")
    return (
        skew_join(edges, min_neighbours, ["high"])
        .select(
            F.when(is_unchanged, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | ~is_unchanged).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
