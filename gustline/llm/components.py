"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least

from gustline.llm.frames import broadcast_if_small, stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node id of its component, as `component`. The result is materialized.

    `input_edges` has two bigint columns. The minimum node of each component is omitted from the result.
    No step collects a node's neighbours, so components can be arbitrarily large.
    """
    edges = _canonicalize_edges(input_edges)
    while True:
        symmetric_edges = edges.toDF("node", "other").union(edges.select("low", "high"))
        is_lower_neighbour = col("other") < col("node")
        nodes = stored(
            symmetric_edges.groupBy("node").agg(
                least(F.min("other"), "node").alias("least"),
                (bool_or(is_lower_neighbour) & (count("*") > 1)).alias("is_inner"),
            )
        )
        if nodes.filter("is_inner").isEmpty():
            return edges.toDF("node", "component")
        min_neighbours = broadcast_if_small(
            nodes.select(col("node").alias("low"), "least")
        )
        edges = _canonicalize_edges(
            edges.join(min_neighbours, "low").select("high", "least")
        )
        min_neighbours = stored(edges.groupBy("high").agg(F.min("low").alias("least")))
        edges = _canonicalize_edges(
            edges.join(broadcast_if_small(min_neighbours), "high")
            .select("low", "least")
            .union(min_neighbours)
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    return stored(oriented_edges.filter("high > low").distinct())
