"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with path length, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from quotemart.operators.frames import join_aggregate
from quotemart.sources.scratch import materialize_keys


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has the same two columns, with each row linking a node to any smaller node.
    """
    while True:
        edges = materialize_keys(edges.distinct(), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the node in ``endpoint_col`` and all its neighbours."""
    min_neighbours_df = (
        edges.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "least")
    )
    return join_aggregate(edges, min_neighbours_df, [endpoint_col], "left").withColumn(
        "least", coalesce("least", endpoint_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbours."""
    return _with_min_neighbour(edges, "root").select("node", col("least").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return _with_min_neighbour(edges, "node").select(
        new_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("root", "node")).alias("is_greater", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_greater").alias("leaf"), count("*").alias("edges")
    )
    return degrees_df.where((col("leaf") == 1) & (col("edges") > 1)).isEmpty()
