"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and even a long chain converges in a number of iterations polylogarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.plans.joins import lookup_join
from feedledger.plans.scratch import materialize, scratch_path, write_with_metrics


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Label each `node` in an edge list with its `component`, the minimum reachable node id.

    Nodes with no edge to another node are omitted.
    """
    src_col, dst_col = node_pairs.columns
    edges = node_pairs.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while True:
        edges = materialize(edges.filter("high <> low").distinct())
        nodes, metrics = write_with_metrics(
            _neighbourhoods(edges),
            scratch_path(node_pairs.sparkSession, "components"),
            # At convergence the graph is a forest of stars, where only centres have degree > 1.
            {"unsettled": F.count_if(F.expr("component < node AND degree > 1"))},
        )
        if not metrics["unsettled"]:
            return nodes.drop("degree")
        edges = _small_star(_large_star(edges, nodes))


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("component"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with the minimum node in that endpoint's neighbourhood."""
    min_neighbours = nodes.select(F.col("node").alias("low"), "component")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.col("component").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, min_neighbours, ["high"]).select(
        new_high.alias("high"), F.col("least").alias("low")
    )
