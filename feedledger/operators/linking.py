"""Link natural keys that the source has used for the same publications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.operators.staging import valid_rows
from feedledger.plans.components import connected_components
from feedledger.plans.joins import lookup_join, lookup_dimension
from feedledger.plans.scratch import materialize
from feedledger.schemas import NATURAL_KEY


def linked_natural_keys(feed_rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Group natural keys that share a publication id, directly or transitively.

    A key without a template in a group that has one is probably a renamed report whose downstream
    tasks have stopped. Each key's node id in the graph is the `seq` of its first row.
    """
    valid_df = valid_rows(feed_rows)
    nodes = materialize(valid_df.groupBy(*NATURAL_KEY).agg(F.min("seq").alias("node")))
    publication_nodes = lookup_dimension(valid_df, nodes, NATURAL_KEY).select(
        "seq", "publication_id", "node"
    )
    # Link all keys of a publication id to its minimum node to avoid generating pairwise edges.
    shared_ids = materialize(
        publication_nodes.groupBy("publication_id")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub < last")
    )
    edges = lookup_join(
        publication_nodes, shared_ids, ["publication_id"], like=feed_rows
    )
    components = connected_components(edges.select("node", "hub"))

    templates = dimension.select(*NATURAL_KEY, "sys_string")
    grouped_keys = materialize(
        nodes.join(components, "node", "left")
        .join(templates, list(NATURAL_KEY), "left")
        .select(
            *NATURAL_KEY,
            F.coalesce("component", "node").alias("group_seq"),
            F.isnotnull("sys_string").alias("has_template"),
        )
    )
    group_stats = grouped_keys.groupBy("group_seq").agg(
        F.count("*").alias("group_size"),
        F.bool_or("has_template").alias("group_has_template"),
    )
    return lookup_dimension(grouped_keys, group_stats, ["group_seq"]).select(
        *NATURAL_KEY, "group_seq", "group_size", "has_template", "group_has_template"
    )
