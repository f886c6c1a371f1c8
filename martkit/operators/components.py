"""Find connected components of ids linked directly or transitively by shared values.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020): every node merges into its neighbour with the smallest hash, using a new
seed in each iteration. An iteration removes a constant fraction of the nodes on average, so the
number of iterations is logarithmic and each processes less data than the last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from martkit.functions.values import all_not_null
from martkit.operators.skew import lookup_join
from martkit.runtime.scratch import stage


def shared_value_links(
    df: DataFrame, node_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Build ``(node, neighbour)`` edges between ids that share a value in one of ``link_cols``.

    Each id is linked to the smallest id with the same value, so n ids produce n - 1 edges instead of
    all pairs. The columns must have the same type. Nulls produce no edges.
    """
    node_values = df.select(
        col(node_col).alias("node"),
        posexplode(array(*link_cols)).alias("kind", "value"),
    ).filter(all_not_null("node", "value"))
    shared_values = (
        node_values.groupBy("kind", "value")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("greatest"))
        .filter(col("neighbour") != col("greatest"))
        .drop("greatest")
    )
    return lookup_join(node_values, shared_values, ["kind", "value"], "inner").select(
        "node", "neighbour"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another. The component id is an arbitrary member."""
    edges = _stage_edges(links)
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        edges = _stage_edges(_contract(edges, leaders))

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        leader_labels = labels.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        labels = lookup_join(leaders, leader_labels, ["leader"]).select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return labels.withColumnRenamed("leader", "component")


def resolve_linked_groups(
    members: DataFrame, node_col: str, links: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the component ``size`` and representative (``head``) for each of the distinct ``members``.

    The representative is the first member when sorted by ``order`` and then by id.
    """
    components = connected_components(links).withColumnRenamed("node", node_col)
    labelled_members = stage(
        members.join(components, node_col, "left").withColumn(
            "component", coalesce("component", node_col)
        )
    )
    component_stats = labelled_members.groupBy("component").agg(
        F.min(struct(*order, node_col))[node_col].alias("head"),
        count("*").alias("size"),
    )
    return lookup_join(
        labelled_members.select(node_col, "component"), component_stats, ["component"]
    ).drop("component")


def _stage_edges(links: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and stage the result."""
    min_node = least("node", "neighbour")
    max_node = greatest("node", "neighbour")
    edges = links.filter(min_node != max_node).select(
        min_node.alias("node"), max_node.alias("neighbour")
    )
    return stage(edges.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    node_hash = xxhash64(lit(seed), "node")
    neighbour_hash = xxhash64(lit(seed), "neighbour")
    candidates = edges.select(
        when(node_hash <= neighbour_hash, col("node"))
        .otherwise(col("neighbour"))
        .alias("leader"),
        least(node_hash, neighbour_hash).alias("rank"),
        explode(array("node", "neighbour")).alias("end"),
    )
    return candidates.groupBy(col("end").alias("node")).agg(
        min_by("leader", "rank").alias("leader")
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    joined_df = lookup_join(edges, leaders, ["node"])
    neighbour_leaders = leaders.toDF("neighbour", "far_leader")
    joined_df = lookup_join(
        joined_df, neighbour_leaders, ["neighbour"], skewed_like=edges
    )
    return joined_df.select(
        col("leader").alias("node"), col("far_leader").alias("neighbour")
    )
