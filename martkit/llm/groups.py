"""Process groups of similar rows without loading a large group or enumerating its pairs in a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    mode,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from martkit.llm.batches import map_partitions
from martkit.operators.components import connected_components
from martkit.operators.skew import fanout_join, lookup_join
from martkit.runtime.scratch import stage

# Maximum number of links that one task merges in memory (8 MB of ids).
LINKS_PER_TASK = 500_000


def elect_leaders(
    df: DataFrame, keys: Column, priority: Column, winner: Column | None = None
) -> DataFrame:
    """Return ``(node, leader)``, mapping each row to another that is likely a near duplicate, if there is one.

    For each of a row's ``keys``, the highest-``priority`` row with that key is a candidate. The most frequent
    candidate becomes the leader, unless ``winner`` supplies another aggregate over the ``nominee`` column.
    Almost all near duplicates in a group therefore get the same leader, even though their keys differ.
    """
    node_keys = df.select(
        "node", priority.alias("priority"), explode(keys).alias("key")
    )
    candidates = (
        node_keys.groupBy("key")
        .agg(
            F.max(struct("priority", "node"))["node"].alias("nominee"),
            count("*").alias("holders"),
        )
        .filter(col("holders") > 1)
    )
    votes = lookup_join(node_keys.select("node", "key"), candidates, ["key"], "inner")
    winner = mode("nominee", deterministic=True) if winner is None else winner
    leaders = votes.groupBy("node").agg(winner.alias("leader"))
    return leaders.filter(col("leader") != col("node"))


def paired_blocks(
    pairs: DataFrame, members: DataFrame, blocks_per_group: DataFrame
) -> DataFrame:
    """Expand group ``pairs`` ``(a, b)`` into one row per combination of their blocks, ``members_a`` and ``members_b``.

    ``members`` has the columns ``group`` and ``node``, and its rows become the elements of the blocks.
    ``blocks_per_group`` has ``group`` and the number of ``blocks`` needed to keep each block small.
    """
    member = struct(*[name for name in members.columns if name != "group"])
    blocks = stage(
        lookup_join(members, blocks_per_group, ["group"], "inner")
        .groupBy("group", pmod(xxhash64("node"), "blocks"))
        .agg(sort_array(collect_list(member)).alias("members"))
        .select("group", "members")
    )
    with_members_a = fanout_join(pairs, blocks.toDF("a", "members_a"), ["a"], "inner")
    return fanout_join(
        with_members_a, blocks.toDF("b", "members_b"), ["b"], "inner", skewed_like=pairs
    )


def find_min_id_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, component)``, labelling each node with the minimum id in its connected component.

    ``links`` is a two-column edge list. The minimum node of each component is omitted from the result.
    Each task first contracts its own links to star graphs. If few links remain, one more pass on a single
    partition completes the merge; otherwise the graph is contracted across the cluster.
    """
    stars = stage(_contract_to_stars(links, links_per_task))
    if stars.count() <= links_per_task:
        return stage(_contract_to_stars(stars.coalesce(1), links_per_task))
    labelled = stage(
        connected_components(stars.toDF("node", "neighbour")).toDF("node", "name")
    )
    min_ids = labelled.groupBy("name").agg(F.min("node").alias("component"))
    return stage(
        lookup_join(labelled, min_ids, ["name"])
        .drop("name")
        .filter(col("node") != col("component"))
    )


def _contract_to_stars(links: DataFrame, links_per_task: int) -> DataFrame:
    def contract_partition(batches):
        buffer, num_links = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            num_links += batch.num_rows
            if num_links > links_per_task:
                yield _union_find(np.hstack(buffer))
                buffer, num_links = [], 0
        if buffer:
            yield _union_find(np.hstack(buffer))

    return map_partitions(links, contract_partition, "node long, component long")


def _union_find(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on a 2 x N array of ids, hooking larger roots under smaller ones and applying pointer jumping."""
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    roots = node_indices.reshape(endpoints.shape)
    while (roots := roots[:, roots[0] != roots[1]]).size:
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots = parent[roots]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]
