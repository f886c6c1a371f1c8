"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying candidates exactly.

1. Vectors that share nearest directions are grouped around a leader. Those within half the threshold
   angle of it form a ball: every pair is linked, so links are counted without comparisons. The rest
   within the full angle form a shell, which is connected through the leader.
2. A vector's filter ids take more space than the vector, and almost all of its filters contain no other
   vector. They are therefore decoded and pruned a few codes at a time, and only shared filters are stored.
3. The groups in a filter are split into tiles of bounded size. One matrix product per tile finds the
   groups close enough to link, so a hot filter is never expanded into all of its pairs.
4. Candidate groups are compared block by block to get each vector's link count.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from martkit.functions.values import zero_if_null
from martkit.llm.arrays import RaggedArray, mix64, factorize, prefix_sums
from martkit.llm.batches import chunk_bounds, map_batches, deduplicate_by_id
from martkit.llm.cap_filters import ProductCodes
from martkit.llm.groups import elect_leaders, find_min_id_components, paired_blocks
from martkit.llm.sharing import find_duplicate_entries
from martkit.llm.staging import settled
from martkit.operators.skew import lookup_join
from martkit.runtime.scratch import stage

BLOCK_VECTORS = 256
BLOCK_GROUPS = 512
CODES_PER_PASS = 32
_VOTES = 8
_CELLS_PER_PRODUCT = 1 << 20

# Tolerance in radians, larger than any rounding error in an angle.
_MARGIN = 1e-6


@settled
def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, recall: float = 0.995
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id)``: each vector's link count and its connected component's minimum id.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. There are no
    false positives. A pair exactly at the threshold is found with probability ``recall``, closer pairs more often.

    Null vectors, zero vectors and vectors with a null or non-finite element have no links, and vectors
    of different lengths are never linked. Rows with a null id are dropped, duplicate ids are resolved by
    keeping the greatest ``embedding``, and other columns are ignored.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold and the recall must lie strictly between 0 and 1"
        )
    nodes = vectors.select(
        col("vec_id").cast("long").alias("node"), "embedding"
    ).filter(isnotnull("node"))
    num_vectors, dimension = nodes.agg(
        count("*"), zero_if_null(F.max(array_size("embedding")))
    ).first()
    codes = ProductCodes(dimension, num_vectors, threshold, recall)
    max_angle = math.acos(threshold)

    members, groups = _build_groups(
        stage(deduplicate_by_id(nodes, "node", "embedding")), codes, max_angle
    )
    candidates = stage(_candidate_groups(members, groups, codes, max_angle))
    group_ids = candidates.select(explode(array("a", "b")).alias("group")).distinct()
    block_counts = groups.join(group_ids, "group").select(
        "group", ceil(col("size") / BLOCK_VECTORS).alias("blocks")
    )
    block_pairs = paired_blocks(
        candidates, members.drop("inner_links"), stage(block_counts)
    )
    links = stage(_verify_block_pairs(block_pairs, codes.dimension, threshold))

    components = find_min_id_components(links.select("a", "b")).toDF(
        "group", "component"
    )
    labelled = lookup_join(members.drop("embedding"), components, ["group"])
    return labelled.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).select(
        col("node").alias("vec_id"),
        (col("inner_links") + zero_if_null("links")).alias("n_links"),
        coalesce("component", "group").alias("component_id"),
    )


def _to_unit_vectors(column: pa.Array, dimension: int) -> np.ndarray:
    """Return L2-normalized, zero-padded vectors in double precision. Invalid vectors become all zeros."""
    vectors = RaggedArray.from_arrow(column)
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.sizes[:, None]] = vectors.values
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(0.5)


def _keys(direction_ids: RaggedArray, embeddings: pa.Array) -> RaggedArray:
    """Hash each vector's direction ids with its length, so that vectors of different lengths share no join keys."""
    length_hashes = mix64(RaggedArray.from_arrow(embeddings).sizes.astype(np.uint64))
    return direction_ids.with_values(
        mix64(
            direction_ids.values.view(np.uint64) + length_hashes[direction_ids.owners]
        )
    )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _assign_leaders(
    vectors: DataFrame, codes: ProductCodes, max_angle: float
) -> DataFrame:
    """Return ``(node, leader, angle)`` for vectors linked to the leader of one of their nearest directions."""

    def compute_keys(batch):
        nearest = codes.nearest(
            _to_unit_vectors(batch["embedding"], codes.dimension), slice(_VOTES)
        )
        yield batch["node"], _keys(nearest, batch["embedding"]).to_lists()

    def verify_leaders(batch):
        angles = _cosines_to_angles(
            np.vecdot(
                *(
                    _to_unit_vectors(batch[name], codes.dimension)
                    for name in ("embedding", "centre")
                )
            )
        )
        is_linked = angles < max_angle - _MARGIN
        yield batch["node"].filter(is_linked), batch["leader"].filter(
            is_linked
        ), angles[is_linked]

    # One shared direction is enough to pick the highest-priority leader, which keeps near duplicates in one group.
    node_keys = stage(map_batches(vectors, compute_keys, "node long, keys array<long>"))
    top_candidate = max_by("nominee", xxhash64("nominee"))
    leaders = stage(
        elect_leaders(node_keys, col("keys"), xxhash64("node"), winner=top_candidate)
    )
    centres = stage(
        vectors.toDF("leader", "centre").join(
            leaders.select("leader").distinct(), "leader"
        )
    )
    with_centres = lookup_join(
        vectors.join(leaders, "node"), centres, ["leader"], "inner", skewed_like=leaders
    )
    return map_batches(
        with_centres, verify_leaders, "node long, leader long, angle double"
    )


def _build_groups(
    vectors: DataFrame, codes: ProductCodes, max_angle: float
) -> tuple[DataFrame, DataFrame]:
    """Group vectors by leader and return staged ``(members, groups)``. A group's id is its minimum member id.

    A vector with no leader is its own leader. ``inner_links`` counts the other members of the same ball.
    """
    with_leaders = vectors.select("node").join(
        _assign_leaders(vectors, codes, max_angle), "node", "left"
    )
    is_ball = coalesce(col("angle") < max_angle / 2 - _MARGIN, lit(True))
    assigned = stage(
        with_leaders.withColumns(
            {"leader": coalesce("leader", "node"), "is_ball": is_ball}
        )
    )
    aggs = (
        F.min("node").alias("group"),
        count("*").alias("size"),
        zero_if_null(F.max("angle")).alias("radius"),
    )
    groups = stage(assigned.groupBy("leader", "is_ball").agg(*aggs))
    inner_links = (
        when(col("is_ball"), col("size") - 1).otherwise(0).alias("inner_links")
    )
    memberships = lookup_join(assigned, groups, ["leader", "is_ball"], "inner").select(
        "node", "group", inner_links
    )
    return stage(vectors.join(memberships, "node")), groups


def _shared_filters(
    members: DataFrame, codes: ProductCodes, code_slice: slice
) -> DataFrame:
    """Return ``(group, filter)`` for the selected codes, dropping most filters that contain only one group."""

    def build_entries(batch):
        keys = _keys(
            codes.filters(
                _to_unit_vectors(batch["embedding"], codes.dimension), code_slice
            ),
            batch["embedding"],
        )
        groups = batch["group"].to_numpy()[keys.owners]
        _, unique_idx = factorize(keys.values + mix64(groups.view(np.uint64)))
        return (
            groups[unique_idx],
            keys.values[unique_idx].view(np.int64),
            keys.values[unique_idx],
        )

    return find_duplicate_entries(members, ["node"], build_entries).toDF(
        "group", "filter"
    )


def _candidate_groups(
    members: DataFrame, groups: DataFrame, codes: ProductCodes, max_angle: float
) -> DataFrame:
    """Return pairs ``(a, b)`` to verify: nearby groups in a filter, a group and its leader's, a shell and itself."""
    num_passes = math.ceil(len(codes.codes) / CODES_PER_PASS)
    pass_entries = [
        stage(_shared_filters(members, codes, slice(i, None, num_passes)))
        for i in range(num_passes)
    ]
    entries = stage(reduce(DataFrame.union, pass_entries).distinct())
    spheres = stage(_compute_bounding_spheres(members, groups, codes.dimension))
    nearby_pairs = _find_candidate_group_pairs(
        _build_tiles(entries, spheres.drop("leader_group")), codes.dimension, max_angle
    )
    leader_pairs = spheres.select(
        least("group", "leader_group").alias("a"),
        greatest("group", "leader_group").alias("b"),
    )
    shell_pairs = groups.filter(~col("is_ball") & (col("size") > 1)).select(
        "group", "group"
    )
    return (
        nearby_pairs.union(leader_pairs.filter(col("a") != col("b")))
        .union(shell_pairs)
        .distinct()
    )


def _compute_bounding_spheres(
    members: DataFrame, groups: DataFrame, dimension: int
) -> DataFrame:
    """Compute each group's int8-quantized ``centre`` and an angular ``radius`` around it that covers all members."""

    def compute_spheres(batch):
        exact = _to_unit_vectors(batch["embedding"], dimension)
        quantized = np.rint(
            127 * exact / np.abs(exact).max(axis=1, keepdims=True).clip(1 / dimension)
        )
        error = _cosines_to_angles(
            np.vecdot(exact, quantized) / np.linalg.norm(quantized, axis=1).clip(1)
        )
        centres = RaggedArray.of_sizes(
            quantized.astype(np.int8).ravel(), np.full(len(exact), dimension)
        )
        yield batch["group"], batch["leader_group"], centres.to_binary(), batch[
            "radius"
        ].to_numpy() + error + _MARGIN

    leaders = members.select(
        col("node").alias("leader"), col("group").alias("leader_group"), "embedding"
    )
    schema = "group long, leader_group long, centre binary, radius double"
    return map_batches(leaders.join(groups, "leader"), compute_spheres, schema)


def _build_tiles(entries: DataFrame, spheres: DataFrame) -> DataFrame:
    """Split each filter's groups into blocks and build a ``tile`` of bounding spheres per block and per block pair."""
    sizes = entries.groupBy("filter").count().filter(col("count") > 1)
    filters = stage(
        sizes.select(
            "filter", ceil(col("count") / BLOCK_GROUPS).cast("int").alias("blocks")
        )
    )
    with_spheres = lookup_join(
        stage(lookup_join(entries, filters, ["filter"], "inner")),
        spheres,
        ["group"],
        "inner",
    )
    return (
        with_spheres.withColumn("block", pmod(xxhash64("group"), "blocks").cast("int"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy("filter", least("block", "partner"), greatest("block", "partner"))
        .agg(
            collect_list(struct("group", "centre", "radius", "block", "partner")).alias(
                "tile"
            )
        )
        .select("tile")
    )


def _find_candidate_group_pairs(
    tiles: DataFrame, dimension: int, max_angle: float
) -> DataFrame:
    """Return the group pairs ``(a, b)`` in each tile, pruning those that the triangle inequality rules out."""

    def prune_pairs(batch):
        spheres = batch["tile"].flatten()
        sizes = batch["tile"].value_lengths().to_numpy()
        group, radius, block, partner = (
            spheres.field(key).to_numpy()
            for key in ("group", "radius", "block", "partner")
        )
        centres = (
            RaggedArray.from_arrow(spheres.field("centre"))
            .values.view(np.int8)
            .reshape(-1, dimension)
        )
        for idx in _batch_tiles_by_size(sizes, dimension):
            vectors = centres[idx] / np.linalg.norm(centres[idx], axis=2, keepdims=True)
            tile, x, y = np.nonzero(
                _cosines_to_angles(vectors @ vectors.mT)
                <= max_angle + radius[idx, None] + radius[idx][:, None]
            )
            a, b = idx[tile, x], idx[tile, y]
            is_canonical = (group[a] < group[b]) & (block[a] == partner[b])
            yield group[a[is_canonical]], group[b[is_canonical]]

    return map_batches(tiles, prune_pairs, "a long, b long")


def _batch_tiles_by_size(sizes: np.ndarray, dimension: int) -> Iterator[np.ndarray]:
    """Yield the sphere indices of equal-sized tiles, one row per tile, in batches that fit one matrix product."""
    offsets = prefix_sums(sizes)[:-1]
    for size in np.unique(sizes).tolist():
        indices = offsets[sizes == size, None] + np.arange(size)
        for start, end in chunk_bounds(
            np.full(len(indices), size * (size + dimension)), _CELLS_PER_PRODUCT
        ):
            yield indices[start:end]


def _verify_block_pairs(
    block_pairs: DataFrame, dimension: int, threshold: float
) -> DataFrame:
    """Count each linked vector's ``links`` to the other block of a pair. Pairs within a shell are counted once."""

    def unpack_blocks(blocks: pa.Array) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        members = blocks.flatten()
        nodes = RaggedArray.of_sizes(
            members.field("node").to_numpy(), blocks.value_lengths().to_numpy()
        )
        unit_vectors = _to_unit_vectors(members.field("embedding"), dimension)
        links = np.zeros(len(members), int)
        return nodes, nodes.with_values(unit_vectors), nodes.with_values(links)

    def count_links(batch):
        sides = unpack_blocks(batch["members_a"]), unpack_blocks(batch["members_b"])
        same_group = batch["a"].to_numpy() == batch["b"].to_numpy()
        for is_same_group, nodes_a, vecs_a, links_a, nodes_b, vecs_b, links_b in zip(
            same_group, *sides[0], *sides[1]
        ):
            is_linked = vecs_a @ vecs_b.T >= threshold
            if is_same_group:
                is_linked &= nodes_a[:, None] < nodes_b
            links_a[:], links_b[:] = is_linked.sum(axis=1), is_linked.sum(axis=0)
        for nodes, _, links in sides:
            has_links = links.values > 0
            pair_idx = links.owners[has_links]
            yield nodes.values[has_links], links.values[has_links], batch["a"].take(
                pair_idx
            ), batch["b"].take(pair_idx)

    def count_links_in_chunks(batch):
        sizes = sum(
            batch[name].value_lengths().to_numpy()
            for name in ("members_a", "members_b")
        )
        for start, end in chunk_bounds(sizes, max(_CELLS_PER_PRODUCT // dimension, 1)):
            yield from count_links(batch[start:end])

    return map_batches(
        block_pairs, count_links_in_chunks, "node long, links long, a long, b long"
    )
