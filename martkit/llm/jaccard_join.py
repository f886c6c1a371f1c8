"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping based on it.

Uses prefix filtering with set-relation skipping (Wang, Qin, Lin, Zhang and Chang, "Leveraging
set relations in exact set similarity join", 2017):

1. Shingles are sorted by ascending frequency. Matching sets must share several prefix tokens, so
   documents with too few shared prefix tokens are pruned.
2. A set that matches a central neighbour joins that neighbour's cluster (the ``family`` column) and is
   stored as a delta from that base set. A cluster is already connected, so grouping never compares
   its members with each other.
3. Posting lists are split into blocks by set size and sorted by position. A probe skips blocks and
   block suffixes whose positions are too high to reach the required overlap.
4. The overlap of two clusters' base sets is computed once. All member overlaps are derived from it
   and the deltas.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from martkit.functions.values import zero_if_null
from martkit.llm.arrays import RaggedArray
from martkit.llm.batches import (
    select_doc_texts,
    map_batches,
    deduplicate_by_id,
    iter_text_chunks,
)
from martkit.llm.groups import elect_leaders, find_min_id_components, paired_blocks
from martkit.llm.sharing import find_duplicate_fingerprints
from martkit.llm.staging import settled
from martkit.llm.tallies import aggregate_counts
from martkit.llm.words import SPLIT_AT_WHITESPACE, Words, shingles
from martkit.operators.skew import fanout_join, lookup_join
from martkit.runtime.scratch import stage

INDEX_BLOCK_ENTRIES = 256

# Unrelated texts can share a phrase by chance, so prefixes are extended to require MIN_MATCHES shared
# tokens per candidate pair. The prefilter requires one more for every TOKENS_PER_MATCH tokens in the set.
MIN_MATCHES, TOKENS_PER_MATCH = 3, 32

# Target size of a block of cluster members, in delta shingles. Each member adds a fixed overhead of 64.
MEMBER_BLOCK_WEIGHT = 1 << 15
_MEMBER_WEIGHT = 64

# A token packs a shingle's frequency level above its hash bits, so tokens sort by ascending frequency.
_LEVELS, _HASH_BITS = 1 << 11, 52
_VOTES = 5
_LINKS_PER_BATCH = 100_000


@settled
def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sketch_cells: int = 1 << 22,
    count_links: bool = False,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labelling each connected component with its minimum id.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``threshold``. Text is split on ASCII whitespace and A-Z is lowercased. ``sketch_cells`` sets
    the size of the shingle frequency sketch; it affects performance but not the result.

    ``count_links`` adds ``n_links``, the number of other documents directly linked to each document.
    Pairs are not materialized, but counting requires a blockwise comparison within near-duplicate groups.

    A text shorter than ``width`` words yields one shingle. Null or blank text yields none and is never
    linked. Rows with a null id are dropped, duplicate ids keep the maximum text value, and other
    columns are ignored.
    """
    bounds = _JaccardBounds(threshold)
    doc_sets, sets, members = _stage_join_inputs(docs, width, bounds, sketch_cells)
    close_pairs = stage(
        _compare_bases(
            stage(_candidate_families(members, bounds)), sets, members, bounds
        )
    )
    edges = members.select("node", "family").union(
        close_pairs.filter(col("shortfall") <= 0).select("a", "b")
    )
    if not (unverified := close_pairs.filter(col("shortfall") > 0)).isEmpty():
        # Stage these edges first to avoid a second Python worker per task.
        edges = edges.union(
            stage(
                _derive_links(unverified, members, bounds, one_is_enough=True).drop(
                    "similarity"
                )
            )
        )
    components = find_min_id_components(edges)

    labels = sets.select("digest", "node").join(components, "node", "left")
    output_cols = [coalesce("component", "node", "doc_id").alias("component_id")]
    if count_links:
        labels = labels.join(
            stage(_count_links(doc_sets, sets, members, bounds)), "node"
        )
        output_cols.append(zero_if_null("n_links").alias("n_links"))
    documents = doc_sets.select("doc_id", "n_shingles", "digest")
    labelled = lookup_join(documents.filter(isnotnull("digest")), labels, ["digest"])
    all_docs = labelled.unionByName(
        documents.filter(isnull("digest")), allowMissingColumns=True
    )
    return all_docs.select("doc_id", "n_shingles", *output_cols)


@settled
def similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, sketch_cells: int = 1 << 22
) -> DataFrame:
    """Return the links that define ``near_duplicate_groups`` as ``(doc_id, other_id, similarity)``, lower id first.

    Documents with identical sets are represented by their minimum id, and the rest are paired only with
    that representative. All links between distinct sets are returned, so the output is quadratic in the
    size of a near-duplicate group. Nulls, blanks and duplicate ids are handled as in ``near_duplicate_groups``.
    """
    bounds = _JaccardBounds(threshold)
    doc_sets, sets, members = _stage_join_inputs(docs, width, bounds, sketch_cells)
    edges = _derive_links(
        _find_close_cluster_pairs(sets, members, bounds),
        members,
        bounds,
        one_is_enough=False,
    )
    doc_nodes = lookup_join(
        doc_sets.select("doc_id", "digest").dropna(),
        sets.select("digest", "node"),
        ["digest"],
    )
    return edges.union(
        doc_nodes.filter(col("node") != col("doc_id")).select(
            "node", "doc_id", lit(1.0)
        )
    )


class _JaccardBounds:
    """Integer overlap and prefix bounds for a Jaccard threshold. Sizes may be arrays or columns."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must lie above 0 and not above 1")
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

    def links(self, overlap, size_a, size_b):
        return overlap * (self.whole + self.part) >= (size_a + size_b) * self.part

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self.part // self.whole)

    def screened_prefixes(self, sets: RaggedArray) -> RaggedArray:
        sizes = sets.sizes
        return sets.cut(
            sets.starts,
            np.minimum(
                sizes - self.least_overlap(sizes) + _required_matches(sizes), sizes
            ),
        )

    def probing_prefix(self, tokens: str) -> Column:
        return F.slice(
            tokens,
            1,
            (_size(tokens) * (self.whole - self.part) / self.whole).cast("int")
            + MIN_MATCHES,
        )


def _required_matches(sizes: np.ndarray) -> np.ndarray:
    return np.minimum(MIN_MATCHES + sizes // TOKENS_PER_MATCH, sizes)


class _ShingleTokenizer:
    """Converts texts to sorted token sets using a corpus-wide shingle frequency sketch."""

    def __init__(self, texts: DataFrame, width: int, sketch_cells: int):
        self.width, self.cells = width, sketch_cells
        counts = aggregate_counts(
            texts.select("text"),
            lambda _, chunk: (self._shingles(chunk).values % sketch_cells, 1),
            sketch_cells,
        )
        unique_counts = np.unique(counts)
        self.levels = (
            np.searchsorted(unique_counts, counts) * _LEVELS // len(unique_counts)
        ).astype(np.uint16)

    def _shingles(self, texts: RaggedArray) -> RaggedArray:
        return shingles(Words(texts, SPLIT_AT_WHITESPACE).hashes(), self.width)

    def __call__(self, texts: RaggedArray) -> RaggedArray:
        hashes = self._shingles(texts)
        levels = self.levels[(hashes.values % self.cells).view(np.int64)].astype(
            np.int64
        )
        return hashes.with_values(
            levels << _HASH_BITS | (hashes.values >> 64 - _HASH_BITS).view(np.int64)
        ).to_sets()


def _size(array: Column | str) -> Column:
    return array_size(array).cast("long")


def _stage_join_inputs(
    docs: DataFrame, width: int, bounds: _JaccardBounds, sketch_cells: int
) -> tuple[DataFrame, ...]:
    """Stage and return the per-document token sets, the distinct candidate sets and their cluster memberships."""
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    texts = select_doc_texts(docs)
    doc_sets = stage(
        _build_token_sets(texts, _ShingleTokenizer(texts, width, sketch_cells), bounds)
    )
    sets = stage(
        doc_sets.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            *[first(name).alias(name) for name in ("tokens", "keys", "centrality")],
        )
    )
    return doc_sets, sets, stage(_cluster_sets(sets, bounds))


def _build_token_sets(
    texts: DataFrame, tokenizer: _ShingleTokenizer, bounds: _JaccardBounds
) -> DataFrame:
    """Return each document's shingle count, plus its token set if it passes the shared-prefix prefilter."""

    def extract_prefix_tokens(chunk: RaggedArray):
        prefixes = bounds.screened_prefixes(tokenizer(chunk))
        return (
            prefixes.owners,
            np.zeros_like(prefixes.values),
            prefixes.values.view(np.uint64),
        )

    def tokenize_batch(batch):
        for rows, chunk in iter_text_chunks(batch):
            all_sets = tokenizer(chunk)
            is_candidate = rows["shares"].fill_null(0).to_numpy() >= _required_matches(
                bounds.least_overlap(all_sets.sizes)
            )
            sets = all_sets.cut(all_sets.starts, all_sets.sizes * is_candidate)
            digests = [
                xxhash.xxh3_128_digest(tokens) if len(tokens) else None
                for tokens in sets
            ]
            prefixes = bounds.screened_prefixes(sets)
            centrality = prefixes.with_values(prefixes.values >> _HASH_BITS).reduce(
                np.add
            )
            yield rows["doc_id"], all_sets.sizes, digests, sets.to_lists(), list(
                map(_leader_election_keys, sets)
            ), centrality

    shared_counts = stage(
        find_duplicate_fingerprints(texts, extract_prefix_tokens)
        .groupBy("doc_id")
        .agg(count("*").alias("shares"))
    )
    schema = "doc_id long, n_shingles long, digest binary, tokens array<long>, keys array<long>, centrality long"
    return map_batches(
        deduplicate_by_id(texts).join(shared_counts, "doc_id", "left"),
        tokenize_batch,
        schema,
    )


def _leader_election_keys(tokens: np.ndarray) -> np.ndarray:
    """Return the smallest hashes of the mid-frequency tokens, avoiding rare edits and common boilerplate."""
    mid_tokens = tokens[len(tokens) // 5 : len(tokens) * 3 // 5 + 1]
    return np.sort(mid_tokens & (1 << _HASH_BITS) - 1)[:_VOTES]


def _cluster_sets(sets: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Assign each set a cluster (``family``, the base set's id) and its ``added``/``removed`` delta from the base."""
    leaders = stage(elect_leaders(sets, col("keys"), col("centrality")))
    tokens = sets.select("node", "tokens")
    bases = lookup_join(leaders, tokens.toDF("leader", "base"), ["leader"], "inner")
    deltas = tokens.join(bases, "node", "left").select(
        "node",
        "leader",
        _size("tokens").alias("size"),
        _size("base").alias("base_size"),
        bounds.probing_prefix("tokens").alias("prefix"),
        array_except("tokens", "base").alias("added"),
        array_except("base", "tokens").alias("removed"),
    )
    matches_leader = bounds.links(
        col("size") - _size("added"), col("size"), col("base_size")
    )
    delta_cols = [
        when(matches_leader, col(name)).otherwise(F.array()).alias(name)
        for name in ("added", "removed")
    ]
    cluster_id = (
        when(matches_leader, col("leader")).otherwise(col("node")).alias("family")
    )
    return deltas.select("node", cluster_id, "size", "prefix", *delta_cols)


def _candidate_families(members: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return cluster pairs ``(a, b)`` with a member pair that passes the length, prefix and positional filters."""
    probes = stage(
        members.select(
            "family", "size", posexplode("prefix").alias("position", "token")
        )
        .groupBy("token", "family", "size")
        .agg(F.min("position").alias("position"))
    )
    size = col("size")
    block_size = col("block_size")

    def max_overlap(set_size: Column, position: Column) -> Column:
        """Return the overlap upper bound, assuming this token is among the first ``MIN_MATCHES`` shared tokens."""
        return set_size - greatest(position - (MIN_MATCHES - 1), lit(0))

    probe_bound = max_overlap(size, col("position"))

    def passes_position_filter(entry: Column) -> Column:
        return bounds.links(
            least(probe_bound, max_overlap(block_size, entry["position"])),
            size,
            block_size,
        )

    # Sets are only probed by sets at least as large, so a shorter prefix is enough to index them.
    posting_rank = row_number().over(
        Window.partitionBy("token", "size").orderBy("position", "family")
    )
    blocks = (
        probes.filter(bounds.links(probe_bound, size, size))
        .withColumn("block", ceil(posting_rank / INDEX_BLOCK_ENTRIES))
        .groupBy("token", size.alias("block_size"), "block")
        .agg(sort_array(collect_list(struct("position", "family"))).alias("entries"))
    )
    matched_blocks = fanout_join(probes, stage(blocks), ["token"], "inner").filter(
        (block_size <= size) & passes_position_filter(col("entries")[0])
    )
    matches = matched_blocks.select(
        "family",
        size,
        explode(F.filter("entries", passes_position_filter)["family"]).alias("other"),
    )
    min_matches = least(
        lit(MIN_MATCHES), ceil(F.min(size) * bounds.part / bounds.whole)
    )
    return (
        matches.filter(col("family") != col("other"))
        .groupBy(
            least("family", "other").alias("a"), greatest("family", "other").alias("b")
        )
        .agg((count("*") >= min_matches).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _compare_bases(
    candidates: DataFrame, sets: DataFrame, members: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return candidate pairs whose members could match, with their base sets' ``shortfall`` from the threshold."""
    weight = _size("added") + _size("removed") + _MEMBER_WEIGHT
    cluster_stats = members.groupBy(col("family").alias("node")).agg(
        F.max(_size("added") * bounds.whole + _size("removed") * bounds.part).alias(
            "reach"
        ),
        ceil(F.sum(weight) / MEMBER_BLOCK_WEIGHT).alias("blocks"),
    )
    candidate_stats = stage(
        cluster_stats.join(
            candidates.select(explode(F.array("a", "b")).alias("node")).distinct(),
            "node",
        )
    )
    clusters = stage(candidate_stats.join(sets.select("node", "tokens"), "node"))
    base_pairs = candidates
    for side in "ab":
        side_clusters = clusters.toDF(
            side, f"reach_{side}", f"blocks_{side}", f"base_{side}"
        )
        base_pairs = lookup_join(
            base_pairs, side_clusters, [side], "inner", skewed_like=candidates
        )

    # A member can reduce the shortfall by at most its cluster's `reach`, so comparing bases prunes most pairs.
    overlap = _size(array_intersect("base_a", "base_b"))
    total_size = _size("base_a") + _size("base_b")
    scored_pairs = base_pairs.withColumn(
        "shortfall", total_size * bounds.part - overlap * (bounds.whole + bounds.part)
    )
    return scored_pairs.filter(col("shortfall") <= col("reach_a") + col("reach_b"))


def _find_close_cluster_pairs(
    sets: DataFrame, members: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Stage and return the cluster pairs whose members could match, including self-pairs."""
    self_pairs = (
        members.filter(col("node") != col("family"))
        .select("family", "family")
        .distinct()
    )
    candidates = stage(_candidate_families(members, bounds).union(self_pairs))
    return stage(_compare_bases(candidates, sets, members, bounds))


def _derive_links(
    close_pairs: DataFrame,
    members: DataFrame,
    bounds: _JaccardBounds,
    one_is_enough: bool,
) -> DataFrame:
    """Return the links between members of each cluster pair.

    ``one_is_enough`` emits at most one link per block pair, which is sufficient for connectivity.
    """

    def extract_links(batch):
        buffer, n_buffered = [], 0
        for a, b, overlaps, is_match in _compare_blocks(batch, bounds):
            idx_a, idx_b = np.argwhere(is_match)[: 1 if one_is_enough else None].T
            similarity = overlaps[idx_a, idx_b] / (
                a.sizes[idx_a] + b.sizes[idx_b] - overlaps[idx_a, idx_b]
            )
            buffer.append(
                (*np.sort([a.nodes[idx_a], b.nodes[idx_b]], axis=0), similarity)
            )
            if (n_buffered := n_buffered + len(idx_a)) > _LINKS_PER_BATCH:
                yield list(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
        if buffer:
            yield list(map(np.concatenate, zip(*buffer)))

    return map_batches(
        _build_block_pairs(close_pairs, members),
        extract_links,
        "doc_id long, other_id long, similarity double",
    )


def _count_links(
    doc_sets: DataFrame, sets: DataFrame, members: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return ``(node, n_links)`` per distinct set, counting the other documents with an identical or matching set."""

    def count_batch_links(batch):
        partial_counts = []
        for a, b, _, is_match in _compare_blocks(batch, bounds):
            partial_counts += [
                (a.nodes, is_match @ b.column("copies")),
                (b.nodes, a.column("copies") @ is_match),
            ]
        if partial_counts:
            yield list(map(np.concatenate, zip(*partial_counts)))

    docs_by_digest = doc_sets.filter(isnotnull("digest")).groupBy("digest")
    doc_counts = stage(
        docs_by_digest.agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        ).drop("digest")
    )
    blocks = _build_block_pairs(
        _find_close_cluster_pairs(sets, members, bounds),
        stage(members.join(doc_counts, "node")),
        "copies",
    )
    link_counts = map_batches(blocks, count_batch_links, "node long, links long").union(
        doc_counts.select("node", col("copies") - 1)
    )
    return link_counts.groupBy("node").agg(F.sum("links").alias("n_links"))


def _build_block_pairs(
    close_pairs: DataFrame, members: DataFrame, *extra_cols: str
) -> DataFrame:
    """Expand each cluster pair into one row per pair of member blocks, including both base sets."""
    block_counts = (
        close_pairs.select("a", "blocks_a")
        .union(close_pairs.select("b", "blocks_b"))
        .toDF("group", "blocks")
    )
    deltas = members.select(
        col("family").alias("group"), "node", "added", "removed", *extra_cols
    )
    return paired_blocks(
        close_pairs.select("a", "b", "base_a", "base_b"),
        deltas,
        block_counts.distinct(),
    )


def _compare_blocks(batch: pa.RecordBatch, bounds: _JaccardBounds) -> Iterator[tuple]:
    """Yield each block pair with its overlap matrix and match mask. Pairs within a cluster are counted once."""
    for row in batch.select(
        ["a", "b", "base_a", "members_a", "base_b", "members_b"]
    ).to_struct_array():
        a = _DeltaBlock(row["base_a"], row["members_a"])
        b = _DeltaBlock(row["base_b"], row["members_b"])
        overlaps = _compute_overlaps(a, b)
        is_match = bounds.links(overlaps, a.sizes[:, None], b.sizes)
        if row["a"] == row["b"]:
            is_match &= a.nodes[:, None] < b.nodes
        yield a, b, overlaps, is_match


class _DeltaBlock:
    """Cluster members encoded as signed deltas from the base set: ``members[i]`` adds or removes ``tokens[i]``."""

    def __init__(self, base: pa.ListScalar, members: pa.ListScalar):
        added, removed = (
            RaggedArray.from_arrow(members.values.field(name))
            for name in ("added", "removed")
        )
        self._rows = members.values
        self.base, self.nodes = base.values.to_numpy(), self.column("node")
        self.sizes = len(self.base) + added.sizes - removed.sizes
        self.tokens = np.concatenate([added.values, removed.values])
        self.members = np.concatenate([added.owners, removed.owners])
        self.signs = np.repeat([1, -1], [len(added.values), len(removed.values)])

    def column(self, name: str) -> np.ndarray:
        return self._rows.field(name).to_numpy()

    def gains(self, other: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``other`` minus the base set's overlap with it."""
        return np.bincount(
            self.members, self.signs * np.isin(self.tokens, other), len(self.sizes)
        )

    def matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Return the member-by-token matrix of delta signs. ``tokens`` must be sorted."""
        signs = np.zeros((len(self.sizes), len(tokens)), np.float32)
        mask = np.isin(self.tokens, tokens)
        signs[self.members[mask], np.searchsorted(tokens, self.tokens[mask])] = (
            self.signs[mask]
        )
        return signs


def _compute_overlaps(a: _DeltaBlock, b: _DeltaBlock) -> np.ndarray:
    """Compute pairwise overlaps from bases A, B and deltas x, y: (A + x) @ (B + y) = A @ B + x @ B + A @ y + x @ y."""
    base_overlap = len(np.intersect1d(a.base, b.base, assume_unique=True))
    overlaps = base_overlap + a.gains(b.base)[:, None] + b.gains(a.base)
    shared_delta_tokens = np.intersect1d(a.tokens, b.tokens)
    for start in range(0, len(shared_delta_tokens), 4096):
        tokens = shared_delta_tokens[start : start + 4096]
        overlaps = overlaps + a.matrix(tokens) @ b.matrix(tokens).T
    return overlaps.astype(np.int64)
