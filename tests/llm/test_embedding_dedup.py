import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from martkit.llm import embedding_dedup
from martkit.llm.cap_filters import ProductCodes
from martkit.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.support import (
    get_component_min_ids,
    spy_on_row_counts,
    with_clashing_columns,
)
from tests.support import collect_multiset, make_df


def table(spark, rows, element_type: str = "double"):
    return with_clashing_columns(
        make_df(spark, f"vec_id long, embedding array<{element_type}>", list(rows))
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_neighbours(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    offsets = rng.normal(size=vectors.shape)
    offsets = unit(offsets - vectors * np.vecdot(offsets, vectors)[..., None])
    return cosine * vectors + math.sqrt(1 - cosine**2) * offsets


def brute_force_clusters(vectors: np.ndarray) -> Counter:
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    component_ids = get_component_min_ids(
        range(len(vectors)), zip(*np.nonzero(np.triu(adjacency)))
    )
    return Counter(
        (i, num_matches - 1, component_ids[i])
        for i, num_matches in enumerate(adjacency.sum(axis=1))
    )


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    codes = ProductCodes(dimension=64, vectors=1000, cosine=0.9, recall=0.5)
    vectors = unit(np.random.default_rng(0).normal(size=(200, 64)))
    code = codes.codes[0]
    subcodes = code.T.reshape(codes.blocks, codes.subcodes, -1)
    directions = np.array([sum(combination) for combination in product(*subcodes)])
    assert codes.blocks == 3 and np.linalg.norm(directions, axis=1) == pytest.approx(
        1, abs=1e-5
    )
    expected = set(zip(*np.nonzero(vectors @ directions.T >= codes.height)))
    assert len(expected) > 100 and set(zip(*codes.decode(vectors, code))) == expected


@pytest.mark.parametrize(
    ("dimension", "count"), [(64, 1000), (64, 1_000_000), (200, 50_000)]
)
def test_filters_have_high_recall_at_threshold_and_few_false_positives(
    dimension, count
):
    rng = np.random.default_rng(1)
    codes = ProductCodes(dimension, count, cosine=0.9, recall=0.995)
    vectors = unit(rng.normal(size=(2000, dimension)))
    vector_filters, neighbour_filters = (
        list(map(set, codes.filters(batch)))
        for batch in (vectors, generate_neighbours(rng, vectors, 0.9))
    )
    assert (
        np.mean([bool(a & b) for a, b in zip(vector_filters, neighbour_filters)])
        >= 0.99
    )
    assert (
        np.mean([bool(a & b) for a, b in zip(vector_filters, vector_filters[1:])])
        <= 0.01
    )


def test_clusters_and_link_counts_match_brute_force(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 4)
    monkeypatch.setattr(embedding_dedup, "BLOCK_GROUPS", 3)
    rng = np.random.default_rng(2)
    vectors = list(unit(rng.normal(size=(40, 48))))
    while len(vectors) < 700:
        vectors.append(
            generate_neighbours(
                rng,
                vectors[rng.integers(len(vectors))],
                rng.choice([1, 0.99, 0.95, 0.89]),
            )
        )
    embeddings = (rng.permutation(vectors) * rng.uniform(0.1, 9, (700, 1))).astype(
        np.float32
    )
    result_df = near_duplicate_vectors(
        table(spark, enumerate(embeddings.tolist()), "float"), recall=0.999999
    )
    assert collect_multiset(result_df) == brute_force_clusters(embeddings.astype(float))


@pytest.mark.parametrize(
    "cosine_to_centre",
    [0.997, 0.97, 0.87],
    ids=["a ball", "a shell", "crowded filters"],
)
def test_skewed_cluster_yields_few_candidate_pairs(
    spark, monkeypatch, cosine_to_centre
):
    rng = np.random.default_rng(3)
    vectors = unit(rng.normal(size=(6000, 64)))
    vectors[:2000] = generate_neighbours(rng, vectors[[0] * 2000], cosine_to_centre)
    candidate_counts = spy_on_row_counts(
        monkeypatch, embedding_dedup, "_candidate_groups"
    )
    assert collect_multiset(
        near_duplicate_vectors(table(spark, enumerate(vectors.tolist())))
    ) == brute_force_clusters(vectors)
    assert candidate_counts[0] < 200


def test_dense_near_duplicate_cluster_needs_few_block_comparisons(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(4)
    vectors = generate_neighbours(
        rng, unit(rng.normal(size=(1, 64)))[[0] * 8000], 0.997
    )
    block_pair_counts = spy_on_row_counts(monkeypatch, embedding_dedup, "paired_blocks")
    result_df = near_duplicate_vectors(table(spark, enumerate(vectors.tolist())))
    assert collect_multiset(result_df) == Counter((i, 7999, 0) for i in range(8000))
    assert block_pair_counts[0] < 8000


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (-3, [1e-320, 0.0]),
        (-3, [-1.0, 0.0]),
    ]
    unmatched_rows = [(None, [1.0, 0.0]), (22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0])]
    assert collect_multiset(
        near_duplicate_vectors(
            table(spark, [*enumerate(invalid_vectors), *valid_rows, *unmatched_rows])
        )
    ) == Counter(
        [
            *[(i, 0, i) for i in (*range(12), 22, 23)],
            (20, 2, -3),
            (21, 2, -3),
            (-3, 2, -3),
        ]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(table(spark, [])).collect() == []
