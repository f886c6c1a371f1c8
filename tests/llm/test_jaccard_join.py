import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from martkit.llm import jaccard_join
from martkit.llm.jaccard_join import near_duplicate_groups, similar_pairs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    get_component_min_ids,
    spy_on_row_counts,
)
from tests.support import collect_multiset


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_clusters(texts: list, width: int, threshold: str) -> Counter:
    shingle_sets = [(i, shingle_set(text, width)) for i, text in enumerate(texts)]
    min_similarity = Fraction(threshold)
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a & b and len(a & b) >= min_similarity * len(a | b)
    ]
    component_ids = get_component_min_ids(range(len(texts)), edges)
    return Counter((i, len(shingles), component_ids[i]) for i, shingles in shingle_sets)


def generate_near_duplicates(seed: int, *word_options) -> list[str]:
    """Generate texts by repeated random edits, so that many pairs fall on either side of any similarity threshold."""
    generator = TextGenerator(seed)
    texts = [
        generator.text(generator.choice([1, 2, 3, 6, 12, 30, 60, 150]), *word_options)
        for _ in range(30)
    ]
    while len(texts) < 420:
        texts.append(
            generator.edited(
                generator.choice(texts),
                generator.choice([0, 1, 1, 2, 4]),
                *word_options,
            )
        )
    return generator.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "style"),
    [(4, "0.85", ()), (5, "0.8", ("a b", 2)), (1, "0.6", ()), (2, "1", ("a b", 1))],
)
def test_groups_match_brute_force(spark, width, threshold, style):
    texts = [
        *generate_near_duplicates(width, *style),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
    ]
    result_df = near_duplicate_groups(
        documents(spark, texts), width, float(threshold), sketch_cells=1 << 12
    )
    assert collect_multiset(result_df) == brute_force_clusters(texts, width, threshold)


def test_groups_match_brute_force_with_tiny_blocks_minimal_sketch_and_no_broadcast(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "INDEX_BLOCK_ENTRIES", 2)
    monkeypatch.setattr(jaccard_join, "MEMBER_BLOCK_WEIGHT", 150)
    block_pair_counts = spy_on_row_counts(monkeypatch, jaccard_join, "paired_blocks")
    texts = generate_near_duplicates(9)
    assert collect_multiset(
        near_duplicate_groups(documents(spark, texts), 3, 0.8, sketch_cells=1)
    ) == brute_force_clusters(texts, 3, "0.8")
    assert block_pair_counts[0] > 0


def test_similar_pairs_lists_each_pair_of_distinct_shingle_sets_once(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MEMBER_BLOCK_WEIGHT", 300)
    texts = [*generate_near_duplicates(7), *EDGE_CASE_TEXTS]
    first_doc_ids = {}
    expected = []
    for i, shingles in enumerate(shingle_set(text, 2) for text in texts):
        if shingles and first_doc_ids.setdefault(shingles, i) != i:
            expected.append((first_doc_ids[shingles], i, 1.0))
    for (a, i), (b, j) in combinations(first_doc_ids.items(), 2):
        if 4 * len(a & b) >= 3 * len(a | b):
            expected.append((i, j, len(a & b) / len(a | b)))
    assert collect_multiset(
        similar_pairs(documents(spark, texts), width=2, threshold=0.75)
    ) == Counter(expected)


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MEMBER_BLOCK_WEIGHT", 300)
    texts = [*generate_near_duplicates(8), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    shingle_sets = [shingle_set(text, 2) for text in texts]
    link_counts = [
        sum(4 * len(a & b) >= 3 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    result_df = near_duplicate_groups(
        documents(spark, texts, [(0, texts[0]), (None, texts[0])]),
        2,
        0.75,
        count_links=True,
    )
    assert collect_multiset(result_df) == Counter(
        (*row, link_counts[row[0]]) for row in brute_force_clusters(texts, 2, "0.75")
    )


def test_skew_from_near_duplicates_and_boilerplate_yields_few_candidate_pairs(
    spark, monkeypatch
):
    generator = TextGenerator(3)
    original = generator.text(200)
    boilerplate = generator.text(70)
    texts = [generator.edited(original, 2) for _ in range(1500)]
    texts += [f"{boilerplate} {generator.text(30)}" for _ in range(1500)] + [
        generator.text(80) for _ in range(1500)
    ]
    candidate_counts = spy_on_row_counts(
        monkeypatch, jaccard_join, "_candidate_families"
    )
    component_sizes = collect_multiset(
        near_duplicate_groups(documents(spark, texts)), "component_id"
    )
    assert component_sizes == Counter(
        {(0,): 1500} | {(i,): 1 for i in range(1500, 4500)}
    )
    assert candidate_counts[0] < 50


def test_handles_edge_case_ids_long_texts_and_similarity_at_threshold(spark):
    long_text = " ".join(map(str, range(300_000)))
    texts = ["a b c d", "a b c d e", "q r s", "q r s t", long_text, f"{long_text} more"]
    extra_rows = [(None, "a b c d"), (1, "a b c d e"), (-5, "a"), (-5, "q r s")]
    assert collect_multiset(
        near_duplicate_groups(documents(spark, texts, extra_rows), width=1)
    ) == Counter(
        [
            (0, 4, 0),
            (1, 5, 0),
            (2, 3, -5),
            (3, 4, 3),
            (4, 300_000, 4),
            (5, 300_001, 4),
            (-5, 3, -5),
        ]
    )


def test_handles_empty_input(spark):
    assert (
        near_duplicate_groups(documents(spark, [])).collect()
        == similar_pairs(documents(spark, [])).collect()
        == []
    )
    assert near_duplicate_groups(documents(spark, []), count_links=True).collect() == []
