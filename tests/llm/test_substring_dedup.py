import os
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.llm import substring_dedup
from martkit.llm.substring_dedup import remove_duplicate_substrings
from martkit.llm.suffix_array import adjacent_common_prefixes, suffix_array
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents


def brute_force_dedup(texts: dict[int, str | None], length: int) -> dict:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )
        results[doc_id] = len(data), [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return results


def collect_results(df) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    }


def generate_overlapping_texts(seed: int) -> list[str]:
    """Generate texts from random words, repeating patterns and earlier substrings with lengths around 100."""
    generator = TextGenerator(seed)
    texts = ["é" * 70]
    for _ in range(150):
        parts = []
        for _ in range(generator.randint(1, 5)):
            source = generator.choice([*texts, "".join(parts) or "x"])
            start = generator.randrange(len(source))
            substring = source[
                start : start + generator.choice([30, 98, 99, 100, 101, 250])
            ]
            periodic = generator.text(generator.randint(1, 9))[
                : generator.randint(1, 45)
            ] * generator.randint(2, 40)
            parts.append(
                generator.choice([substring, substring, periodic, generator.text(30)])
            )
        texts.append("".join(parts))
    return generator.sample(texts, len(texts))


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 1, 97, 255]), max_size=80).map(bytes),
    st.integers(1, 90),
)
def test_two_stage_sorting_orders_all_suffixes(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    assert sorted(order) == list(range(len(text)))
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in order]
    assert prefixes == sorted(prefixes)

    full_window_starts = order[order <= len(text) - depth]
    windows = [text[start : start + depth] for start in full_window_starts]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *windows], windows)
    ]
    assert (
        adjacent_common_prefixes(data, full_window_starts, depth).tolist() == expected
    )


@pytest.mark.parametrize(
    ("length", "key_bytes"), [(100, 1 << 20), (100, 250), (7, 1 << 20), (1, 1 << 20)]
)
def test_removes_all_but_first_occurrence(spark, length, key_bytes):
    texts = [
        *generate_overlapping_texts(length + key_bytes),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    result = remove_duplicate_substrings(documents(spark, texts), length, key_bytes)
    assert collect_results(result) == brute_force_dedup(dict(enumerate(texts)), length)


def test_handles_edge_case_ids_long_texts_and_document_boundaries(
    spark, without_broadcast
):
    generator = TextGenerator(4)
    long_text = generator.text(220_000)
    passage = generator.text(40)[:150]
    texts = [
        passage[:75],
        passage[75:],
        passage,
        "z" * 9000,
        long_text + long_text[5000:9000],
        long_text[:99],
    ]
    extra_rows = [(None, passage), (3, "z" * 9000), (-1, "a"), (-1, "z" * 100)]
    result = remove_duplicate_substrings(documents(spark, texts, extra_rows))
    assert collect_results(result) == brute_force_dedup(
        dict(enumerate(texts)) | {-1: "z" * 100}, 100
    )


def test_splits_hot_keys_from_line_shared_by_all_documents(spark, monkeypatch):
    generator = TextGenerator(5)
    max_key_sizes = []
    original_split = substring_dedup._split_crowded_keys

    def split_and_record_sizes(*args):
        for segments in original_split(*args):
            sizes = segments.groupBy("key").agg(F.sum(F.length("text")).alias("bytes"))
            max_key_sizes.append(sizes.agg(F.max("bytes")).first()[0] or 0)
            yield segments

    monkeypatch.setattr(substring_dedup, "_split_crowded_keys", split_and_record_sizes)
    shared_line = generator.text(30)[:95]
    texts = [
        f"{generator.text(20)}{shared_line}{generator.text(20)}" for _ in range(1500)
    ]
    result = remove_duplicate_substrings(documents(spark, texts), key_bytes=20_000)
    assert collect_results(result) == brute_force_dedup(dict(enumerate(texts)), 100)
    assert len(max_key_sizes) == 3 and max(max_key_sizes) <= 20_000


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
