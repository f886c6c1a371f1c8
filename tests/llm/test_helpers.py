import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm.arrays import RaggedArray
from martkit.llm.batches import select_doc_texts
from martkit.llm.groups import find_min_id_components
from martkit.llm.staging import settled
from martkit.llm.tallies import aggregate_counts
from martkit.llm.words import SPLIT_AT_WHITESPACE, Words, shingles
from martkit.runtime.scratch import stage
from martkit.runtime.storage import Folder
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_component_min_ids
from tests.support import make_df

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"A", b"b" * 9, b"c" * 40, b" ", b" ", b"\n", b"\x00", "É".encode()]
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(BYTE_FRAGMENTS, max_size=30).map(b"".join), max_size=8),
    st.integers(1, 4),
)
def test_shingles_map_one_to_one_to_hashes(texts, width):
    shingle_hashes = shingles(
        Words(
            RaggedArray.from_arrow(pa.array(texts, pa.binary())), SPLIT_AT_WHITESPACE
        ).hashes(),
        width,
    )
    pairs = set()
    for text, hashes in zip(texts, shingle_hashes, strict=True):
        words = re.findall(rb"[^ \n]+", text.lower())
        ngrams = [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        pairs |= set(zip(ngrams, hashes, strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_aggregate_counts_sums_across_tasks(spark):
    texts = [*EDGE_CASE_TEXTS, "z" * 70_000]
    counts = aggregate_counts(
        select_doc_texts(documents(spark, texts)),
        lambda _, chunk: (chunk.values * np.int64(50), 1),
        12_800,
    )
    expected = Counter("".join(filter(None, texts)).encode())
    assert {
        bucket // 50: counts[bucket] for bucket in np.flatnonzero(counts)
    } == expected


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_are_independent_of_links_per_task(spark, links_per_task):
    nodes = random.Random(1).sample(range(-500, 500), 120)
    edges = [
        *zip(nodes[:70], nodes[1:70]),
        *[(nodes[80], node) for node in nodes[80:]],
        (7000, 7000),
    ]
    result_df = find_min_id_components(
        make_df(spark, "a long, b long", edges).repartition(4), links_per_task
    )
    expected = get_component_min_ids([*nodes, 7000], edges)
    assert dict(result_df.collect()) == {
        node: min_id for node, min_id in expected.items() if node != min_id
    }


def test_settled_cleans_up_staged_data_and_preserves_session_config(spark):
    staged_dfs, original_conf = [], spark.conf.getAll

    @settled
    def stage_and_filter(df):
        staged_dfs.append(stage(df))
        return staged_dfs[0].filter("id > 0")

    assert stage_and_filter(df=spark.range(3)).count() == 2
    assert not Folder(spark, staged_dfs[0].inputFiles()[0]).exists()
    assert spark.conf.getAll == original_conf
