"""Tests for the corpus queries on the sample tables."""

import hashlib
import pickletools
import re

import pandas as pd
import pytest
from pyspark import cloudpickle

from martkit.llm import queries, queries_sql
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.support import assert_matches_sql


@pytest.fixture(autouse=True)
def executors_lack_the_library(monkeypatch):
    """Fail if a pickled task references martkit outside martkit.llm, the only package shipped to executors."""

    def checked_dumps(*args, dumps=cloudpickle.dumps):
        pickled = dumps(*args)
        referenced_names = {
            operand
            for _, operand, _ in pickletools.genops(pickled)
            if isinstance(operand, str)
        }
        assert not [
            name
            for name in referenced_names
            if re.fullmatch(r"martkit\.(?!llm)[\w.]+", name)
        ]
        return pickled

    monkeypatch.setattr(cloudpickle, "dumps", checked_dumps)


@pytest.fixture(scope="module")
def docs(sample_dir) -> pd.DataFrame:
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    return pd.read_parquet(f"{sample_dir}/documents.parquet").merge(labels, how="left")


def join_results_to_documents(
    spark, sample_dir, docs, query, expected_columns: str
) -> pd.DataFrame:
    result = query(spark, sample_dir)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(
        f"doc_id bigint, {expected_columns}"
    )
    return result.toPandas().merge(docs, "outer", "doc_id", validate="1:1")


@pytest.mark.parametrize(
    "query",
    [
        queries.jaccard_components,
        queries.benchmark_contamination,
        queries.common_line_removal,
    ],
)
def test_exact_queries_match_reference_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir),
        getattr(queries_sql, query.__name__.upper()),
        sample_dir,
    )


def test_tokens_decode_to_original_text(spark, sample_dir, docs):
    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    rows = join_results_to_documents(
        spark, sample_dir, docs, queries.token_round_trip, columns
    )
    assert list(rows.decoded_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in rows.text
    ]


def test_repeated_passage_removal_matches_brute_force(spark, sample_dir, docs):
    columns = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    expected = brute_force_dedup(dict(zip(docs.doc_id, docs.text)), 100)
    for row in join_results_to_documents(
        spark, sample_dir, docs, queries.repeated_passage_removal, columns
    ).itertuples():
        size, spans, kept_bytes = expected[row.doc_id]
        assert row[2:6] == (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_predicts_language_of_held_out_documents(spark, sample_dir, docs):
    columns = "held_out boolean, lang_pred string, score double"
    rows = join_results_to_documents(
        spark, sample_dir, docs, queries.document_languages, columns
    ).query("held_out")
    assert (
        len(rows) > 300
        and (rows.lang_pred == rows.lang).mean() >= 0.97
        and rows.score.between(0, 1).all()
    )


def test_predicts_quality_of_held_out_documents(spark, sample_dir, docs):
    rows = join_results_to_documents(
        spark,
        sample_dir,
        docs,
        queries.document_quality,
        "held_out boolean, score double",
    )
    held_out = rows.query("held_out and quality >= 0")
    assert (
        held_out.predicted == held_out.quality
    ).mean() >= 0.95 and rows.score.between(0, 1).all()


def test_predicts_toxicity_of_held_out_documents(spark, data_root):
    result = queries.document_toxicity(spark, str(data_root / "sf0.1"))
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = (
        result.toPandas()
        .merge(pd.read_parquet(data_root / "sf0.1" / "labels.parquet"))
        .query("held_out")
    )
    assert (
        rows.predicted[rows.toxic == 1].mean() >= 0.9
        and rows.predicted[rows.toxic == 0].mean() <= 0.01
    )


def test_results_include_every_conversation_and_vector(spark, sample_dir):
    turns = pd.read_parquet(f"{sample_dir}/conversations.parquet").query(
        "role != 'system'"
    )
    samples = queries.chat_perspectives(spark, sample_dir).collect()
    assert {
        (row.conv_id, row.perspective): len(row.loss_spans) for row in samples
    } == dict(turns.value_counts(["conv_id", "role"]))
    vectors = queries.embedding_components(spark, sample_dir)
    assert vectors.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert vectors.count() == len(pd.read_parquet(f"{sample_dir}/embeddings.parquet"))
