"""End-to-end pipeline tests on a synthetic corpus seeded with every kind of text the pipeline removes."""

import json
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

import corpus_pipeline
from martkit.llm.bpe import Tokenizer
from martkit.llm.queries import VOCABULARY
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.llm.test_toxicity import corpus
from tests.support import collect_multiset, make_df

BOILERPLATE = "Subscribe to our newsletter for more"
QUESTION = "Which of these nine small rivers is the longest one"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write the test corpus and return its directory and the expected cleaned texts by document ID."""
    data_dir = tmp_path_factory.mktemp("corpus")
    generator = TextGenerator(7)
    texts, toxic_labels = corpus(1, 500)
    original, *bodies = (generator.text(150) for _ in range(5))
    cases = [
        (original, original),
        (original, None),
        (f"{original} and more", None),
        (f"{BOILERPLATE}\n", None),
        (f"{bodies[0]}\n{BOILERPLATE}", bodies[0]),
        (f"{BOILERPLATE}\n{bodies[1]}", bodies[1]),
        (f"{BOILERPLATE}\n{bodies[2]}", f"{BOILERPLATE}\n{bodies[2]}"),
        (f"{bodies[3]} {QUESTION.upper()}?", None),
        (f"{generator.text(90)} vexmolds grubworta", None),
        *[(text, text or "") for text in EDGE_CASE_TEXTS],
    ]
    tables = {
        "documents": documents(spark, [*texts, *[text for text, _ in cases]]),
        "labels": make_df(
            spark, "doc_id long, toxic int", list(enumerate(toxic_labels))
        ),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, QUESTION), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    expected_texts = [
        None if label else text for text, label in zip(texts, toxic_labels)
    ] + [expected for _, expected in cases]
    return str(data_dir), {
        doc_id: text for doc_id, text in enumerate(expected_texts) if text is not None
    }


def test_pipeline_tokenizes_exactly_the_clean_text(spark, planted):
    data_dir, expected = planted
    tokens_df = corpus_pipeline.run(spark, data_dir)
    decoded_text = (
        Tokenizer.from_rank_file(VOCABULARY).decode("token_ids").cast("string")
    )
    assert dict(tokens_df.select("doc_id", decoded_text).collect()) == expected


@pytest.mark.parametrize(
    ("stage", "surviving_ids"),
    [
        (corpus_pipeline.drop_toxic, [0, 1, 2, 2, None]),
        (corpus_pipeline.cut_common_lines, [0, 1, 2, 2, None]),
        (corpus_pipeline.drop_near_duplicates, [0, 1, 2]),
        (corpus_pipeline.drop_contaminated, [0, 1, 2, 2]),
        (corpus_pipeline.tokenize, [0, 1, 2, 2, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, planted, stage, surviving_ids
):
    long_text = TextGenerator(8).text(200_000)
    docs_df = documents(
        spark, [None, "", long_text], [(2, long_text), (None, "no id")]
    ).selectExpr("*", "bigint(NULL) AS n_chars")
    result_df = stage(
        spark, docs_df.withColumn("doc_id", col("doc_id") + 1000), planted[0]
    )
    assert Counter(
        row.doc_id and row.doc_id - 1000 for row in result_df.collect()
    ) == Counter(surviving_ids)
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs_df.dtypes
    assert stage(spark, documents(spark, []), planted[0]).collect() == []


def test_removing_common_lines_updates_n_chars(spark):
    docs_df = documents(spark, [f"é\n{BOILERPLATE}"] * 3).withColumn(
        "n_chars", lit(99).cast("long")
    )
    assert collect_multiset(
        corpus_pipeline.cut_common_lines(spark, docs_df, ""), "n_chars"
    ) == {(1,): 2, (38,): 1}


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted, tmp_path, monkeypatch, capsys
):
    def make_filter_stage(condition: str):
        return lambda _spark, docs_df, _data_dir: docs_df.filter(condition)

    failing_stage = make_filter_stage("raise_error('stopped') IS NULL")
    argv = [planted[0], str(tmp_path)]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id < 10")), ("second", failing_stage)],
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.main(argv)
    (tmp_path / "2-second" / "write-0").mkdir(parents=True)

    stages = [
        ("first", failing_stage),
        ("second", make_filter_stage("doc_id >= 6")),
        ("third", make_filter_stage("false")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main(argv)
    report = json.loads(capsys.readouterr().out)
    assert [(entry["rows"], entry["resumed"]) for entry in report] == [
        (10, True),
        (4, False),
        (0, False),
    ]
    assert collect_multiset(spark.read.parquet(report[1]["location"]), "doc_id") == {
        (i,): 1 for i in range(6, 10)
    }
