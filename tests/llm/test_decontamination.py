import re
import string
from fractions import Fraction

import pytest

from martkit.llm import decontamination
from martkit.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
)
from tests.support import make_df


def items(spark, rows):
    return with_clashing_columns(
        make_df(spark, "item_id long, text string", list(rows))
    )


def collect_matches(matches_df) -> dict:
    rows = matches_df.collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {(doc_id, item_id): containment for doc_id, item_id, containment in rows}


def brute_force_matches(texts: list, benchmark_texts: list, threshold: str) -> dict:
    def tokenize(text) -> list[str]:
        return re.findall(
            f"[^{re.escape(string.whitespace + string.punctuation)}]+",
            (text or "").lower(),
        )

    matches = {}
    normalized_texts = [f" {' '.join(tokenize(text))} " for text in texts]
    for item_id, item_words in enumerate(map(tokenize, benchmark_texts)):
        shingles = {
            f" {' '.join(item_words[i : i + 5])} "
            for i in range(max(len(item_words) - 4, bool(item_words)))
        }
        for doc_id, text in enumerate(normalized_texts):
            overlap = sum(shingle in text for shingle in shingles)
            if overlap and overlap >= Fraction(threshold) * len(shingles):
                matches[doc_id, item_id] = overlap / len(shingles)
    return matches


@pytest.mark.parametrize(
    ("threshold", "filter_words"), [("0.8", 1 << 22), ("0.5", 1), ("1", 1 << 22)]
)
def test_contamination_matches_brute_force(
    spark, without_broadcast, monkeypatch, threshold, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    generator = TextGenerator(1)
    shared_prefix = generator.text(8)
    benchmark_texts = [
        generator.text(size) for size in [3, 4, 5, 6, 9, 14, 20, 36, 37, 70, 140] * 3
    ]
    benchmark_texts += [
        f"{shared_prefix} {generator.text(12)}" for _ in range(12)
    ] + EDGE_CASE_TEXTS
    texts = [*EDGE_CASE_TEXTS, shared_prefix]
    for _ in range(300):
        edited_item = generator.edited(
            generator.choice(benchmark_texts) or "", generator.choice([0, 0, 1, 2, 4])
        )
        reformatted_item = generator.choice(
            [edited_item, edited_item.upper(), edited_item.replace(" ", ",\n")]
        )
        texts.append(
            f"{generator.text(generator.randrange(60))} {reformatted_item}. {generator.text(generator.randrange(60))}"
        )
    matches_df = find_contamination(
        documents(spark, texts),
        items(spark, enumerate(benchmark_texts)),
        threshold=float(threshold),
    )
    assert collect_matches(matches_df) == pytest.approx(
        brute_force_matches(texts, benchmark_texts, threshold)
    )


def test_handles_null_ids_duplicate_rows_and_long_documents(spark):
    question = "Which ÉLAN is one two three four"
    other_question = "five six seven eight nine"
    texts = [
        f"{TextGenerator(2).text(400_000)} {question.lower()}",
        other_question,
        "clean",
    ]
    docs_df = documents(spark, texts, [(None, question), (1, other_question)])
    matches_df = find_contamination(
        docs_df,
        items(
            spark, [(7, question), (7, question), (8, question), (None, other_question)]
        ),
    )
    assert collect_matches(matches_df) == {(0, 7): 1, (0, 8): 1, (1, None): 1}


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(documents(spark, []), items(spark, [(1, "a b")])).collect()
        == []
    )
    assert (
        find_contamination(documents(spark, ["a b"]), items(spark, [])).collect() == []
    )
