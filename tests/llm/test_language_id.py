"""Tests for language identification, using synthetic languages written in real scripts."""

from itertools import pairwise, product

import numpy as np
import pytest

from martkit.llm.arrays import prefix_sums
from martkit.llm.language_id import train_language_model, viterbi
from tests.llm.support import TextGenerator, documents, with_clashing_columns
from tests.support import make_df

SYLLABLES = {
    "aa": "ba de ki lo mu na",
    "bb": "sch ü tz en ba ei",
    "cc": "ко ро ва ны щи",
    "dd": "ї ґа ко ле ті",
    "ee": "日 本 語 の は",
}


def make_labelled_df(spark, rows):
    return with_clashing_columns(make_df(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    rows = [
        (generator.text(60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    rows += [(generator.text(60, SYLLABLES["aa"]), "aa") for _ in range(500)]
    return train_language_model(
        make_labelled_df(
            spark, [*rows, *rows[:5], (None, "aa"), ("unlabelled", None), ("123", "bb")]
        )
    )


def identify(spark, model, texts, **options) -> list:
    rows = (
        documents(spark, texts)
        .select("doc_id", model.identify("text", **options).alias("found"))
        .collect()
    )
    return [row.found for row in sorted(rows)]


def test_identifies_unseen_texts_of_any_case_and_length(spark, model):
    generator = TextGenerator(2)
    cases = [
        (lang, generator.text(generator.randint(4, 90), SYLLABLES[lang]))
        for lang in [*SYLLABLES] * 40
    ]
    cases += [(lang, text.upper()) for lang, text in cases] + [
        ("bb", generator.text(200_000, SYLLABLES["bb"]))
    ]
    predictions = identify(spark, model, [text for _, text in cases])
    assert [row.lang for row in predictions] == [lang for lang, _ in cases]
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_labels_each_span_of_mixed_language_text(spark, model):
    text_by_lang = {
        "aa": "deki lomu kina " * 8 + "muki",
        "cc": "корова щины ровны",
        "bb": "schütz eitzen üschei " * 3 + "tzü",
    }
    text = "\N{GRINNING FACE} " + ". ".join(text_by_lang.values())
    (prediction,) = identify(spark, model, [text])
    assert {
        span.lang: text[span.start : span.end] for span in prediction.spans
    } == text_by_lang
    assert prediction.lang == "aa" and 0.5 < prediction.score < 0.65


def test_switch_penalty_controls_whether_single_foreign_word_forms_span(spark, model):
    text = "deki lomu kina schütz muki deki lomu"
    assert [
        len(identify(spark, model, [text], switch_penalty=penalty)[0].spans)
        for penalty in (16, 1)
    ] == [1, 3]


def test_script_restricts_candidate_languages(spark, model):
    unseen_letters, unseen_script = identify(spark, model, ["эюя жж", "αβγ δε"])
    assert unseen_letters.lang in ("cc", "dd")
    assert unseen_script.lang in SYLLABLES and unseen_script.score < 0.9


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(
        map(str, identify(spark, model, [None, "", " 12 ½ !? \N{GRINNING FACE}", "\0"]))
    ) == {"Row(lang='und', score=0.0, spans=[])"}


def test_handles_empty_inputs(spark, model):
    assert identify(spark, model, []) == []
    assert identify(
        spark, train_language_model(make_labelled_df(spark, [])), ["text"]
    ) == [("und", 0.0, [])]


@pytest.mark.parametrize("penalty", [0, 1, 3, 100])
def test_viterbi_finds_optimal_path(penalty):
    def score_path(emission_scores: np.ndarray, path) -> float:
        return emission_scores[path, range(len(path))].sum() - penalty * sum(
            a != b for a, b in pairwise(path)
        )

    rng = np.random.default_rng(penalty)
    offsets = prefix_sums(rng.integers(0, 7, 40))
    scores = rng.integers(-6, 1, (3, offsets[-1])).astype(np.float32)
    decoded_states = viterbi(scores, offsets, penalty)
    for start, end in pairwise(offsets):
        all_paths = product(range(3), repeat=end - start)
        assert score_path(scores[:, start:end], decoded_states[start:end]) == max(
            score_path(scores[:, start:end], p) for p in all_paths
        )
