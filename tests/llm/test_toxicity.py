"""Toxicity model tests on synthetic texts, where toxic words start with one of a few invented stems."""

import numpy as np
import pytest

from martkit.llm.recurrent import ForwardPass, init_weights
from martkit.llm.toxicity import WINDOW, train_toxicity
from martkit.llm.training import sample_labelled, deduplicate_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
)
from tests.support import collect_multiset, make_df

TOXIC_STEMS = ["grubwort", "snarflux", "vexmold"]


def labels(spark, rows):
    return with_clashing_columns(make_df(spark, "doc_id long, toxic int", list(rows)))


def corpus(seed: int, size: int, endings: str = "a o s") -> tuple[list[str], list[int]]:
    generator, texts = TextGenerator(seed), []
    is_toxic = [int(generator.random() < 0.2) for _ in range(size)]
    for label in is_toxic:
        words = generator.words(generator.randint(5, 300))
        for _ in range(label * generator.randint(1, 3)):
            words.insert(
                generator.randint(0, len(words)),
                generator.choice(TOXIC_STEMS) + generator.choice(endings.split()),
            )
        texts.append(" ".join(words))
    return texts, is_toxic


def score_texts(spark, model, texts) -> np.ndarray:
    return np.array(
        [
            row[1]
            for row in sorted(
                documents(spark, texts).select("doc_id", model.score("text")).collect()
            )
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, is_toxic = corpus(1, 600)
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, 7),
        (2, is_toxic[2]),
        (600, 1),
        (601, 0),
        (9999, 1),
    ]
    docs = documents(
        spark, [*texts, *EDGE_CASE_TEXTS], [(None, "no id"), (3, texts[3])]
    )
    return train_toxicity(
        docs, labels(spark, [*enumerate(is_toxic), *edge_case_labels])
    )


@pytest.mark.parametrize(
    "endings", ["a o s", "ING!! ish, y"], ids=["known words", "unseen forms"]
)
def test_classifies_held_out_texts(spark, model, endings):
    texts, is_toxic = corpus(2, 400, endings)
    assert ((score_texts(spark, model, texts) >= 0.5) == is_toxic).mean() >= 0.98


def test_learns_stem_frequency_when_every_text_contains_the_stem(spark):
    generator = TextGenerator(5)
    is_toxic = [int(i % 5 == 0) for i in range(700)]
    texts = []
    for label in is_toxic:
        words = generator.words(60)
        for position in generator.sample(range(60), 6 if label else 1):
            words[position] = TOXIC_STEMS[0] + "".join(generator.words(3))
        texts.append(" ".join(words))
    model = train_toxicity(
        documents(spark, texts[:300]), labels(spark, enumerate(is_toxic[:300]))
    )
    assert (
        (score_texts(spark, model, texts[300:]) >= 0.5) == is_toxic[300:]
    ).mean() >= 0.98


def test_detects_toxic_word_at_every_position(spark, model):
    words = TextGenerator(3).words(3 * WINDOW)
    texts = [
        " ".join([*words[:position], "vexmolds", *words[position:]])
        for position in range(len(words) + 1)
    ]
    assert score_texts(spark, model, texts).min() >= 0.5


def test_long_text_is_scored_without_truncation_or_length_bias(spark, model):
    long_text = TextGenerator(4).text(400_000)
    clean_score, toxic_score = score_texts(
        spark, model, [long_text, f"{long_text} grubworts snarfluxo"]
    )
    assert clean_score < 0.5 <= toxic_score


def test_edge_case_and_duplicate_texts_get_valid_scores(spark, model):
    scores = score_texts(spark, model, EDGE_CASE_TEXTS * 2).reshape(2, -1)
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)
    assert (
        scores[0, :3].tolist() == [0, 0, 0] and 0 <= scores.min() and scores.max() < 0.5
    )
    assert len(score_texts(spark, model, [])) == 0


def test_falls_back_to_prior_when_a_class_is_missing(spark):
    for texts, label_rows, prior in [
        ([], [], 0),
        (["a", "b"], [(0, 0), (1, 0)], 0),
        (["a", None], [(0, 0), (1, 1)], 0.5),
    ]:
        assert score_texts(
            spark,
            train_toxicity(documents(spark, texts), labels(spark, label_rows)),
            ["a"],
        ).tolist() == [prior]


def test_training_sample_is_bounded_and_balanced(spark):
    labels_df = labels(spark, [(i, int(i % 10 == 0)) for i in range(1000)])
    sample = sample_labelled(
        documents(spark, ["text"] * 1000), labels_df, "toxic", max_rows=60
    )
    assert (
        collect_multiset(sample.rows, "label") == {(0,): 30, (1,): 30}
        and sample.prior == 0.1
    )


def test_deduplicates_sample_per_class_and_keeps_texts_sharing_boilerplate(spark):
    generator = TextGenerator(6)
    distinct = [
        f"{generator.text(200)}\nSubscribe to our newsletter for more"
        for _ in range(200)
    ]
    texts = [
        *distinct,
        None,
        "",
        *[generator.edited(distinct[0], i % 3) for i in range(300)],
        distinct[0],
    ]
    labels_df = labels(spark, [(i, int(i == 502)) for i in range(503)])
    sample = deduplicate_sample(
        sample_labelled(documents(spark, texts), labels_df, "toxic", max_rows=2000)
    )
    retained_ids = {row.doc_id for row in sample.rows.collect()}
    assert (
        {*range(201), 502} <= retained_ids
        and 201 not in retained_ids
        and len(retained_ids) <= 207
    )


def test_training_is_robust_to_many_near_duplicates_of_one_toxic_text(spark):
    generator, (texts, is_toxic) = TextGenerator(7), corpus(1, 600)
    spam = f"{generator.text(400)} vexmolds {generator.text(400)}"
    docs = documents(
        spark, [*texts, *[generator.edited(spam, i % 4) for i in range(300)]]
    )
    model = train_toxicity(docs, labels(spark, enumerate(is_toxic + [1] * 300)))
    texts, is_toxic = corpus(2, 400)
    assert ((score_texts(spark, model, texts) >= 0.5) == is_toxic).mean() >= 0.98


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 1, 3, 5])
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, training=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *[(weights[name], weight_grads[name]) for name in weights],
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )
