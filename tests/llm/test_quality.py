"""Quality scoring tests on synthetic prose; low-quality examples are deliberately corrupted prose."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from martkit.llm.quality import score_quality, train_classifier, url_host, url_section
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
)
from tests.support import make_df


def corpus(seed: int, size: int) -> tuple[list[str], list[int]]:
    generator = TextGenerator(seed)
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:30] * 20,
        lambda text: text[:12],
    ]
    is_good = [int(generator.random() < 0.7) for _ in range(size)]
    texts = [generator.text(generator.randint(30, 200)) for _ in is_good]
    return [
        text if label else generator.choice(corruptions)(text)
        for text, label in zip(texts, is_good)
    ], is_good


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", list(rows))


class StubClassifier:
    """Classifier stub that parses each text as its numeric evidence value."""

    prior = 0.5

    def evidence(self, text_col):
        return col(text_col).cast("double")


def collect_quality_scores(spark, classifier, rows) -> list:
    docs = make_df(
        spark,
        "doc_id long, site string, folder string, text string",
        [(i, *r) for i, r in enumerate(rows)],
    )
    return sorted(
        score_quality(
            with_clashing_columns(docs), classifier, col("site"), col("folder")
        ).collect()
    )


@pytest.fixture(scope="module")
def classifier(spark):
    texts, is_good = corpus(1, 500)
    return train_classifier(
        documents(spark, [*texts, None]),
        labels(spark, [*enumerate(is_good), (500, 0), (None, None)]),
    )


def test_classifies_held_out_texts(spark, classifier):
    texts, is_good = corpus(2, 400)
    rows = collect_quality_scores(
        spark, classifier, [(f"host{i % 7}", "", text) for i, text in enumerate(texts)]
    )
    assert (
        np.mean([(row.score >= 0.5) == label for row, label in zip(rows, is_good)])
        >= 0.98
    )


def test_neutral_text_falls_back_to_path_then_host_then_corpus_prior(spark):
    rng, rows = np.random.default_rng(0), []
    good_rates = {("good", "news"): 0.97, ("good", "blog"): 0.9, ("good", "ads"): 0.25}
    good_rates |= {("bad", "a"): 0.1, ("bad", "b"): 0.05}
    good_rates |= {
        (f"host{i}", path): mean
        for i, mean in enumerate(rng.uniform(0.2, 0.8, 30))
        for path in "xy"
    }
    for site, rate in good_rates.items():
        rows += [(*site, "6" if draw < rate else "-6") for draw in rng.random(80)]
    rows += [("sparse", "a", "6"), ("bad", "a", "9")]
    probe_sites = [
        ("good", "news"),
        ("good", "ads"),
        ("good", "new"),
        ("bad", "new"),
        ("sparse", "a"),
        ("new", "new"),
    ]
    scored = collect_quality_scores(
        spark, StubClassifier(), rows + [(*site, "0") for site in probe_sites]
    )
    corpus_mean = np.mean([row.text_score for row in scored])
    strong_evidence, news, ads, on_good_host, on_bad_host, sparse, unknown = (
        row.score for row in scored[-7:]
    )
    assert (
        news > 0.85 and ads < 0.45 and 0.6 < on_good_host < 0.8 and on_bad_host < 0.15
    )
    assert (
        unknown == pytest.approx(corpus_mean)
        and corpus_mean < sparse < corpus_mean + 0.2
    )
    assert strong_evidence > 0.99


def test_priors_shrink_to_corpus_mean_without_between_site_variance(spark):
    rows = [(f"host{i // 20}", f"path{i // 4}", ["3", "-3"][i % 2]) for i in range(200)]
    assert [
        row.site_prior for row in collect_quality_scores(spark, StubClassifier(), rows)
    ] == pytest.approx([0.5] * 200, abs=1e-6)


def test_edge_case_rows_get_valid_probabilities(spark, classifier, without_broadcast):
    rows = [
        (host, None, text)
        for text in [*EDGE_CASE_TEXTS, TextGenerator(3).text(300_000)]
        for host in (None, "a", "a")
    ]
    scored = collect_quality_scores(spark, classifier, rows)
    assert (
        len(scored) == len(rows)
        and all(0 <= row.score <= 1 for row in scored)
        and scored[0].score < 0.5
    )


def test_handles_empty_and_single_row_input(spark):
    untrained = train_classifier(documents(spark, []), labels(spark, []))
    assert collect_quality_scores(spark, untrained, []) == []
    assert collect_quality_scores(spark, untrained, [("a", "b", "text")]) == [
        (0, "a", "b", 0.5, 0.5, 0.5)
    ]


def test_parses_host_and_section_from_urls(spark):
    expected = {
        "https://WWW.Example.com/news/2024/a.html?x=/y/": ("example.com", "news"),
        "http://blog.example.org/about": ("blog.example.org", ""),
        "not a url": (None, None),
        None: (None, None),
    }
    urls = make_df(spark, "url string", [(url,) for url in expected])
    assert {
        row[0]: row[1:]
        for row in urls.select("url", url_host("url"), url_section("url")).collect()
    } == expected
