"""Document quality scoring that combines a text classifier with site-level priors.

The classifier assigns each text a log-likelihood ratio. Its probabilities are pooled by host and path
in a hierarchical empirical Bayes model: each path's rate of high-quality documents is shrunk towards
the host rate, and each host rate towards the global rate, with shrinkage estimated from the corpus
variances. Each document's prior is the leave-one-out rate, which is updated with its own likelihood ratio.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    tanh,
    try_parse_url,
)

from martkit.llm.arrays import RaggedArray, hash_spans, find_nonzero_runs
from martkit.llm.batches import map_values, to_utf8_bytes
from martkit.llm.staging import settled
from martkit.llm.training import LogisticModel, sample_labelled
from martkit.llm.words import SPLIT_AT_WHITESPACE, Words, shingles
from martkit.operators.skew import lookup_join
from martkit.runtime.scratch import scratch_scope, stage

# Byte classes whose frequencies are used as features. All other bytes, including non-ASCII, share a fallback class.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "|/\\<>[]{}",
    "#$%&*+=@^_~",
)

# Prior weights are pseudo-counts of documents, ranging from 1 to this cap, which applies when sites don't differ.
MAX_PRIOR_WEIGHT = 1e9

_BYTE_TO_CLASS = np.array(
    [
        sum(i * (chr(b) in chars) for i, chars in enumerate(BYTE_CLASSES, 1))
        for b in range(256)
    ]
)
_KNOTS = (0.05, 0.25, 0.5, 0.75, 0.95)
_MIN_SHARE = 1e-4


class TextClassifier:
    """Logistic regression on piecewise linear length, symbol, word shape and repetition features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, prior: float):
        self.prior = min(max(prior, _MIN_SHARE), 1 - _MIN_SHARE) if len(labels) else 0.5
        self._model = None
        if 0 < labels.sum() < len(labels):
            self._knots = np.quantile(features, _KNOTS, axis=0)
            self._range = features.min(axis=0), features.max(axis=0)
            self._model = LogisticModel(self._pieces(features), labels)

    def evidence(self, text: Column | str) -> Column:
        """Return the full text's log-likelihood ratio of high quality to low quality."""
        if self._model is None:
            return lit(0.0)
        return map_values(to_utf8_bytes(text), self._log_ratios, "double")

    def _log_ratios(self, texts: RaggedArray) -> pa.Array:
        return pa.array(self._model.log_ratio(self._pieces(_extract_features(texts))))

    def _pieces(self, features: np.ndarray) -> np.ndarray:
        features = features.clip(*self._range)
        return np.hstack(
            [features, *[np.maximum(features, knot) for knot in self._knots]]
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
) -> TextClassifier:
    """Train on at most ``max_rows`` documents. If either class is missing, all log-likelihood ratios are 0."""

    def featurize(texts: RaggedArray) -> pa.Array:
        features = _extract_features(texts)
        return RaggedArray.of_sizes(
            features.ravel(), np.full(len(texts), features.shape[1])
        ).to_lists()

    with scratch_scope():
        sample = sample_labelled(docs, labels, label_col, max_rows)
        features = map_values(col("text"), featurize, "array<double>").alias("features")
        rows = sorted(sample.rows.select("doc_id", "label", features).collect())
    return TextClassifier(
        np.array([row.features for row in rows]),
        np.array([row.label for row in rows]),
        sample.prior,
    )


def url_host(url: Column | str) -> Column:
    """Return the lowercased URL host without a leading 'www.', or null if there is no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory in the URL path, or '' for a root-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


@settled
def score_quality(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Return ``(doc_id, host, path, text_score, site_prior, score)`` per row; the last three are probabilities.

    ``text_score`` uses only the text. ``site_prior`` is the leave-one-out posterior rate of high-quality
    documents under the same path, and ``score`` combines the two.

    Null text is treated as empty, and a null host or path forms its own group. Rows are scored regardless
    of id, duplicates are counted separately, and other columns are ignored.
    """
    scored = docs.select(
        "doc_id",
        host.alias("host"),
        path.alias("path"),
        classifier.evidence("text").alias("ratio"),
    )
    prior_log_odds = math.log(classifier.prior / (1 - classifier.prior))
    scored = stage(
        scored.withColumn("text_score", _probability(col("ratio") + prior_log_odds))
    )

    text_score = col("text_score")
    agg_exprs = (
        count("*").alias("n"),
        F.sum(text_score).alias("good"),
        F.sum(text_score**2).alias("squares"),
    )
    path_stats = stage(scored.groupBy("host", "path").agg(*agg_exprs))
    host_stats = stage(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("host_n"),
            F.sum("good").alias("host_good"),
            F.sum("squares").alias("squares"),
            count("*").alias("paths"),
            F.sum(col("good") ** 2 / col("n")).alias("path_fit"),
            F.sum(col("n") ** 2).alias("path_sizes"),
        )
    )
    global_rate, host_weight, path_weight = _fit_priors(host_stats)

    site_stats = lookup_join(
        path_stats.drop("squares"),
        host_stats.select("host", "host_n", "host_good"),
        ["host"],
        nulls_equal=True,
    )
    joined = lookup_join(scored, stage(site_stats), ["host", "path"], nulls_equal=True)
    host_rate = (col("host_good") - text_score + host_weight * global_rate) / (
        col("host_n") - 1 + host_weight
    )
    path_rate = (col("good") - text_score + path_weight * host_rate) / (
        col("n") - 1 + path_weight
    )
    joined = joined.withColumn(
        "site_prior", greatest(least(path_rate, lit(1 - _MIN_SHARE)), lit(_MIN_SHARE))
    )
    score = _probability(
        col("ratio") + log(col("site_prior") / (1 - col("site_prior")))
    )
    return joined.select(
        "doc_id", "host", "path", text_score, "site_prior", score.alias("score")
    )


def _fit_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Return the global rate of high-quality documents and the host and path prior weights as pseudo-counts."""
    n, host_sum = col("host_n"), col("host_good")
    terms = [
        n,
        host_sum,
        "squares",
        lit(1),
        host_sum**2 / n,
        n**2,
        "paths",
        "path_fit",
        col("path_sizes") / n,
    ]
    sums = host_stats.agg(*map(F.sum, terms)).first()
    (
        n_docs,
        score_sum,
        sum_squares,
        n_hosts,
        host_ss,
        host_size_term,
        n_paths,
        path_ss,
        path_size_term,
    ) = sums
    if not n_docs:
        return 0.5, MAX_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT

    def estimate_weight(
        n_groups: int,
        group_ss: float,
        n_parents: int,
        parent_ss: float,
        size_term: float,
    ) -> float:
        """Estimate the within-group to between-group variance ratio for nested groups by the method of moments."""
        if n_groups in (n_parents, n_docs):
            return MAX_PRIOR_WEIGHT
        within_var = (sum_squares - group_ss) / (n_docs - n_groups)
        between_var = (group_ss - parent_ss - (n_groups - n_parents) * within_var) / (
            n_docs - size_term
        )
        return (
            min(max(within_var / between_var, 1.0), MAX_PRIOR_WEIGHT)
            if between_var > 0
            else MAX_PRIOR_WEIGHT
        )

    host_weight = estimate_weight(
        n_hosts, host_ss, 1, score_sum**2 / n_docs, host_size_term / n_docs
    )
    return (
        score_sum / n_docs,
        host_weight,
        estimate_weight(n_paths, path_ss, n_hosts, host_ss, path_size_term),
    )


def _probability(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)


def _extract_features(texts: RaggedArray) -> np.ndarray:
    """Return one feature vector per text. Ratios are square-root transformed to separate small values."""
    n_classes = len(BYTE_CLASSES) + 1
    counts = np.bincount(
        texts.owners * n_classes + _BYTE_TO_CLASS[texts.values],
        minlength=len(texts) * n_classes,
    )
    words = Words(texts, SPLIT_AT_WHITESPACE)
    hashes = words.hashes()
    starts, sizes = find_nonzero_runs(texts.with_values(texts.values != ord("\n")))
    lines = starts.with_values(hash_spans(texts.values, starts.values, sizes))
    n_words = hashes.sizes.clip(1)
    ratios = [
        *(counts.reshape(-1, n_classes).T / texts.sizes.clip(1)),
        hashes.keep(words.sizes <= 3).sizes / n_words,
        hashes.keep(words.sizes >= 16).sizes / n_words,
        *[
            (items.sizes - items.to_sets().sizes) / items.sizes.clip(1)
            for items in (hashes, shingles(hashes, 3), lines)
        ],
    ]
    lengths = [hashes.sizes, texts.sizes / n_words, hashes.sizes / lines.sizes.clip(1)]
    return np.column_stack([*np.sqrt(ratios), *np.log1p(lengths)])
