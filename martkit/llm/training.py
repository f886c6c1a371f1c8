"""Shared training utilities for the learned filters: bounded sampling of labelled texts and logistic regression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    xxhash64,
)

from martkit.llm.arrays import mix64
from martkit.llm.batches import (
    select_doc_texts,
    map_batches,
    deduplicate_by_id,
    iter_text_chunks,
)
from martkit.llm.words import SPLIT_AT_WHITESPACE, Words, shingles
from martkit.runtime.scratch import stage

# MinHash LSH settings: examples count as duplicates if both MinHash values match in any one band.
_BANDS, _SHINGLE_WORDS = 3, 5


class LabelledSample(NamedTuple):
    """Staged ``rows`` of ``doc_id``, ``text`` and ``label``, and the positive class ``prior`` over all labels."""

    rows: DataFrame
    prior: float


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> LabelledSample:
    """Sample at most ``max_rows`` labelled documents by id hash, with up to half from each class.

    Labels other than 0 and 1 are ignored. If an id has several labels, the maximum is used.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(isnotnull("doc_id") & col("label").isin(0, 1))
    (prior,) = valid_labels.agg(coalesce(avg("label"), lit(0.0))).first()
    class_samples = [
        valid_labels.filter(col("label") == c)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows // 2)
        for c in (0, 1)
    ]
    sampled_labels = (
        class_samples[0]
        .union(class_samples[1])
        .coalesce(1)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return LabelledSample(
        stage(
            deduplicate_by_id(
                select_doc_texts(docs).join(broadcast(sampled_labels), "doc_id")
            )
        ),
        prior,
    )


def deduplicate_sample(sample: LabelledSample) -> LabelledSample:
    """Remove exact duplicates and nearly all near-duplicates within each class, keeping the lowest ``doc_id``.

    Otherwise a heavily reposted message would dominate its class, and all of its words would look predictive.
    """

    def compute_signatures(batch):
        for rows, texts in iter_text_chunks(batch):
            hashes = shingles(
                Words(texts, SPLIT_AT_WHITESPACE).hashes(), _SHINGLE_WORDS
            )
            min_hashes = [
                hashes.with_values(mix64(hashes.values + salt)).reduce(np.minimum)
                for salt in range(2 * _BANDS)
            ]
            for band in range(_BANDS):
                yield rows["doc_id"], rows["label"], (
                    mix64(min_hashes[band] + band) + min_hashes[_BANDS + band]
                ).view(np.int64)

    signatures = map_batches(
        sample.rows, compute_signatures, "doc_id long, label int, signature long"
    )
    first_occurrences = signatures.groupBy("label", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = stage(
        first_occurrences.groupBy("doc_id").count().filter(col("count") == _BANDS)
    )
    return sample._replace(
        rows=sample.rows.join(broadcast(canonical_ids), "doc_id", "left_semi")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class LogisticModel:
    """L2-regularised logistic regression on standardised features, fitted by Newton's method.

    Class weights are balanced, so ``log_ratio`` is a log-likelihood ratio that can be added to any prior log odds.
    """

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ):
        self._centre = features.mean(axis=0)
        self._scale = features.std(axis=0) + 1e-6
        design = self._design(features)
        sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
        self._weights = np.zeros(design.shape[1])

        def loss(weights: np.ndarray) -> float:
            return (
                sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
                + l2_penalty / 2 * weights @ weights
            )

        for _ in range(50):
            probs = sigmoid(design @ self._weights)
            gradient = (
                design.T @ (sample_weights * (probs - labels))
                + l2_penalty * self._weights
            )
            hessian = design.T * (
                sample_weights * probs * (1 - probs)
            ) @ design + l2_penalty * np.eye(len(gradient))
            step = np.linalg.solve(hessian, gradient)
            current_loss = loss(self._weights)
            while (
                np.abs(step).max() > 1e-6 and loss(self._weights - step) > current_loss
            ):
                step /= 2
            self._weights -= step
            if np.abs(step).max() <= 1e-6:
                break

    def log_ratio(self, features: np.ndarray) -> np.ndarray:
        return self._design(features) @ self._weights

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(features - self._centre) / self._scale, np.ones(len(features))]
        )
