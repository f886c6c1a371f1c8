"""Toxicity scoring with a bidirectional GRU and attention, run over all overlapping windows of a text.

Each word has character-level and word-level features. Both have a learned embedding and a weight of
evidence computed from Spark counts: how much more frequent the word, its prefixes and its suffix are in
toxic documents than in clean ones. A word is counted once per document, so repetition adds no evidence,
while multiple forms of the same stem do. These counts let a small network learn from few labels and
recognise misspelled or inflected forms.

Labels are per document, so training uses multiple-instance learning: each document is represented by its
highest-scoring window, reselected every epoch. A logistic regression head then combines all window
scores into a document score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, xxhash64

from martkit.llm.arrays import (
    GOLDEN,
    RaggedArray,
    sliding_uint64,
    hash_spans,
    mix64,
    factorize,
    concat_ranges,
)
from martkit.llm.batches import map_values, to_utf8_bytes
from martkit.llm.recurrent import Adam, ForwardPass, init_weights
from martkit.llm.tallies import aggregate_counts
from martkit.llm.training import (
    LogisticModel,
    sample_labelled,
    sigmoid,
    deduplicate_sample,
)
from martkit.llm.words import SPLIT_AT_PUNCTUATION, Words
from martkit.runtime.scratch import scratch_scope

# Sliding window size and stride, in words.
WINDOW, STRIDE = 64, 56

# Affix lengths in bytes (positive for prefixes, negative for suffixes), counted in addition to the whole word.
AFFIXES = (4, 6, 7, -6)

_EVIDENCE_CELLS = 1 << 21
_WORD_CELLS = 1 << 12
_TRIGRAM_CELLS = 1 << 12
_EMBEDDING, _HIDDEN = 4, 12
_EPOCHS = 3
_STEPS_PER_EPOCH = 40
_TRAINING_BATCH = 128
_SCORING_BATCH = 512

# Pseudocount added to each feature, split between the classes in proportion to the sample.
_SMOOTHING = 10.0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_bytes: int = 4 << 20,
) -> ToxicityModel:
    """Count features in at most ``max_rows`` labelled documents and train on up to ``max_bytes`` of their text.

    Duplicates and near-duplicates count as one example. Without examples of both classes, the model
    scores every text with the fraction of toxic labels, or 0 if there are no labels.
    """
    with scratch_scope():
        sample = deduplicate_sample(sample_labelled(docs, labels, label_col, max_rows))
        doc_sizes = sample.rows.select(
            xxhash64("doc_id"), "doc_id", "label", length("text")
        ).collect()
        train_df = sample.rows.filter(
            col("doc_id").isin(
                _select_ids_within_budget(sorted(doc_sizes), max_bytes // 2)
            )
        )
        examples = train_df.toArrow().sort_by("doc_id")
        texts = _TokenizedTexts(
            RaggedArray.from_arrow(examples["text"].combine_chunks())
        )
        targets = examples["label"].to_numpy()
        has_words = texts.windows.sizes > 0
        if len(set(targets[has_words])) < 2:
            return ToxicityModel(sample.prior)
        counts = aggregate_counts(
            sample.rows, _count_document_frequencies, 2 * _EVIDENCE_CELLS
        ).reshape(2, -1)

    totals = counts.sum(axis=1) // (1 + len(AFFIXES))
    network = _Network(_evidence(counts, totals))
    logits = network.train(
        texts, targets, _leave_one_out_evidence(texts, targets, counts, totals)
    )
    return ToxicityModel(
        sample.prior,
        network,
        LogisticModel(_pool_window_logits(logits)[has_words], targets[has_words]),
    )


class ToxicityModel:
    """Toxicity classifier combining a window-scoring network, a document-level head and the toxic class prior."""

    def __init__(
        self,
        prior: float,
        network: _Network | None = None,
        head: LogisticModel | None = None,
    ):
        self._prior = prior
        self._network = network
        self._head = head

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. A trained model returns 0 for null or wordless text.

        The score doesn't depend on other columns or rows.
        """
        if self._network is None:
            return lit(self._prior)
        return map_values(to_utf8_bytes(text), self._probabilities, "double")

    def _probabilities(self, chunk: RaggedArray) -> pa.Array:
        logits = self._network.window_logits(_TokenizedTexts(chunk))
        log_odds = self._head.log_ratio(_pool_window_logits(logits)) + math.log(
            self._prior / (1 - self._prior)
        )
        return pa.array(np.where(logits.sizes > 0, sigmoid(log_odds), 0))


class _TokenizedTexts:
    """Texts as token ids (``words``) into a vocabulary (``spellings``), with window start positions (``windows``)."""

    def __init__(self, texts: RaggedArray):
        words = Words(texts, SPLIT_AT_PUNCTUATION)
        hashes = words.hashes()
        token_ids, unique_indices = factorize(hashes.values)
        self.words = hashes.with_values(token_ids)
        self.hashes = hashes.values[unique_indices]
        self.spellings = texts.with_values(words.data).cut(
            words.starts.values[unique_indices], words.sizes[unique_indices]
        )

        # Align each text's last window to end at its last word.
        max_starts = (hashes.sizes - WINDOW).clip(0)
        window_counts = np.minimum(hashes.sizes, 1) + -(-max_starts // STRIDE)
        window_indices = RaggedArray.of_sizes(
            concat_ranges(np.zeros_like(window_counts), window_counts), window_counts
        )
        text_indices = window_indices.owners
        self.windows = window_indices.with_values(
            hashes.starts[text_indices]
            + np.minimum(window_indices.values * STRIDE, max_starts[text_indices])
        )
        self._ends = hashes.offsets[1:][text_indices]

    def places(self, windows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return token positions and a mask that is false for padding, with one column per window."""
        positions = self.windows.values[windows] + np.arange(WINDOW)[:, None]
        ends = self._ends[windows]
        return np.minimum(positions, ends - 1), positions < ends

    def evidence_cells(self) -> np.ndarray:
        """Return the hash buckets of each vocabulary word and its affixes."""
        vocab, hashes = self.spellings, [self.hashes]
        for salt, affix in enumerate(AFFIXES, start=1):
            sizes = np.minimum(vocab.sizes, abs(affix))
            starts = vocab.starts if affix > 0 else vocab.offsets[1:] - sizes
            hashes.append(hash_spans(vocab.values, starts, sizes) + salt)
        return (np.column_stack(hashes) & _EVIDENCE_CELLS - 1).view(np.int64)

    def word_cells(self) -> np.ndarray:
        return (self.hashes & _WORD_CELLS - 1).view(np.int64)

    def trigram_cells(self) -> RaggedArray:
        """Return the hash buckets of each vocabulary word's byte trigrams, truncating them at the end of the word."""
        vocab = self.spellings
        trigrams = sliding_uint64(vocab.values)[:-1] & 0xFFFFFF
        trigrams[vocab.offsets[1:] - 1] &= 0xFF
        trigrams[(vocab.offsets[1:] - 2)[vocab.sizes > 1]] &= 0xFFFF
        return vocab.with_values(
            (mix64(trigrams * GOLDEN) & _TRIGRAM_CELLS - 1).view(np.int64)
        )


class _Network:
    """Embedding tables and a recurrent network for scoring individual windows."""

    def __init__(self, evidence: np.ndarray):
        rng = np.random.default_rng(0)
        self._evidence = evidence.astype(np.float16)
        self._weights = init_weights(2 * _EMBEDDING + 2 + len(AFFIXES), _HIDDEN, rng)
        self._tables = {
            name: rng.normal(0, 0.01, (_EMBEDDING, num_buckets)).astype(np.float32)
            for name, num_buckets in (
                ("words", _WORD_CELLS),
                ("trigrams", _TRIGRAM_CELLS),
            )
        }

    def window_logits(
        self, texts: _TokenizedTexts, evidence_per_word: np.ndarray | None = None
    ) -> RaggedArray:
        vectors = self._embed(texts.word_cells(), texts.trigram_cells())
        vector_indices = texts.words.values
        if evidence_per_word is None:
            vectors = np.hstack([vectors, self._evidence[texts.evidence_cells()]])
        else:
            vectors = np.hstack([vectors[vector_indices], evidence_per_word])
            vector_indices = np.arange(len(vector_indices))
        logits = np.empty(len(texts.windows.values))
        for start in range(0, len(logits), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            positions, mask = texts.places(batch)
            inputs = vectors.take(vector_indices[positions], axis=0)
            inputs[~mask] = 0
            logits[batch] = ForwardPass(self._weights, inputs, mask).logits
        return texts.windows.with_values(logits)

    def train(
        self, texts: _TokenizedTexts, targets: np.ndarray, evidence: np.ndarray
    ) -> RaggedArray:
        """Train on labelled texts and their per-word evidence, and return their window logits."""
        rng = np.random.default_rng(1)
        optimisers = Adam(self._weights, rate=0.02, decay=0.01), Adam(
            self._tables, rate=0.002, decay=10.0
        )
        word_buckets = texts.word_cells()
        trigram_buckets = texts.trigram_cells()
        windows = texts.windows
        indices_by_class = [
            np.flatnonzero((targets == label) & (windows.sizes > 0)) for label in (0, 1)
        ]
        logits = windows.with_values(
            evidence.max(axis=1)[texts.places(slice(None))[0]].max(axis=0)
        )
        for _ in range(_EPOCHS):
            top_windows = np.lexsort((logits.values, logits.owners))[
                windows.offsets[1:] - 1
            ]
            for _ in range(_STEPS_PER_EPOCH):
                batch = np.concatenate(
                    [
                        rng.choice(indices, _TRAINING_BATCH // 2)
                        for indices in indices_by_class
                    ]
                )
                # Every window of a clean text is a valid negative, so sample half of the negatives at random.
                random_windows = windows.starts[batch] + rng.integers(
                    windows.sizes[batch]
                )
                use_random = (targets[batch] == 0) & (rng.random(len(batch)) < 0.5)
                positions, mask = texts.places(
                    np.where(use_random, random_windows, top_windows[batch])
                )
                batch_vocab, token_ids = np.unique(
                    texts.words.values[positions], return_inverse=True
                )
                words = word_buckets[batch_vocab]
                trigrams = trigram_buckets.take(batch_vocab)
                inputs = (
                    np.dstack(
                        [self._embed(words, trigrams)[token_ids], evidence[positions]]
                    )
                    * mask[..., None]
                )
                forward = ForwardPass(self._weights, inputs, mask, training=True)
                d_logits = (sigmoid(forward.logits) - targets[batch]) / len(batch)
                gradients, d_inputs = forward.gradients(d_logits.astype(np.float32))
                optimisers[0].update(gradients)
                optimisers[1].update(
                    _embedding_gradients(
                        words, trigrams, token_ids[mask], d_inputs[mask]
                    )
                )
            logits = self.window_logits(texts, evidence)
        return logits

    def _embed(self, words: np.ndarray, trigrams: RaggedArray) -> np.ndarray:
        """Concatenate each vocabulary word's embedding, its mean trigram embedding and a constant bias feature."""
        sums = [
            trigrams.with_values(row[trigrams.values]).reduce(np.add)
            for row in self._tables["trigrams"]
        ]
        features = [
            *self._tables["words"][:, words],
            *(sums / trigrams.sizes),
            np.ones(len(words)),
        ]
        return np.column_stack(features).astype(np.float32)


def _embedding_gradients(
    words: np.ndarray, trigrams: RaggedArray, rows: np.ndarray, d_inputs: np.ndarray
) -> dict:
    """Backpropagate input gradients to the embedding tables. ``rows`` holds each input's vocabulary index."""
    d_embeddings = [
        np.bincount(rows, column, len(words)) for column in d_inputs.T[: 2 * _EMBEDDING]
    ]
    d_words = d_embeddings[:_EMBEDDING]
    d_trigrams = d_embeddings[_EMBEDDING:] / trigrams.sizes
    return {
        "words": np.array([np.bincount(words, row, _WORD_CELLS) for row in d_words]),
        "trigrams": np.array(
            [
                np.bincount(trigrams.values, row[trigrams.owners], _TRIGRAM_CELLS)
                for row in d_trigrams
            ]
        ),
    }


def _select_ids_within_budget(doc_sizes: list, budget: int) -> list[int]:
    """Greedily select document ids in input order, up to ``budget`` bytes per class."""
    remaining, selected_ids = [budget, budget], []
    for _, doc_id, label, size in doc_sizes:
        if size <= remaining[label]:
            remaining[label] -= size
            selected_ids.append(doc_id)
    return selected_ids


def _count_document_frequencies(
    rows: pa.RecordBatch, chunk: RaggedArray
) -> tuple[np.ndarray, int]:
    """Count each distinct word of a document once per evidence bucket, in the table for the document's class."""
    texts = _TokenizedTexts(chunk)
    words = texts.words.to_sets()
    class_offsets = rows["label"].to_numpy()[words.owners, None] * _EVIDENCE_CELLS
    return (class_offsets + texts.evidence_cells()[words.values]).ravel(), 1


def _evidence(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of each feature's relative frequency in toxic and clean text, floored at 0."""
    clean_freq, toxic_freq = (
        counts[label] / totals[label].clip(1) + _SMOOTHING / totals.sum(axis=0)
        for label in (0, 1)
    )
    return np.log(toxic_freq / clean_freq).clip(0).astype(np.float32)


def _leave_one_out_evidence(
    texts: _TokenizedTexts, targets: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Compute each word's evidence without its own document's counts, to match how unseen texts are scored."""
    buckets, results = texts.evidence_cells(), []
    for words, one_hot in zip(texts.words, np.eye(2, dtype=int)[targets]):
        unique_words, word_indices = np.unique(words, return_inverse=True)
        doc_buckets, bucket_indices, doc_counts = np.unique(
            buckets[unique_words], return_inverse=True, return_counts=True
        )
        evidence = _evidence(
            counts[:, doc_buckets] - np.outer(one_hot, doc_counts),
            totals - one_hot * len(unique_words),
        )
        results.append(evidence[bucket_indices][word_indices])
    return np.concatenate(results)


def _pool_window_logits(logits: RaggedArray) -> np.ndarray:
    """Return each text's maximum window logit and the logs of its expected count and fraction of toxic windows."""
    expected_count = logits.with_values(sigmoid(logits.values)).reduce(np.add)
    toxic_fraction = expected_count / logits.sizes.clip(1)
    return np.column_stack(
        [
            logits.reduce(np.maximum),
            np.log(expected_count + 0.01),
            np.log(toxic_fraction + 0.01),
        ]
    )
