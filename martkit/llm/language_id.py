"""Span-level language identification.

Each word's candidate languages are restricted to those that use its script, then scored on character
unigram, character trigram and whole-word features. Viterbi decoding finds the best language sequence
for the whole text, with a penalty for each language switch.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, isnotnull, lit, make_valid_utf8, struct

from martkit.llm.arrays import (
    RaggedArray,
    hash_spans,
    find_nonzero_runs,
    mix64,
    factorize,
    prefix_sums,
    build_struct_list_array,
)
from martkit.llm.batches import map_values, to_utf8_bytes
from martkit.llm.tallies import aggregate_counts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Unicode ranges of the major scripts. All other letters share a single fallback script.
SCRIPTS = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_SCRIPT_CODES = len(SCRIPTS) + 2

# A language is considered to use a script if it accounts for more than this fraction of its letters.
SCRIPT_SHARE = 0.01

# In nats: the maximum per-word penalty for a candidate language, and the penalty for a non-candidate.
_WORD_LIMIT, _EXCLUDED = 8.0, 1e4
_FEATURE_CELLS = 1 << 17
_POOLED_SHARE = 0.05

_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the feature counts of all rows with non-null ``text`` and ``lang``."""
    labelled = docs.filter(isnotnull("lang")).select(
        "lang", to_utf8_bytes(make_valid_utf8("text")).alias("text")
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    alphabet = _Alphabet()
    cells_per_lang = _FEATURE_CELLS + _SCRIPT_CODES

    def count_features(batch: pa.RecordBatch, texts: RaggedArray):
        words = _Words(texts, alphabet)
        lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
            words.starts.owners
        ]
        pair_keys, pair_counts = np.unique(
            words.kinds.astype(np.int64) * MAX_LANGUAGES + lang_ids, return_counts=True
        )
        word_ids, lang_ids = np.divmod(pair_keys, MAX_LANGUAGES)
        features = words.features.take(word_ids)
        feature_cells = lang_ids[features.owners] * cells_per_lang + features.values
        script_cells = (
            lang_ids * cells_per_lang + _FEATURE_CELLS + words.scripts[word_ids]
        )
        increments = pair_counts[features.owners], pair_counts * (features.sizes // 2)
        return np.concatenate([feature_cells, script_cells]), np.concatenate(increments)

    counts = aggregate_counts(labelled, count_features, len(languages) * cells_per_lang)
    return LanguageModel(
        languages, counts.reshape(len(languages), cells_per_lang), alphabet
    )


class LanguageModel:
    """Language identifier that stores the feature log frequencies and scripts of each of its ``languages``."""

    def __init__(self, languages: list[str], counts: np.ndarray, alphabet: _Alphabet):
        self.languages = languages
        self._alphabet = alphabet
        feature_counts, script_counts = np.split(counts, [_FEATURE_CELLS], axis=1)
        freqs = feature_counts / feature_counts.sum(axis=1, keepdims=True).clip(1)
        pooled_freqs = freqs.sum(axis=0) / max(len(languages), 1)
        self._weights = np.log(freqs + _POOLED_SHARE * pooled_freqs + 1e-12).astype(
            np.float32
        )
        uses_script = script_counts > SCRIPT_SHARE * script_counts.sum(
            axis=1, keepdims=True
        )
        self._candidates = uses_script | ~uses_script.any(axis=0)

    def identify(self, text: Column | str, switch_penalty: float = 16.0) -> Column:
        """Return a struct of the dominant ``lang``, a ``score`` in [0, 1] and ``spans`` as code point offsets.

        ``lang`` is the language covering the most letters, with ties broken alphabetically. The score
        is its fraction of the letters times its probability over those letters. Returns 'und' with
        score 0 if the text is null or has no letters, or if the model has no languages. Scripts that
        no trained language uses do not restrict the candidates. The result is independent of other
        columns and rows.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_SCHEMA)
        chunk_bytes = (8 << 20) // max(len(self.languages), 4)
        utf8_text = to_utf8_bytes(make_valid_utf8(text))
        return map_values(
            utf8_text,
            lambda texts: self._label(texts, switch_penalty),
            _RESULT_SCHEMA,
            chunk_bytes,
            by_size=True,
        )

    def _label(self, texts: RaggedArray, switch_penalty: float) -> pa.Array:
        words = _Words(texts, self._alphabet)
        word_starts = words.starts
        text_ids = words.starts.owners
        n_langs = len(self.languages)
        scores = self._word_scores(words)
        path = viterbi(scores, word_starts.offsets, switch_penalty)

        letter_counts = np.bincount(
            text_ids * n_langs + path, words.sizes, len(texts) * n_langs
        ).reshape(-1, n_langs)
        dominant_lang = letter_counts.argmax(axis=1)
        is_dominant = path == dominant_lang[text_ids]
        totals = np.array(
            [
                word_starts.with_values(row * is_dominant).reduce(np.add)
                for row in scores
            ],
            np.float64,
        )
        probability = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        confidence = (
            probability * letter_counts.max(axis=1) / letter_counts.sum(axis=1).clip(1)
        )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        first_words, run_lengths = find_nonzero_runs(word_starts.with_values(path + 1))
        last_words = first_words.values + run_lengths - 1
        text_starts = words.origins[first_words.owners]
        spans = build_struct_list_array(
            first_words.offsets,
            start=word_starts.values[first_words.values] - text_starts,
            end=word_starts.values[last_words] + words.sizes[last_words] - text_starts,
            lang=lang_codes.take(path[first_words.values]),
        )
        lang = lang_codes.take(np.where(word_starts.sizes > 0, dominant_lang, n_langs))
        return pa.StructArray.from_arrays(
            [lang, confidence, spans], ["lang", "score", "spans"]
        )

    def _word_scores(self, words: _Words) -> np.ndarray:
        """Return a language-by-word matrix of log scores relative to each word's best candidate."""
        features = words.features
        candidates = self._candidates[:, words.scripts]
        scores = np.array(
            [
                features.with_values(row[features.values]).reduce(np.add)
                for row in self._weights
            ]
        )
        scores -= np.where(candidates, scores, -np.inf).max(axis=0)
        # Halve the scores because overlapping features roughly double-count the evidence.
        return np.where(
            candidates, np.maximum(scores / 2, -_WORD_LIMIT), -_EXCLUDED
        ).take(words.kinds, axis=1)


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best-path state for each column of ``scores``, with sequences delimited by ``offsets``.

    Each time step is vectorized across all sequences to amortize its overhead.
    """
    sequences = RaggedArray(np.arange(scores.shape[1]), offsets)
    sizes = sequences.sizes
    sequence_ids = sequences.owners
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    step_offsets = prefix_sums(active_counts)
    length_rank = np.argsort(np.argsort(-sizes))
    time_major_idx = (
        step_offsets[sequences.values - sequences.starts[sequence_ids]]
        + length_rank[sequence_ids]
    )

    # Forward pass: track each state's best cumulative score relative to the best state.
    trellis = np.empty_like(scores)
    trellis[:, time_major_idx] = scores
    previous = np.zeros((len(scores), len(sizes)), scores.dtype)
    bounds = step_offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        current = trellis[:, start:end] + previous[:, : end - start]
        current -= np.maximum.reduce(current)
        trellis[:, start:end] = current
        previous = np.maximum(current, -penalty)
    trellis = trellis.take(time_major_idx, axis=1)

    # Backtrack: a state's span starts just after the last word where its relative score was below -penalty.
    entry_positions = np.maximum.accumulate(
        np.where(trellis < -penalty, sequences.values + 1, 0), axis=1
    )
    span_states = np.full(len(sequence_ids), -1)
    starts = sequences.starts[sizes > 0]
    ends = offsets[1:][sizes > 0]
    while len(ends):
        state = trellis[:, ends - 1].argmax(axis=0)
        ends = np.maximum(entry_positions[state, ends - 1], starts)
        span_states[ends] = state
        starts, ends = starts[ends > starts], ends[ends > starts]
    span_starts = np.flatnonzero(span_states >= 0)
    return np.repeat(
        span_states[span_starts], np.diff(span_starts, append=len(sequence_ids))
    )


class _Alphabet:
    """Lookup tables from code point to ``script`` code (0 for non-letters) and lowercase form."""

    def __init__(self):
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self.script = np.ones(len(characters), np.uint8)
        for script_code, blocks in enumerate(SCRIPTS.values(), start=2):
            for first, last in blocks:
                self.script[first : last + 1] = script_code
        self.script[~np.strings.isalpha(characters)] = 0
        uppercase = np.flatnonzero(np.strings.isupper(characters))
        self._to_lower = np.zeros(uppercase[-1] + 2, np.int32)
        self._to_lower[uppercase] = [
            ord(chr(code_point).lower()[0]) - code_point for code_point in uppercase
        ]

    def lower(self, code_points: np.ndarray) -> np.ndarray:
        return (code_points + self._to_lower.take(code_points, mode="clip")).astype(
            np.uint64
        )


class _Words:
    """Texts tokenized into same-script letter runs. ``kinds`` holds vocabulary ids that index scripts and features."""

    def __init__(self, texts: RaggedArray, alphabet: _Alphabet):
        code_points = np.frombuffer(
            str(texts.values, "utf-8").encode("utf-32-le"), np.uint32
        )
        byte_offsets = np.flatnonzero(np.append(texts.values & 0xC0 != 0x80, True))
        characters = RaggedArray(
            code_points, np.searchsorted(byte_offsets, texts.offsets)
        )
        self.origins = characters.starts
        self.starts, self.sizes = find_nonzero_runs(
            characters.with_values(alphabet.script.take(code_points))
        )
        byte_starts = byte_offsets[self.starts.values]
        byte_ends = byte_offsets[self.starts.values + self.sizes]
        self.kinds, unique_idx = factorize(
            hash_spans(texts.values, byte_starts, byte_ends - byte_starts)
        )

        vocab = characters.cut(self.starts.values[unique_idx], self.sizes[unique_idx])
        self.scripts = alphabet.script[vocab.values[vocab.starts]]
        letters = alphabet.lower(vocab.values)
        prev_letters = np.roll(letters, 1)
        next_letters = np.roll(letters, -1)
        prev_letters[vocab.starts] = next_letters[vocab.offsets[1:] - 1] = ord(" ")
        trigrams = mix64(prev_letters << 42 | letters << 21 | next_letters)
        word_hashes = vocab.with_values(trigrams).reduce(np.add)
        hashes = np.insert(
            np.column_stack([letters, trigrams]).ravel(),
            2 * vocab.starts,
            mix64(word_hashes),
        )
        self.features = RaggedArray.of_sizes(
            (hashes & _FEATURE_CELLS - 1).view(np.int64), 2 * vocab.sizes + 1
        )
