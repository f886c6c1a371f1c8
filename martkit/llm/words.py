"""Vectorised tokenization of text batches into 64-bit word and shingle hashes."""

import string

import numpy as np

from martkit.llm.arrays import (
    GOLDEN,
    RaggedArray,
    hash_spans,
    find_nonzero_runs,
    mix64,
    concat_ranges,
)


def _alphabet(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes(32 if chr(byte) in separators else byte for byte in range(256)).lower()


SPLIT_AT_WHITESPACE = _alphabet(string.whitespace)
SPLIT_AT_PUNCTUATION = _alphabet(string.whitespace + string.punctuation)


class Words:
    """Word tokens for a batch of texts, located in the lowercased ``data`` by ``starts`` (per text) and ``sizes``."""

    def __init__(self, texts: RaggedArray, translation_table: bytes):
        self.data = np.frombuffer(
            texts.values.tobytes().translate(translation_table), np.uint8
        )
        self.starts, self.sizes = find_nonzero_runs(texts.with_values(self.data != 32))

    def hashes(self) -> RaggedArray:
        return self.starts.with_values(
            hash_spans(self.data, self.starts.values, self.sizes)
        )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words, in text order. A shorter text gives one shingle, an empty text none.

    A shingle's hash depends only on its words, so a short text matches the same words shingled at a smaller width.
    """
    word_counts = words.sizes
    starts = words.starts + np.arange(len(words)) * width
    padded = np.zeros(len(words.values) + (len(words) + 1) * width, np.uint64)
    padded[concat_ranges(starts, word_counts)] = words.values
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in reversed(range(width)):
        rolling_hashes *= GOLDEN
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return RaggedArray.of_sizes(
        mix64(rolling_hashes[concat_ranges(starts, shingle_counts)]), shingle_counts
    )
