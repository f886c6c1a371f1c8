"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), one shard of text at a time."""

import numpy as np

from martkit.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    concat_ranges,
    run_starts,
    prefix_sums,
)

_COMPARE_BATCH_SIZE = 1 << 15


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by at least their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. They fill the end of
    their first-byte bucket. One scan over the buckets then induces the order of the L-type suffixes:
    each sorts after its successor, and within a bucket they follow the order of their successors.
    """
    order = np.empty(len(data), np.int64)
    if not len(data):
        return order
    is_s_type = _s_type_mask(data)
    bucket_offsets = prefix_sums(np.bincount(data, minlength=256))

    # Presort by the first eight bytes to reduce the work left for the slower string comparisons.
    s_suffixes = np.flatnonzero(is_s_type)
    prefixes = _prefixes(data, depth)
    s_suffixes = s_suffixes[np.argsort(sliding_uint64(data)[s_suffixes].byteswap())]
    for end, suffixes in zip(
        bucket_offsets[1:],
        RaggedArray.of_sizes(s_suffixes, np.bincount(data[s_suffixes], minlength=256)),
    ):
        order[end - len(suffixes) : end] = suffixes[
            np.argsort(prefixes[suffixes], kind="stable")
        ]

    bucket_heads = bucket_offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[successors > 0] - 1
        suffixes = suffixes[~is_s_type[suffixes]]
        counts = np.bincount(data[suffixes], minlength=256)
        order[concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(data[suffixes], kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            start, cursor = cursor, bucket_heads[byte]
            induce(order[start:cursor])
        induce(order[cursor : bucket_offsets[byte + 1]])
    return order


def adjacent_common_prefixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous suffix, capped at ``depth``.

    Every suffix must be at least ``depth`` bytes long.
    """
    prefixes = _prefixes(data, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _COMPARE_BATCH_SIZE):
        rows = (
            prefixes[suffixes[start - 1 : start + _COMPARE_BATCH_SIZE]]
            .view(np.uint8)
            .reshape(-1, depth)
        )
        mismatches = rows[1:] != rows[:-1]
        lcp[start : start + len(mismatches)] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), depth
        )
    return lcp


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    runs = np.flatnonzero(run_starts(data))
    is_s_type = np.append(data[runs[:-1]] < data[runs[1:]], False)
    return np.repeat(is_s_type, np.diff(runs, append=len(data)))


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the first ``depth`` bytes of every suffix as overlapping fixed-width strings."""
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    return np.ndarray(len(data), f"S{depth}", padded, strides=(1,))
