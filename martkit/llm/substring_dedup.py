"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is a substring of ``length`` bytes. Its minimizer is its n-gram with the smallest hash, so
equal windows always share a minimizer and adjacent windows usually do. A segment is a run of
windows with the same minimizer, and segments are partitioned into shards by that key:

1. Shuffle only the keys first. A segment with a unique key has no duplicates, so its text is not shuffled.
2. Deduplicate segments, keeping the earliest. Split any key that still has too much text using
   longer minimizers, so that every shard fits in a task.
3. Build a suffix array per shard to group equal windows and find the first occurrence of each.
4. Every other window sent to a shard is a duplicate, so remove its bytes from its document.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from martkit.functions.values import zero_if_null
from martkit.llm.arrays import (
    GOLDEN,
    RaggedArray,
    sliding_uint64,
    find_nonzero_runs,
    mix64,
    concat_ranges,
    run_starts,
    build_struct_list_array,
)
from martkit.llm.batches import (
    chunk_bounds,
    select_doc_texts,
    map_batches,
    map_partitions,
    deduplicate_by_id,
    iter_text_chunks,
)
from martkit.llm.sharing import find_duplicate_fingerprints
from martkit.llm.staging import settled
from martkit.llm.suffix_array import adjacent_common_prefixes, suffix_array
from martkit.operators.skew import lookup_join
from martkit.runtime.scratch import stage, stage_with_metrics
from martkit.runtime.sizing import get_shuffle_partitions

SHARD_BYTES = 1 << 18
KEY_BYTES = 1 << 20

_SEGMENT_WINDOWS = 1 << 11
_SEGMENTS = "key long, text binary, doc_id long, start long"

# A span of windows is packed into one integer: its document offset, then its size in this many low bits.
_SIZE_BITS = 12

# Minimizers are computed in blocks of this many windows, with the offset packed into the low bits of each hash.
_BLOCK_WINDOWS, _OFFSET_BITS = 1 << 15, 24


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, key_bytes: int = KEY_BYTES
) -> DataFrame:
    """Remove previously seen substrings from each text and return ``(doc_id, n_bytes, removed, kept)``.

    A byte of the UTF-8 text is removed if it lies in a ``length``-byte substring that also starts earlier in
    the same document or in one with a lower id. ``removed`` lists the maximal runs as ``start`` and ``end``
    byte offsets. ``kept`` holds the remaining bytes, so a multi-byte character may be split.
    ``key_bytes`` caps the amount of text sorted under one key; it doesn't affect the result.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the greatest text,
    and other columns are ignored.
    """
    if not 0 < length <= _BLOCK_WINDOWS:
        raise ValueError(f"the length must lie between 1 and {_BLOCK_WINDOWS}")

    def remove_duplicate_spans(batch):
        for rows, chunk in iter_text_chunks(batch):
            is_duplicate = _window_start_mask(
                chunk, rows["suspect"], length
            ) > _window_start_mask(chunk, rows["first"], length)
            starts, sizes = find_nonzero_runs(chunk.with_values(is_duplicate))
            is_removed = _coverage_mask(
                len(chunk.values), starts.values, sizes + length - 1
            )
            starts, sizes = find_nonzero_runs(chunk.with_values(is_removed))
            doc_offsets = starts.values - chunk.starts[starts.owners]
            spans = build_struct_list_array(
                starts.offsets, start=doc_offsets, end=doc_offsets + sizes
            )
            kept_bytes = RaggedArray.of_sizes(
                chunk.values[~is_removed],
                chunk.sizes - starts.with_values(sizes).reduce(np.add),
            )
            yield rows["doc_id"], chunk.sizes, spans, kept_bytes.to_binary()

    texts = select_doc_texts(docs)
    marked_df = deduplicate_by_id(texts).join(
        _mark_windows(texts, length, key_bytes), "doc_id", "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(marked_df, remove_duplicate_spans, schema)


@settled
def _mark_windows(texts: DataFrame, length: int, key_bytes: int) -> DataFrame:
    """Return each document's candidate window spans (``suspect``) and the first occurrences among them (``first``)."""
    gram_size, *longer_gram_sizes = sorted(
        {max(length // 3 - 1, 1), length - length // 6, length}
    )

    def fingerprint_segments(chunk: RaggedArray):
        segments = _Segments(chunk, length, gram_size)
        # A segment that contains its minimizer twice may have internal duplicates, so emit it twice.
        indices = np.repeat(np.arange(len(segments.keys)), 1 + segments.recurs)
        return (
            segments.rows[indices],
            (segments.within << _SIZE_BITS | segments.sizes)[indices],
            segments.keys[indices],
        )

    def extract_candidate_segments(batch):
        for rows, chunk in iter_text_chunks(batch):
            starts, sizes = find_nonzero_runs(
                chunk.with_values(_window_start_mask(chunk, rows["suspect"], length))
            )
            doc_ids = rows["doc_id"].to_numpy()[starts.owners]
            doc_offsets = starts.values - chunk.starts[starts.owners]
            yield _Segments(
                chunk.cut(starts.values, sizes + length - 1), length, gram_size
            ).columns(doc_ids, doc_offsets)

    candidates = stage(
        find_duplicate_fingerprints(texts, fingerprint_segments)
        .groupBy("doc_id")
        .agg(collect_list("place").alias("suspect"))
    )
    segments = map_batches(
        deduplicate_by_id(texts).join(candidates, "doc_id"),
        extract_candidate_segments,
        _SEGMENTS,
    )
    balanced_segments = reduce(
        DataFrame.unionByName,
        _split_crowded_keys(segments, length, longer_gram_sizes, key_bytes),
    )
    first_occurrences = map_partitions(
        balanced_segments.repartition("key").sortWithinPartitions("key"),
        lambda batches: (
            _find_first_occurrences(shard, length) for shard in _iter_shards(batches)
        ),
        "doc_id long, span long",
    )
    return candidates.join(
        first_occurrences.groupBy("doc_id").agg(collect_list("span").alias("first")),
        "doc_id",
        "left",
    )


def _split_crowded_keys(
    segments: DataFrame, length: int, grams: list[int], key_bytes: int
) -> Iterator[DataFrame]:
    """Yield the earliest copy of each segment, splitting skewed keys so that none exceeds an average task's input.

    The last n-gram size in ``grams`` is the full window length.
    """
    segments, metrics = stage_with_metrics(
        _deduplicate_segments(segments), bytes=zero_if_null(F.sum(F.length("text")))
    )
    limit = min(
        key_bytes,
        max(metrics["bytes"] // get_shuffle_partitions(segments), SHARD_BYTES),
    )
    for gram_size in grams:
        key_sizes = segments.groupBy("key").agg(F.sum(F.length("text")).alias("bytes"))
        skewed_keys = stage(key_sizes.filter(col("bytes") > limit).select("key"))
        if skewed_keys.isEmpty():
            break
        yield lookup_join(segments, skewed_keys, ["key"], "left_anti")
        rekeyed_segments = _split_segments(
            lookup_join(segments, skewed_keys, ["key"], "left_semi"), length, gram_size
        )
        segments = stage(_deduplicate_segments(rekeyed_segments))
    yield segments


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = segments.groupBy("key", "text").agg(
        F.min(struct("doc_id", "start")).alias("place")
    )
    return earliest.select("key", "text", "place.*")


def _split_segments(segments: DataFrame, length: int, gram_size: int) -> DataFrame:
    def split_batch(batch):
        for rows, chunk in iter_text_chunks(batch, SHARD_BYTES):
            yield _Segments(chunk, length, gram_size).columns(
                rows["doc_id"].to_numpy(), rows["start"].to_numpy()
            )

    return map_batches(segments, split_batch, _SEGMENTS)


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted segments into shards without splitting a key across shards."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_starts = np.flatnonzero(run_starts(rows["key"].to_numpy()))
        key_sizes = np.add.reduceat(
            RaggedArray.from_arrow(rows["text"]).sizes, key_starts
        )
        boundaries = [
            key_starts[start] for start, _ in chunk_bounds(key_sizes, SHARD_BYTES)
        ]
        yield from (rows[start:end] for start, end in pairwise(boundaries))
        pending = [rows[boundaries[-1] :]]
    yield from pending


def _find_first_occurrences(
    shard: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document ids and packed spans covering the first occurrence of each window in a shard."""
    # Sort so that position order in the shard matches corpus order.
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    text = RaggedArray.from_arrow(shard["text"])
    suffixes = suffix_array(text.values, length)
    windows = suffixes[
        _coverage_mask(len(text.values), text.starts, text.sizes - length + 1)[suffixes]
    ]
    group_starts = np.flatnonzero(
        adjacent_common_prefixes(text.values, windows, length) < length
    )
    is_first = np.zeros(len(text.values), bool)
    is_first[np.minimum.reduceat(windows, group_starts)] = True
    starts, sizes = find_nonzero_runs(text.with_values(is_first))
    doc_offsets = (
        starts.values + (shard["start"].to_numpy() - text.starts)[starts.owners]
    )
    return shard["doc_id"].to_numpy()[starts.owners], doc_offsets << _SIZE_BITS | sizes


class _Segments:
    """Minimizer segments for a batch of texts.

    Each has a text index (``rows``), an offset in that text (``within``), a window count (``sizes``)
    and a minimizer hash (``keys``).
    """

    def __init__(self, texts: RaggedArray, length: int, gram_size: int):
        self._texts, self._length = texts, length
        change_points, positions, keys = _minimizers(texts.values, length, gram_size)
        runs = np.flatnonzero(run_starts(keys))
        has_repeated_minimizer = positions[runs] != np.maximum.reduceat(positions, runs)

        # Drop windows that cross a text boundary and split very long runs.
        ends = np.maximum(texts.offsets[1:] - length + 1, texts.starts)
        boundaries = [
            change_points[runs],
            texts.offsets,
            ends,
            np.arange(0, len(texts.values), _SEGMENT_WINDOWS),
        ]
        boundaries = np.sort(np.concatenate(boundaries), kind="stable")
        boundaries = boundaries[run_starts(boundaries)]
        rows = texts.owner_of(boundaries[:-1])
        is_valid = boundaries[:-1] < ends[rows]
        self._starts = boundaries[:-1][is_valid]
        self.sizes = np.diff(boundaries)[is_valid]
        self.rows = rows[is_valid]
        self.within = self._starts - texts.starts[self.rows]
        run_indices = np.searchsorted(change_points[runs], self._starts, "right") - 1
        self.keys = keys[runs][run_indices]
        self.recurs = has_repeated_minimizer[run_indices]

    def columns(self, doc_ids: np.ndarray, starts: np.ndarray) -> tuple:
        """Return columns matching the ``_SEGMENTS`` schema, given each text's document id and start offset."""
        content = self._texts.cut(self._starts, self.sizes + self._length - 1)
        return (
            self.keys.view(np.int64),
            content.to_binary(),
            doc_ids[self.rows],
            starts[self.rows] + self.within,
        )


def _minimizers(
    data: np.ndarray, length: int, gram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the leftmost minimizer may change, with its position and hash."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        block = data[start : start + _BLOCK_WINDOWS + length - 1]
        width = min(gram_size, 8)
        hashes = mix64(
            sliding_uint64(block)[: len(block) - width + 1] << 64 - 8 * width
        )
        for step in _doubling_shifts(width, gram_size):
            hashes = mix64(hashes[:-step] * GOLDEN + hashes[step:])
        min_hashes = hashes >> _OFFSET_BITS << _OFFSET_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_shifts(1, length - gram_size + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        change_points = np.flatnonzero(run_starts(min_hashes))
        positions = (min_hashes[change_points] & (1 << _OFFSET_BITS) - 1).view(np.int64)
        results.append((start + change_points, start + positions, hashes[positions]))
    return tuple(map(np.concatenate, zip(*results)))


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that extend a rolling aggregate from ``width`` to ``target_width`` positions by doubling."""
    while step := min(width, target_width - width):
        yield step
        width += step


def _window_start_mask(texts: RaggedArray, spans: pa.Array, length: int) -> np.ndarray:
    """Return a per-byte mask marking where the windows in each text's ``spans`` start."""
    spans = RaggedArray.from_arrow(spans)
    starts = (spans.values >> _SIZE_BITS) + texts.starts[spans.owners]
    max_windows = texts.offsets[1:][spans.owners] - length + 1 - starts
    return _coverage_mask(
        len(texts.values),
        starts,
        np.minimum(spans.values & (1 << _SIZE_BITS) - 1, max_windows).clip(0),
    )


def _coverage_mask(
    total_size: int, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    mask = np.zeros(total_size, bool)
    mask[concat_ranges(starts, sizes)] = True
    return mask
