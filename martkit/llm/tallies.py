"""Aggregate corpus-wide counts into a fixed-size table, such as a frequency sketch."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martkit.llm.arrays import RaggedArray
from martkit.llm.batches import map_partitions, iter_text_chunks

_SLICE_CELLS = 1 << 12


def aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch, RaggedArray], tuple],
    num_buckets: int,
) -> np.ndarray:
    """Sum the ``(buckets, increments)`` from ``count_fn`` for each ``text`` chunk into ``num_buckets`` counters.

    Each task builds a partial count table, and the tables are merged slice by slice across the cluster.
    Only the final table is collected to the driver, and its size doesn't depend on the input.
    """

    def count_partition(batches):
        table = np.zeros((-(-num_buckets // _SLICE_CELLS), _SLICE_CELLS), np.int64)
        for batch in batches:
            for chunk, texts in iter_text_chunks(batch):
                buckets, increments = count_fn(chunk, texts)
                np.add.at(
                    table.ravel(), buckets.astype(np.int64, copy=False), increments
                )
        nonzero_slices = np.flatnonzero(table.any(axis=1))
        yield nonzero_slices, [_pack(table[slice_id]) for slice_id in nonzero_slices]

    def merge_counts(batches):
        totals = {}
        for batch in batches:
            for slice_id, packed in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] = totals.get(slice_id, 0) + _unpack(packed.as_py())
        yield list(totals), [_pack(counts) for counts in totals.values()]

    schema = "slice long, counts binary"
    slices = map_partitions(
        map_partitions(df, count_partition, schema).repartition("slice"),
        merge_counts,
        schema,
    )
    result = np.zeros((-(-num_buckets // _SLICE_CELLS), _SLICE_CELLS), np.int64)
    for row in slices.collect():
        result[row["slice"]] = _unpack(row["counts"])
    return result.ravel()[:num_buckets]


def _pack(counts: np.ndarray) -> bytes:
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // _SLICE_CELLS}").astype(np.int64)
