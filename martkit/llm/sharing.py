"""A prefilter that finds positions with duplicate fingerprints, so later stages can skip the unique ones."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from martkit.llm.arrays import RaggedArray, mix64, run_starts
from martkit.llm.batches import CHUNK_BYTES, map_batches, iter_text_chunks

Fingerprints = Callable[[RaggedArray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_duplicate_fingerprints(
    texts: DataFrame, fingerprint_fn: Fingerprints, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``(doc_id, place)`` for every fingerprint that occurs more than once in ``texts``.

    ``fingerprint_fn`` returns each fingerprint's row index, position within the row and 64-bit key.
    """

    def extract_entries(batch):
        entries = []
        for chunk, data in iter_text_chunks(batch, chunk_bytes):
            row_indices, positions, keys = fingerprint_fn(data)
            entries.append((chunk["doc_id"].to_numpy()[row_indices], positions, keys))
        return map(np.concatenate, zip(*entries))

    return find_duplicate_entries(texts, ["doc_id", "text"], extract_entries).toDF(
        "doc_id", "place"
    )


def find_duplicate_entries(
    df: DataFrame,
    sort_cols: list[str],
    extract_entries: Callable[[pa.RecordBatch], Iterable],
) -> DataFrame:
    """Return ``(id, place)`` for entries with a duplicate key. ``extract_entries`` gives ids, positions and keys.

    A key repeated within a batch is already a known duplicate, so one row keeps the key and the rest are
    salted to avoid skew: even a hot key sends its task only one row per batch. Sorting by ``sort_cols``
    keeps batches deterministic across task retries.
    """

    def flag_and_salt_duplicates(batch):
        ids, positions, keys = extract_entries(batch)
        key_order = np.argsort(keys)
        matches_previous = ~run_starts(keys[key_order])
        is_duplicate = np.empty(len(keys), bool)
        is_duplicate[key_order] = matches_previous | np.roll(matches_previous, -1)
        salt_indices = key_order[matches_previous]
        keys[salt_indices] = mix64(keys[salt_indices] + salt_indices.astype(np.uint64))
        yield keys.view(np.int64), ids, positions, is_duplicate

    flagged_df = map_batches(
        df.sortWithinPartitions(*sort_cols),
        flag_and_salt_duplicates,
        "key long, id long, place long, shared boolean",
    )
    counted_df = flagged_df.withColumn(
        "holders", count("*").over(Window.partitionBy("key"))
    )
    return counted_df.filter(col("shared") | (col("holders") > 1)).select("id", "place")
