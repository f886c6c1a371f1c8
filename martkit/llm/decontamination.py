"""Detect benchmark items in documents using MinHash containment search.

Jaccard similarity misses a short item in a long document, but each of the item's smallest hashes
occurs in the document with a probability equal to its containment. Items are partitioned by size, as in
LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), and a partition's upper bound sets its signature
length: a few more hashes than a contained item of that size can be missing. Every contained item
therefore becomes a candidate, and candidates are then verified against all their shingles.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    count,
    expr,
    floor,
    isnotnull,
    least,
    log10,
    log2,
    lower,
    row_number,
    xxhash64,
)

from martkit.llm.arrays import RaggedArray
from martkit.llm.batches import map_batches, iter_text_chunks, to_utf8_bytes
from martkit.llm.staging import settled
from martkit.llm.words import SPLIT_AT_PUNCTUATION, Words, shingles
from martkit.operators.skew import fanout_join, lookup_join
from martkit.runtime.scratch import stage

# Minimum number of signature hashes a candidate must match, unless the item is too short for that.
MIN_HITS = 3

# Maximum size of the Bloom filter sent to executors, in 64-bit words (32 MB).
MAX_FILTER_WORDS = 1 << 22


@settled
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, item_id, containment)`` where a document has at least ``threshold`` of an item's shingles.

    Shingles are ``width`` lowercase words, split on ASCII whitespace and punctuation. An item with
    fewer words must match in full. Null texts and texts without words match nothing. Documents with a null
    id are dropped, and rows that share an id count as one document. Benchmark rows with a duplicate or null
    ``item_id`` are searched separately, and the best match is reported. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must lie in (0, 1] and the width be positive")
    numerator, denominator = (
        Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )

    def get_max_missing(size: Column) -> Column:
        return floor(size * (denominator - numerator) / denominator)

    items = benchmark.select(
        "item_id", xxhash64("text").alias("item"), _lowercase_bytes("text")
    )
    item_shingles = stage(_item_shingles(items.drop("item_id").distinct(), width))
    doc_shingles = stage(_find_candidate_shingles(docs, item_shingles))

    size = col("size")
    partition_bound = F.pow(2, ceil(log2(size))).cast("long")
    signatures = stage(
        _signatures(
            item_shingles, least(size, get_max_missing(partition_bound) + MIN_HITS)
        )
    )
    candidates = stage(
        fanout_join(doc_shingles, signatures, ["shingle"], "inner")
        .groupBy("doc_id", "item", "size", "length")
        .count()
        .filter(col("count") >= col("length") - get_max_missing(size))
        .select("doc_id", "item")
    )
    shingles_to_verify = fanout_join(candidates, item_shingles, ["item"], "inner")
    matches = (
        shingles_to_verify.join(doc_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item", "size")
        .count()
        .filter(col("count") >= size - get_max_missing(size))
    )
    with_item_ids = fanout_join(
        matches,
        items.select("item", "item_id"),
        ["item"],
        "inner",
        skewed_like=candidates,
    )
    return with_item_ids.groupBy("doc_id", "item_id").agg(
        F.max(col("count") / size).alias("containment")
    )


def _lowercase_bytes(name: str) -> Column:
    return to_utf8_bytes(lower(name)).alias("text")


def _item_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct shingle of an item, with the item's ``size`` and the shingle's length in ``words``."""

    def explode_shingles(batch):
        for rows, texts in iter_text_chunks(batch):
            word_hashes = Words(texts, SPLIT_AT_PUNCTUATION).hashes()
            shingle_sets = shingles(word_hashes, width).to_sets()
            item_columns = (
                rows["item"].to_numpy(),
                shingle_sets.sizes,
                np.minimum(word_hashes.sizes, width),
            )
            yield *[
                column[shingle_sets.owners] for column in item_columns
            ], shingle_sets.values.view(np.int64)

    return map_batches(
        items, explode_shingles, "item long, size long, words long, shingle long"
    )


def _signatures(item_shingles: DataFrame, length: Column) -> DataFrame:
    """Select each item's ``length`` smallest hashes. Shingles common to many items rank last, as they match widely."""
    frequencies = item_shingles.groupBy("shingle").agg(
        floor(log10(count("*"))).alias("commonness")
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy("commonness", "shingle")
    )
    ranked = lookup_join(item_shingles, frequencies, ["shingle"]).withColumns(
        {"rank": rank, "length": length}
    )
    return ranked.filter(col("rank") <= col("length")).select(
        "shingle", "item", "size", "length"
    )


def _find_candidate_shingles(docs: DataFrame, item_shingles: DataFrame) -> DataFrame:
    """Return distinct ``(doc_id, shingle)`` rows, Bloom-filtered against the item shingles to reduce the shuffle."""
    counts_by_width = dict(item_shingles.groupBy("words").count().collect())
    bloom_filter = _BloomFilter(item_shingles, sum(counts_by_width.values()))

    def extract_candidates(batch):
        for rows, texts in iter_text_chunks(batch):
            word_hashes = Words(texts, SPLIT_AT_PUNCTUATION).hashes()
            for width in counts_by_width:
                candidates = bloom_filter.passed(shingles(word_hashes, width))
                yield rows["doc_id"].to_numpy()[
                    candidates.owners
                ], candidates.values.view(np.int64)

    texts = docs.select(col("doc_id").cast("long"), _lowercase_bytes("text")).filter(
        isnotnull("doc_id")
    )
    return map_batches(
        texts, extract_candidates, "doc_id long, shingle long"
    ).distinct()


class _BloomFilter:
    """Blocked Bloom filter using four bits of one word per shingle. Exceeding capacity only adds false positives."""

    _SHIFTS = (40, 46, 52, 58)

    def __init__(self, rows: DataFrame, num_shingles: int):
        self._words = np.zeros(
            min(1 << (num_shingles.bit_length() + 2), MAX_FILTER_WORDS), np.uint64
        )
        mask = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))"
            for shift in self._SHIFTS
        )
        word_index = col("shingle").bitwiseAND(len(self._words) - 1).alias("word")
        word_masks = (
            rows.groupBy(word_index).agg(bit_or(expr(mask)).alias("bits")).toArrow()
        )
        self._words[word_masks["word"].to_numpy()] = (
            word_masks["bits"].to_numpy().view(np.uint64)
        )

    def passed(self, hashes: RaggedArray) -> RaggedArray:
        words = self._words[(hashes.values & len(self._words) - 1).view(np.int64)]
        is_match = np.uint64(1)
        for shift in self._SHIFTS:
            is_match = is_match & words >> (hashes.values >> shift & 63)
        return hashes.keep(is_match)
