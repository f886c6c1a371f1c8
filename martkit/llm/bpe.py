"""Byte-level BPE encoding and decoding as shuffle-free column functions.

Text is pre-tokenized into pieces with a regex. Within each piece, the lowest-ranked adjacent token pair
is merged, leftmost first, until no mergeable pair remains. A segment tree over the piece's byte positions
stores ``(rank of the pair that starts here, position)``, so its root gives the next merge. Each merge
updates three leaves: the merged token, the removed right token and the nearest remaining token to the left.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array_compact, make_valid_utf8

from martkit.llm.arrays import RaggedArray, concat_ranges
from martkit.llm.batches import map_values, to_utf8_bytes

# The pre-tokenization pattern used to build the published rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16.0. tiktoken treats them as symbols, like any unassigned character.
_NEWER_UNICODE_ALPHANUMERICS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _NEWER_UNICODE_ALPHANUMERICS) + "]"
)
_NONCHARACTER = "\uffff"

# Large enough that most pieces in a chunk are duplicates; each distinct piece is merged only once.
_CHUNK_BYTES = 3 << 20

# Size buckets for short pieces. Each bucket is merged in vectorized form, using equal-width segment trees.
_FOREST_WIDTHS = (2, 4, 8, 16, 32, 64, 128)

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = 1 << 62
_TOMBSTONE = -1


class Tokenizer:
    """A BPE tokenizer over a vocabulary of ranked byte strings. Special tokens are treated as ordinary text.

    Each method works row by row on whole texts, so extra columns, duplicate rows and empty tables need no
    special handling. A null text or id list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    The pattern's letter and digit classes follow Unicode 16.0, as in tiktoken.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        self._pattern = regex.compile(pattern)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = {
            ranks[token[:split_pos]] << _POSITION_BITS | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pairs = pd.Index(list(pairs), dtype=np.int64)
        self._pair_ranks = np.array(
            [*(rank << _POSITION_BITS for rank in pairs.values()), _NO_PAIR], np.int64
        )

    @classmethod
    def from_rank_file(
        cls, file_name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        fields = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in fields}, pattern
        )

    def encode(self, text: Column | str, verify: bool = False) -> Column:
        """Encode text as token ids. With ``verify``, raise an error if they don't decode back to the text."""

        def encode_chunk(texts: RaggedArray) -> pa.Array:
            ids = self._encode(texts)
            if verify and self._decode(ids).to_binary() != texts.to_binary():
                raise ValueError(
                    "token ids don't decode to their text; the split pattern must match all of it"
                )
            return ids.to_lists()

        return map_values(
            to_utf8_bytes(make_valid_utf8(text)),
            encode_chunk,
            "array<int>",
            _CHUNK_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Null ids are skipped, and unknown ids raise an error."""
        return map_values(
            array_compact(ids), lambda chunk: self._decode(chunk).to_binary(), "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning ``packed`` (little-endian 32-bit ids) and ``decoded`` bytes."""

        def round_trip_chunk(texts: RaggedArray) -> pa.Array:
            ids = self._encode(texts)
            packed = ids.with_values(ids.values.astype("<u4")).to_binary()
            return pa.StructArray.from_arrays(
                [packed, self._decode(ids).to_binary()], ["packed", "decoded"]
            )

        return map_values(
            to_utf8_bytes(make_valid_utf8(text)),
            round_trip_chunk,
            "struct<packed: binary, decoded: binary>",
            _CHUNK_BYTES,
        )

    def _encode(self, texts: RaggedArray) -> RaggedArray:
        piece_arrays = [
            pa.array(pieces, pa.string())
            for pieces in self._split(texts.to_binary().view(pa.string()))
        ]
        pieces = pa.concat_arrays(piece_arrays).cast(pa.binary()).dictionary_encode()
        piece_indices = RaggedArray.of_sizes(
            pieces.indices.to_numpy(), [len(array) for array in piece_arrays]
        )
        ids = self._encode_pieces(pieces.dictionary).take(piece_indices.values)
        return RaggedArray(ids.values, ids.offsets[piece_indices.offsets])

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield each text's pattern matches, treating letters and digits added after Unicode 16.0 as unassigned."""
        for text, has_newer_chars in zip(
            texts, pc.match_substring_regex(texts, _NEWER_UNICODE_PATTERN).to_pylist()
        ):
            original_text = text.as_py()
            if has_newer_chars:
                masked_text = pc.replace_substring_regex(
                    text, _NEWER_UNICODE_PATTERN, _NONCHARACTER
                ).as_py()
                yield [
                    original_text[match.start() : match.end()]
                    for match in self._pattern.finditer(masked_text)
                ]
            else:
                yield self._pattern.findall(original_text)

    def _decode(self, ids: RaggedArray) -> RaggedArray:
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        token_bytes = RaggedArray.from_arrow(tokens)
        return RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])

    def _encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        piece_bytes = RaggedArray.from_arrow(pieces)
        ids = self._byte_ids[piece_bytes.values]
        starts = piece_bytes.starts
        sizes = piece_bytes.sizes

        # A piece found in the vocabulary becomes a single token, even if merging would not produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        pending = vocab_ids < 0
        ids[concat_ranges(starts[~pending], sizes[~pending])] = _TOMBSTONE
        ids[starts[~pending]] = vocab_ids[~pending]

        for width in _FOREST_WIDTHS:
            in_bucket = pending & (sizes <= width)
            pending &= ~in_bucket
            positions = concat_ranges(starts[in_bucket], sizes[in_bucket])
            ids[positions] = self._merge_forest(ids[positions], sizes[in_bucket], width)
        for start, size in zip(starts[pending], sizes[pending]):
            ids[start : start + size] = self._merge_long(ids[start : start + size])
        return piece_bytes.with_values(ids).keep(ids != _TOMBSTONE)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each id pair's rank, shifted left to leave room for a position, or ``_NO_PAIR`` if it has none."""
        keys = left.astype(np.int64) << _POSITION_BITS | right
        return self._pair_ranks[self._pairs.get_indexer(keys.ravel())].reshape(
            keys.shape
        )

    def _merge_forest(
        self, byte_ids: np.ndarray, sizes: np.ndarray, width: int
    ) -> np.ndarray:
        """Run vectorized BPE merges on short pieces. Each iteration applies one merge to every unfinished piece."""
        # The extra column is a sentinel with no token, used as the neighbour at both ends.
        positions = np.arange(width + 1)
        has_token = positions < sizes[:, None]
        ids = np.full(has_token.shape, _TOMBSTONE, np.int32)
        ids[has_token] = byte_ids
        prev_pos, next_pos = (
            np.tile((positions + step).astype(np.int16), (len(ids), 1))
            for step in (-1, 1)
        )

        trees = np.empty((len(ids), 2 * width), np.int64)
        trees[:, width:] = self._ranks(ids[:, :-1], ids[:, 1:]) | positions[:-1]
        level = width
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes = trees.ravel()

        def update_trees(piece_indices: np.ndarray, position: np.ndarray, rank) -> None:
            base = piece_indices * 2 * width
            node = position + width
            min_key = rank | position.astype(np.int64)
            for _ in range(width.bit_length() - 1):
                nodes[base + node] = min_key
                min_key = np.minimum(min_key, nodes[base + (node ^ 1)])
                node = node >> 1
            nodes[base + 1] = min_key

        active = np.flatnonzero(trees[:, 1] < _NO_PAIR)
        while len(active):
            roots = trees[active, 1]
            merged_ids = roots >> _POSITION_BITS
            merge_pos = roots & _POSITION_MASK
            left_pos = prev_pos[active, merge_pos]
            removed_pos = next_pos[active, merge_pos]
            right_pos = next_pos[active, removed_pos]
            ids[active, merge_pos], ids[active, removed_pos] = merged_ids, _TOMBSTONE
            next_pos[active, merge_pos], prev_pos[active, right_pos] = (
                right_pos,
                merge_pos,
            )
            update_trees(active, removed_pos, _NO_PAIR)
            update_trees(
                active, merge_pos, self._ranks(merged_ids, ids[active, right_pos])
            )
            has_left = left_pos >= 0
            update_trees(
                active[has_left],
                left_pos[has_left],
                self._ranks(ids[active, left_pos][has_left], merged_ids[has_left]),
            )
            active = active[trees[active, 1] < _NO_PAIR]
        return ids[has_token]

    def _merge_long(self, byte_ids: np.ndarray) -> list[int]:
        """Run BPE merges on a single piece of any length in O(n log n), using its own segment tree."""
        size = len(byte_ids)
        ids = [*byte_ids.tolist(), _TOMBSTONE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        leaves = self._ranks(byte_ids[:-1], byte_ids[1:]) | np.arange(size - 1)
        tree = [_NO_PAIR] * size + leaves.tolist() + [_NO_PAIR]
        for node in reversed(range(1, size)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update_tree(position: int) -> None:
            pair = ids[position] << _POSITION_BITS | ids[next_pos[position]]
            rank = (
                int(self._pair_ranks[self._pairs.get_loc(pair)])
                if pair in self._pairs
                else _NO_PAIR
            )
            node, min_key = position + size, rank | position
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node = node >> 1

        while tree[1] < _NO_PAIR:
            merge_pos = tree[1] & _POSITION_MASK
            removed_pos = next_pos[merge_pos]
            ids[merge_pos], ids[removed_pos] = tree[1] >> _POSITION_BITS, _TOMBSTONE
            next_pos[merge_pos], prev_pos[next_pos[removed_pos]] = (
                next_pos[removed_pos],
                merge_pos,
            )
            for position in (removed_pos, merge_pos, prev_pos[merge_pos]):
                if position >= 0:
                    update_tree(position)
        return ids[:-1]
