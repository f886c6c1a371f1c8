"""Ragged arrays backed by flat NumPy arrays, and vectorized hash functions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# The increment and multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN = 32


class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, prefix_sums(sizes))

    @classmethod
    def from_arrow(cls, column: pa.Array) -> RaggedArray:
        """Return a view of a list column, or of the bytes of a binary or string column. Nulls become empty rows."""
        if isinstance(column, pa.ListArray | pa.LargeListArray):
            sizes = column.value_lengths().fill_null(0).to_numpy()
            return cls.of_sizes(column.flatten().to_numpy(zero_copy_only=False), sizes)
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Return a ragged array with one row per span of the flat values."""
        return RaggedArray.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        return self.cut(self.starts[row_indices], self.sizes[row_indices])

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def reduce(self, ufunc: np.ufunc, fill_value=0) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning ``fill_value`` for empty rows."""
        result = np.full(
            (len(self), *self.values.shape[1:]), fill_value, self.values.dtype
        )
        non_empty = self.sizes > 0
        result[non_empty] = ufunc.reduceat(self.values, self.starts[non_empty])
        return result

    def to_sets(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = run_starts(sorted_rows.values)
        is_first[self.starts[self.sizes > 0]] = True
        return sorted_rows.keep(is_first)

    def to_lists(self) -> pa.Array:
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def prefix_sums(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``sizes`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = prefix_sums(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any of ``keys`` changes value."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def find_nonzero_runs(labels: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the flat start offsets and lengths of the maximal runs of equal non-zero labels in each row."""
    continues_run = np.zeros(len(labels.values) + 1, bool)
    np.equal(labels.values[1:], labels.values[:-1], out=continues_run[1:-1])
    continues_run[labels.offsets] = False
    is_nonzero = labels.values.astype(bool, copy=False)
    starts = np.flatnonzero(is_nonzero > continues_run[:-1])
    last_indices = np.flatnonzero(is_nonzero > continues_run[1:])
    return (
        RaggedArray(starts, np.searchsorted(starts, labels.offsets)),
        last_indices + 1 - starts,
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning each value's code and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def build_struct_list_array(offsets: np.ndarray, **fields) -> pa.Array:
    """Build an Arrow list-of-structs array from flat field arrays and row offsets."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    blocks = sliding_uint64(data)
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes
