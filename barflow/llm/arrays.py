"""Ragged arrays and hashing for the numpy code inside tasks.

A ragged array is a flat array of values plus `offsets`, where row i is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one (the SplitMix64 step)."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """For each value, the row that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges start, start + 1, ... of the given lengths, one after the other."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_rows(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of the rows with these numbers."""
    lengths = offsets[rows + 1] - offsets[rows]
    return values[ranges(offsets[rows], lengths)], offsets_of(lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row, 0 for an empty one. Booleans are counted."""
    kind = np.int64 if values.dtype.kind in "bi" else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), kind)
    filled = offsets[1:] > offsets[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return sums


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parts(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow list column. A null list is empty."""
    lists = contiguous(lists)
    return to_numpy(lists.flatten()), offsets_of(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as an Arrow column that holds each row's bytes."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(values)]
    )


def binary_parts(
    column: pa.Array | pa.ChunkedArray, kind: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, read as values of `kind`, and their offsets."""
    column = contiguous(column).cast(pa.large_binary())
    _, bounds, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, kind), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind)
    return values, (offsets - offsets[0]) // values.itemsize


def contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column in one piece."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The column as a numpy array, copied where its layout requires that."""
    return column.to_numpy(zero_copy_only=False)


def hash_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of integers, which depends on their order and is the same on every machine."""
    return splitmix64(row_sums(_hash_with_position(values, offsets), offsets))


def hash_prefixes(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """`hash_rows` of the first `lengths` values of these rows."""
    sums = np.cumulative_sum(_hash_with_position(values, offsets), include_initial=True)
    return splitmix64(sums[offsets[rows] + lengths] - sums[offsets[rows]])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return hash_rows(*binary_parts(strings))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` consecutive hashes, by the place where it starts."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return splitmix64(combined)


def find_sorted_indices(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in a sorted array of distinct values, or -1."""
    if not len(ordered):
        return np.full(wanted.shape, -1)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[places] == wanted, places, -1)


def _hash_with_position(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each value together with its place in its row."""
    places = ranges(np.ones(len(offsets) - 1, np.int64), np.diff(offsets)).view(
        np.uint64
    )
    places *= _GOLDEN_GAMMA
    places += values.astype(np.uint64, copy=False)
    return splitmix64(places)
