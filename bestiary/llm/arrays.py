"""NumPy utilities for ragged arrays, which store variable-length rows in one flat array."""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two integer arrays element-wise into order-sensitive hashes."""
    return mix_hash(
        left.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
        + right.astype(np.uint64, copy=False)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all keys are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(major, minor)`` index pairs in sorted order, with their counts."""
    pairs = np.sort(major.astype(np.int64, copy=False) << 32 | minor)
    starts, counts = find_runs(pairs)
    pairs = pairs[starts]
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return every index in the union of the intervals. Both inputs must be sorted ascending."""
    starts = np.maximum(starts, np.concatenate([starts[:1], ends[:-1]]))
    return concat_ranges(starts, np.maximum(ends - starts, 0))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def pack(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Encode a ragged array as a binary column, which avoids per-element overhead in Spark."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without nulls into flat values and per-row counts."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


class HashIndex:
    """Lookup index over uniformly distributed 64-bit keys, with duplicates allowed.

    An occupancy table rejects most misses with a single probe.
    """

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        bits = min(len(keys).bit_length() + 7, 26)
        self._shift = 64 - bits
        self._occupied = np.zeros(2**bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value index and key index of every match, ordered by value index."""
        candidates = np.flatnonzero(
            self._occupied[(values >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._keys, values[candidates])
        counts = np.searchsorted(self._keys, values[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[concat_ranges(starts, counts)]
