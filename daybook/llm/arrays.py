"""NumPy helpers for ragged arrays, stored as flat values and row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive integers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(sorted_values))


def normalized_histograms(
    values: np.ndarray, lengths: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the relative frequencies of the values 0 to ``num_bins - 1`` in each ragged row."""
    flat_bins = np.repeat(np.arange(len(lengths)) * num_bins, lengths)
    flat_bins += values
    counts = np.bincount(flat_bins, minlength=len(lengths) * num_bins).reshape(
        -1, num_bins
    )
    return counts / np.maximum(lengths, 1)[:, None]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. Oversized rows get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from flat bytes and row offsets, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode ragged unsigned integers as LEB128 varints, with one binary value per row."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    return to_binary_array(data, starts[offsets]).cast(pa.binary())


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into flat values and row offsets."""
    data, offsets = flatten_bytes(encoded)
    ends = np.flatnonzero(data <= 0x7F)
    values = data[ends].astype(np.uint64)
    widths = np.diff(ends, prepend=-1)
    for i in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > i)
        values[pending] = values[pending] << 7 | data[ends[pending] - i] & 0x7F
    return values, np.searchsorted(ends, offsets)


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


class SortedHashIndex:
    """An index of sorted, unique 64-bit hashes. A bit-prefix table avoids most binary searches."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        prefix_bits = min(len(keys).bit_length() + 4, 22)
        self._shift = 64 - prefix_bits
        starts, _ = runs(keys >> self._shift)
        self._directory = np.full(1 << prefix_bits, -1, np.int32)
        self._directory[keys[starts] >> self._shift] = starts

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and of their corresponding keys."""
        positions = self._directory[(probes >> self._shift).view(np.int64)]
        candidates = np.flatnonzero(positions >= 0)
        targets = probes[candidates]
        positions = positions[candidates].astype(np.int64)
        unresolved = np.flatnonzero(self.keys[positions] < targets)
        positions[unresolved] = np.searchsorted(self.keys[:-1], targets[unresolved])
        matches = np.flatnonzero(self.keys[positions] == targets)
        return candidates[matches], positions[matches]
