"""Ragged array utilities: variable-length sequences stored in one flat array for vectorized NumPy operations."""

import numpy as np
import pyarrow as pa

SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans by row and start, and merge overlapping or adjacent spans within each row."""
    row_offsets = row_indices.astype(np.int64) << 32
    order = np.argsort(row_offsets + starts)
    sorted_starts = (row_offsets + starts)[order]
    running_max_ends = np.maximum.accumulate((row_offsets + ends)[order])
    is_first = np.ones(len(order), bool)
    is_first[1:] = sorted_starts[1:] > running_max_ends[:-1]
    first_indices = order[is_first]
    return (
        row_indices[first_indices],
        starts[first_indices],
        running_max_ends[np.roll(is_first, -1)] - row_offsets[first_indices],
    )


def as_binary(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one value per byte sequence, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def as_lists(row_indices: np.ndarray, values: pa.Array, row_count: int) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=row_count)), values
    )


def as_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build a ``SPANS_SCHEMA`` column from spans sorted by row."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return as_lists(row_indices, spans, row_count)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def from_span_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a ``SPANS_SCHEMA`` column into row indices, starts and ends."""
    starts, ends = lists.flatten().flatten()
    return owners(list_lengths(lists)), starts.to_numpy(), ends.to_numpy()
