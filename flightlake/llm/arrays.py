"""Executor-side array utilities. Ragged arrays are stored as flat values plus list lengths."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use roughly ten times as much memory as the input text.
CHUNK_BYTES = 3 * 2**20
_ROW_BYTES = 64

RaggedArray = tuple[np.ndarray, np.ndarray]


def chunks(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``limit`` bytes. An oversized row gets its own."""
    offsets = list_offsets(sizes + _ROW_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with ``chunks`` by the byte size of a column, which must be non-null."""
    for batch in batches:
        for row_slice in chunks(byte_lengths(batch[column]), limit):
            yield batch[row_slice]


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = list_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(values, list_offsets(lengths)[:-1][is_nonempty])
    totals = np.zeros(len(lengths), nonempty_sums.dtype)
    totals[is_nonempty] = nonempty_sums
    return totals


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def append_to_lists(values: np.ndarray, lengths: np.ndarray, item: int) -> RaggedArray:
    """Append ``item`` to every list."""
    return np.insert(values, list_offsets(lengths)[1:], item), lengths + 1


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers uniformly to 64 bits with the bijective SplitMix64 mixing function."""
    bits = values.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each list into one binary value to avoid per-element processing in Spark."""
    offsets = pa.array(list_offsets(lengths) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> RaggedArray:
    """Unpack the output of ``to_binary``. With a byte dtype, strings yield their UTF-8 bytes."""
    lengths = byte_lengths(column) // np.dtype(dtype).itemsize
    # Concatenating copies the data, so the buffer starts at the first value even for a slice.
    data = pa.concat_arrays(getattr(column, "chunks", [column])).buffers()[2]
    return np.frombuffer(data or b"", dtype, lengths.sum()), lengths


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array, which maps to Spark's array type."""
    return pa.ListArray.from_arrays(pa.array(list_offsets(lengths), pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the output of ``to_lists`` into values and lengths, treating null lists as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten(), column.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )
