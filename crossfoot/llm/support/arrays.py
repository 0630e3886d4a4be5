"""Vectorized helpers for use within a task, and conversions between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Process texts in small slices so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Null text counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-list offsets. A null list counts as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(lengths)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array. Inverse of ``lists_to_matrix``."""
    return unflatten_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers without decoding."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def from_blobs(
    blobs: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary blobs into typed values and segment offsets. Inverse of ``to_blobs``."""
    data, offsets = flatten_texts(blobs.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def iter_slices(texts: pa.Array, max_rows: int = SLICE_ROWS) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES``. A longer text gets its own slice, unsplit."""
    _, offsets = flatten_texts(texts)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(offsets.searchsorted(offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_text_batches(
    func: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to slices of ``columns`` in an Arrow UDF. The text column must come first."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for chunk in iter_slices(arrays[0]):
                yield func(*(array[chunk] for array in arrays))

    # Marked non-deterministic only to stop a filter on the result from re-evaluating the UDF.
    return arrow_udf(map_slices, result_type).asNondeterministic()(struct(*columns))
