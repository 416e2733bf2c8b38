"""Helpers for processing Arrow batches as flat NumPy arrays in bounded-size chunks."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_with_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened contents and zero-based offsets of a string or list array."""
    if pa.types.is_nested(values.type):
        content = values.values.to_numpy(zero_copy_only=False)
        offsets = values.offsets.to_numpy()
    else:
        values = values.cast(pa.large_binary())
        _, offset_buffer, data_buffer = values.buffers()
        content = np.frombuffer(data_buffer or b"", np.uint8)
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
    return content[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def to_list_array(content: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat contents and offsets, reversing :func:`flatten_with_offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), content)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, with the total size as the final entry."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` elements; an oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split a string or list array into chunks using :func:`chunk_slices`."""
    return (
        values[row_slice]
        for row_slice in chunk_slices(flatten_with_offsets(values)[1], limit)
    )


def suffix_prefixes(text: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-padded view of the first ``width`` bytes of every suffix of ``text``."""
    padded = np.concatenate([text, np.zeros(width, np.uint8)])
    return np.ndarray(len(text), f"S{width}", padded, strides=1)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return group offsets for consecutive rows with equal ``keys``, which must be non-null."""
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            False
        )
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so no group is split, yielding (batch, group offsets)."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        offsets = group_offsets(combined, keys)
        if len(offsets) > 2:
            yield combined[: offsets[-2]], offsets[:-1]
        pending = [combined[offsets[-2] :]]
    for last_group in pending:
        yield last_group, np.array([0, len(last_group)])
