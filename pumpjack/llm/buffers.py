"""Task-side helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# Fixed per-row overhead, so that chunks of very small rows are also bounded.
ROW_BYTES = 256


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes, and the row offsets. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and row offsets. This is the inverse of `text_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def chunk_slices(sizes: np.ndarray, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows, each holding at most `max_bytes` plus one row. Rows are never split."""
    chunk_ids = lengths_to_offsets(sizes + ROW_BYTES)[:-1] // max_bytes
    boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(sizes)]))


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at their peak usage."""
    gc.collect()
    # The system pool is the C allocator, which NumPy and Python allocate from.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def group_offsets(*keys: pa.Array) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys. Requires at least one row and no null keys."""
    changes = [
        pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False) for key in keys
    ]
    return np.concatenate(
        [[0], np.flatnonzero(np.any(changes, axis=0)) + 1, [len(keys[0])]]
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no run of equal keys spans two batches. Runs must be bounded in size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_run_start = group_offsets(combined[key])[-2]
        if last_run_start:
            yield combined[:last_run_start]
        pending = [combined[last_run_start:]]
    yield from pending
