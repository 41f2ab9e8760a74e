"""Helpers for processing Arrow text arrays within a task, as bounded-size slices or flat NumPy buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working memory scales with these limits, regardless of the session's Arrow batch size.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

SliceMapper = Callable[[Iterator[pa.Array]], Iterable[pa.Array]]


def map_slices(
    column: Column,
    mapper: SliceMapper,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``mapper`` once per task to the slices of a non-null string or binary column (see ``iter_slices``).

    ``mapper`` must yield one result array per slice.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from mapper(
            chunk for batch in batches for chunk in iter_slices(batch, slice_bytes)
        )
        # Release memory because the Python worker outlives the task, either idle or reused by another job.
        pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(map_batches, result_type).asNondeterministic()(column)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices capped at ``max_bytes`` and ``SLICE_ROWS``. An oversized value gets its own slice."""
    start, (_, offsets) = 0, flatten_bytes(values)
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield values[start:stop]
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. The last offset is the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying ``data``. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's run index, where consecutive offsets delimit a run."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
