"""Helpers for processing Arrow batches as flat NumPy arrays.

Variable-length sequences are stored as one ``values`` array and an ``offsets`` array: sequence ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive indices beginning at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return (
        np.concatenate([[0], boundaries, [len(keys)]])
        if len(keys)
        else np.zeros(1, np.int64)
    )


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column, which must not contain nulls."""
    return column.flatten().to_numpy(), counts_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``column``, exceeding that by at most one value."""
    for batch in batches:
        byte_offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(group_offsets(byte_offsets // size)):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key is split across batches. The input must be sorted by the numeric ``key``."""
    pending: list[pa.RecordBatch] = []
    pending_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending_key != keys[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
        pending_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)
