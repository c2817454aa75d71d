"""Arrow batches cut into parts of bounded size, so that memory doesn't follow the row count."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def give_back() -> None:
    """Returns free memory to the system.  Arrow and C would keep it for the worker's next task, where
    it adds up with that of the tasks beside it."""
    pa.default_memory_pool().release_unused()
    _trim(0)


def parts(values: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive parts of a text or binary array.  A part ends once it holds
    ``most_bytes``; a longer value shares its part with shorter ones before it only.  Memory that a part
    took is given back before the next one."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy(zero_copy_only=False)
    if not len(sizes):
        return
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, stop in zip(edges, edges[1:]):
        yield start, stop - start
        give_back()


def ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its size, one range after the other."""
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def packed_rows(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values``, up to each end, as binary values."""
    offsets = (values.itemsize * np.r_[0, ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets),
                                                          pa.py_buffer(np.ascontiguousarray(values))])
