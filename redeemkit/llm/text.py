"""Vectorised handling of text columns in Arrow batches.

A batch's text column is one UTF-8 byte buffer with row offsets.  The
operators work on that buffer with numpy, a few megabytes at a time, so
memory stays bounded however many rows a batch has; only a single text
longer than the slice makes a slice longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
#: For steps that hold many numbers per byte of text, or share their worker with such steps.
SMALL_SLICE_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` in each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = _offsets(batch.column(column))[1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else _offsets(batch.column(column))[0]
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _offsets(array: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(array.type) else np.int32
    width = np.dtype(kind).itemsize
    return np.frombuffer(array.buffers()[1], kind, len(array) + 1, array.offset * width).astype(np.int64)


def utf8(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the ``len + 1`` row offsets into them; null rows are empty."""
    if array.null_count:
        array = array.fill_null("")
    offsets = _offsets(array)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(array.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def byte_class(matches) -> np.ndarray:
    """Lookup table of the bytes for which ``matches(byte)`` holds."""
    return np.array([bool(matches(b)) for b in range(256)])


@dataclass
class Spans:
    """Start and end of each run of bytes, and the row that holds it."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def runs(inside: np.ndarray, offsets: np.ndarray) -> Spans:
    """Maximal runs of true bytes; a run never crosses a row's border."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if n else inside
    start = np.flatnonzero(inside & (~before | edge[:n]))
    after = np.concatenate((inside[1:], [False])) if n else inside
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Spans(start, end, np.searchsorted(offsets, start, side="right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_tables: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; the longest table so far is kept."""
    table = _tables.get(int(base))
    if table is None or len(table) < n:
        table = np.full(1 << n.bit_length(), base, np.uint64)
        table[0] = 1
        _tables[int(base)] = table = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_MULTIPLIER, len(data)), dtype=np.uint64, out=sums[1:])
    return sums


def every_window_hash(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of the ``size`` bytes from each byte on, without the final scrambling of ``mix``."""
    sums = _sums(data)
    out = sums[size:] - sums[:-size]
    out *= _powers(_INVERSE, len(out))
    return out


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``; equal bytes hash alike wherever they stand."""
    sums = _sums(data)
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start]
               + (end - start).astype(np.uint64))


def window_hashes(values: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive values of one row, and where each window starts."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _MULTIPLIER + values[i:i + n]
    start = np.flatnonzero(rows[:n] == rows[size - 1:])
    return mix(out[start]), start


def per_row(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum of ``values`` for each row."""
    return np.bincount(rows, weights=values, minlength=n_rows).astype(np.int64)
