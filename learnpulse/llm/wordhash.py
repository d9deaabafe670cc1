"""Vectorised word and shingle hashes of whole Arrow string columns.

A word is a run of characters other than ASCII white space.  Hashes are taken
straight from the column's UTF-8 buffer with numpy, so no Python string is
made per word.  Equal words have equal 64-bit hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Bytes hashed at a time; bounds the temporary arrays whatever the length of a text.
SLICE_BYTES = 1 << 17
#: Rows in a batch of ``small_batches``, so that a row number fits 16 bits.
MOST_ROWS = 1 << 15

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    key = int(base)
    table = _powers.get(key)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[key] = table
    return table[:n]


def _slices(space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer at white space into pieces of about SLICE_BYTES."""
    start, n = 0, len(space)
    while start < n:
        end = min(n, start + SLICE_BYTES)
        while end < n and not space[end]:
            step = space[end : end + SLICE_BYTES]
            end += int(step.argmax()) if step.any() else len(step)
        yield start, end
        start = end


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, 64-bit hash) of every word of a byte buffer."""
    space = SPACES[data]
    starts, hashes = [], []
    for lo, hi in _slices(space):
        gap = np.ones(hi - lo + 2, dtype=bool)
        gap[1:-1] = space[lo:hi]
        edge = np.flatnonzero(gap[1:] != gap[:-1])
        first, last = edge[0::2], edge[1::2]
        if not len(first):
            continue
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum((data[lo:hi].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, hi - lo), out=sums[1:])
        value = (sums[last] - sums[first]) * _power_table(_BASE_INVERSE, hi - lo)[first]
        hashes.append(mix(value))
        starts.append(first + lo)
    if not starts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def column_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a string column, and where each row's words begin.

    The second array has one more entry than the column; a null has no words.
    """
    texts = column.fill_null("")
    # One separator after each text keeps words of neighbouring rows apart.
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    starts, hashes = hash_words(np.insert(raw, bounds[1:], 32))
    begins = np.searchsorted(starts, bounds + np.arange(len(texts) + 1))
    return hashes, begins


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Re-cut Arrow batches so that each holds about ``most_bytes`` of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
            end = min(max(end, start + 1), start + MOST_ROWS, len(texts))
            yield batch.slice(start, end - start)
            start = end


def window_hashes(words: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one row, and each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        total = total * _BASE + words[j : j + n]
    ends = np.repeat(begins[1:], np.diff(begins))[:n]
    inside = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(total[inside]), inside
