"""Words and word windows of whole Arrow string columns, as numpy arrays.

A column's texts lie end to end in one byte buffer, so separators, word bounds and hashes are found
for thousands of documents at once, with no Python loop over words. Hashes are 64-bit polynomial sums
over prefix totals; equal word sequences always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled alone.
SLICE_BYTES = 1_000_000
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


class Words(NamedTuple):
    """Words of some texts: byte bounds in ``data``, 64-bit hash, and the row each belongs to."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray  # per row, and one past the last: index of its first word


def separators(pattern_bytes: bytes) -> np.ndarray:
    """A table of 256 flags, true for the bytes that separate words."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern_bytes, np.uint8)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = separators(b"\x20\x09\x0a\x0b\x0c\x0d")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64 for all i below ``size``."""

    def run(b: int) -> np.ndarray:
        steps = np.full(size, b, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return run(base), run(pow(base, -1, 1 << 64))


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers for at least ``size`` positions, kept for the next call."""
    return _powers(base, 1 << max(20, int(size).bit_length()))


def _span_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every span, whatever its position."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[end] - total[start]) * down[start]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes between each start and end."""
    return mix(_span_sums(_BYTE_VALUES[data], start, end, _BYTE_BASE))


def release_memory() -> None:
    """Give freed memory back to the machine: idle workers stay alive and shouldn't hold what others need."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``limit`` bytes each."""
    _, ends = buffers(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield at, to
        at = to
    release_memory()


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte buffer of a string column and the bounds of its texts; a null is an empty text."""
    if pa.types.is_string(texts.type) or pa.types.is_binary(texts.type):
        width = np.int32
    else:
        width = np.int64
    if texts.null_count:
        texts = texts.fill_null("" if "string" in str(texts.type) else b"")
    _, bounds, data = texts.buffers()
    ends = np.frombuffer(bounds, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), ends


def split_words(texts: pa.Array, at: int, to: int, separator: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Words of rows ``at`` to ``to``; ``lower`` folds the letters A to Z first."""
    data, ends = buffers(texts)
    ends = ends[at : to + 1]
    data, ends = data[ends[0] : ends[-1]], ends - ends[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = np.unique(ends)
    cut = cut[inside[cut] & inside[cut + 1]]  # a word at a text's end meets one at the next text's start
    begins[cut] = stops[cut] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    first = np.searchsorted(start, ends)
    row = np.repeat(np.arange(to - at), np.diff(first))
    return Words(data, start, end, span_hashes(data, start, end), row, first)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies within one text."""
    n = len(words.row) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.flatnonzero(words.row[:n] == words.row[size - 1 :])
    return start, mix(_span_sums(words.hash, start, start + size, _WORD_BASE) + np.uint64(size))


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The text of each row: its words flagged in ``keep``, joined by one space."""
    kept = np.flatnonzero(keep)
    row = words.row[kept]
    spaced = words.end[kept[:-1]][row[:-1] == row[1:]] if len(kept) else kept
    edges = np.zeros(len(words.data) + 1, np.int32)
    edges[words.start[kept]] += 1
    edges[words.end[kept]] -= 1
    inside = np.cumsum(edges, dtype=np.int32)[:-1].astype(bool)
    data = words.data.copy()
    inside[spaced], data[spaced] = True, 32
    sizes = np.zeros(len(words.first), np.int64)
    lengths = np.bincount(row, words.end[kept] - words.start[kept], len(sizes) - 1).astype(np.int64)
    gaps = np.bincount(row, minlength=len(sizes) - 1)
    np.cumsum(lengths + np.maximum(gaps - 1, 0), out=sizes[1:])
    return pa.LargeStringArray.from_buffers(
        len(sizes) - 1, pa.py_buffer(sizes), pa.py_buffer(data[inside])
    ).cast(pa.string())


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose cells are the bytes of ``values`` between successive ``bounds``."""
    ends = (bounds * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))]
    )


def unpacked(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All values of a packed column, end to end."""
    chunks = cells.chunks if isinstance(cells, pa.ChunkedArray) else [cells]
    parts = []
    for chunk in chunks:
        data, ends = buffers(chunk)
        parts.append(data[ends[0] : ends[-1]])
    return np.frombuffer(np.concatenate(parts).tobytes(), dtype) if parts else np.zeros(0, dtype)


def runs(*keys: np.ndarray) -> np.ndarray:
    """Bounds of the stretches in which all ``keys`` stay equal: each first index, then the length."""
    n = len(keys[0])
    change = np.zeros(n + 1, bool)
    change[[0, n]] = True
    for key in keys:
        change[1:n] |= key[1:] != key[:-1]
    return np.flatnonzero(change)
