"""Counts that describe each text's form: words, symbols, letter case and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from arenalytics.llm import word_arrays as wa

#: Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"


def _flags(chars: bytes) -> np.ndarray:
    return wa.separators(chars)


_CLASSES = {
    "n_symbols": _flags(SYMBOLS),
    "n_upper": _flags(bytes(range(65, 91))),
    "n_digits": _flags(b"0123456789"),
    "n_stops": _flags(b".,;:?"),
    "n_exclaims": _flags(b"!"),
    "n_bars": _flags(b"|"),
}
#: Every byte but those that continue a character.
_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def text_stats(texts: pa.Array, at: int, to: int) -> dict[str, np.ndarray]:
    """One array per count for the rows ``at`` to ``to``; a null text counts as empty."""
    words = wa.split_words(texts, at, to)
    _, ends = wa.buffers(texts)
    ends = ends[at : to + 1] - ends[at]

    def per_row(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[ends[1:]] - total[ends[:-1]]

    size = to - at
    stats = {name: per_row(table[words.data]) for name, table in _CLASSES.items()}
    characters = _CHARACTER[words.data]
    white = wa.WHITE_SPACE[words.data]
    stats["n_chars"] = per_row(characters)
    stats["word_chars"] = per_row(characters & ~white)
    stats["n_words"] = np.diff(words.first)
    stats["n_lines"], stats["n_dup_lines"] = _lines(words, ends, size)
    stats["n_repeat_words"] = _repeated_words(words, 3)
    stats["n_distinct"] = np.bincount(words.row[_first_of(words.row, words.hash)], minlength=size)
    return stats


def _first_of(row: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Positions where a key first comes up in its row."""
    order = np.lexsort((key, row))
    return order[wa.runs(row[order], key[order])[:-1]] if len(row) else order


def _lines(words: wa.Words, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and how many of them equal an earlier one of their text."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([ends[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    stop = np.searchsorted(breaks, start)
    stop = np.append(breaks, len(words.data))[stop]
    row = np.searchsorted(ends, start, "right") - 1
    stop = np.minimum(stop, ends[row + 1])
    filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
    start, stop, row = start[filled], stop[filled], row[filled]
    count = np.bincount(row, minlength=size)
    return count, count - np.bincount(row[_first_of(row, wa.span_hashes(words.data, start, stop))], minlength=size)


def _repeated_words(words: wa.Words, size: int) -> np.ndarray:
    """Words inside runs of ``size`` words that their text holds twice or more."""
    start, key = wa.windows(words, size)
    edges = np.zeros(len(words.row) + 1, np.int32)
    if len(start):
        row = words.row[start]
        order = np.lexsort((key, row))
        bounds = wa.runs(row[order], key[order])
        often = start[order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]]
        edges[often] += 1
        edges[often + size] -= 1
    return np.bincount(words.row[np.cumsum(edges)[:-1] > 0], minlength=len(words.first) - 1)
