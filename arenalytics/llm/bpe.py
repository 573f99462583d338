"""Byte-pair encoding with a tokenizer file's own vocabulary, and decoding back.

A word's parts and the merge ranks of neighbouring parts lie in one row of an array each. The lowest rank
is found by a scan, the boundary there is deleted, and the ranks on either side are looked up again. All new
words of a slice of text go through these steps together. Scanning beats a priority queue for words as short
as those of text; longer strings use a queue and get the same parts.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm import word_arrays as wa

#: Bytes up to which a word's ranks are scanned.
SHORT_WORD = 64
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Rows decoded at once.
ROWS = 500


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The JSON text of a tokenizer file, from any store that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of each whole text, as array<int>.

    ``tokenizer`` is the JSON text of a word-level BPE file: NFC, lower case, a split pattern, byte symbols
    and an end-of-word suffix. Special tokens that a text spells out get their own id; none are added. A null
    or empty text has no ids. An older column named ``ids`` is replaced; all others stay as they are.
    """
    rest = docs.withColumn(ids, F.lit(None).cast("array<int>"))
    names = [c for c in docs.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for at, to in wa.slices(batch[text]):
                part = batch.slice(at, to - at)
                cells = encoder.encode([t or "" for t in part[text].to_pylist()])
                ends = np.cumsum([0, *map(len, cells)], dtype=np.int64) // 4
                values = pa.array(np.frombuffer(b"".join(cells), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), lists], names=[*names, ids])
        del encoder  # idle workers shouldn't hold memory that other work needs
        wa.release_memory()

    return docs.select(*names).mapInArrow(run, rest.select(*names, ids).schema)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``text``: the tokens of ``ids``, special ones too, joined by a space.

    The file defines no decoder, so tokens keep their end-of-word suffix and byte symbols; ``plain_text``
    turns them into words. Null ids give an empty text.
    """
    schema = encoded.withColumn(text, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: t for t, i in _parsed(tokenizer)[0].items()}
        for whole in batches:
            yield from map(partial(one, tokens), (whole.slice(at, ROWS) for at in range(0, len(whole), ROWS)))
        wa.release_memory()

    def one(tokens: dict[int, str], batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = batch[ids].fill_null([]) if batch[ids].null_count else batch[ids]
        ends = cells.offsets.to_numpy().tolist()
        values = cells.values.to_numpy(zero_copy_only=False)
        out = [" ".join(map(tokens.__getitem__, values[a:b].tolist())) for a, b in zip(ends, ends[1:])]
        columns = {c: batch[c] for c in batch.schema.names} | {text: pa.array(out, pa.string())}
        return pa.RecordBatch.from_arrays([columns[c] for c in schema.names], names=schema.names)

    return encoded.mapInArrow(run, schema)


def plain_text(decoded: Column) -> Column:
    """Words of a decoded text whose letters are ASCII: parts joined, one space after each word."""
    return F.trim(F.replace(F.replace(decoded, F.lit(" "), F.lit("")), F.lit("</w>"), F.lit(" ")))


class Encoder:
    """Vocabulary, merges and split pattern of one tokenizer file."""

    def __init__(self, tokenizer: str):
        vocabulary, self.merges, split, self.special = _parsed(tokenizer)
        self.split = split.findall
        self.special_ids = {t: np.int32(i).tobytes() for t, i in vocabulary.items() if self.special.fullmatch(t)}
        self.tokens = {i: t for t, i in vocabulary.items()}
        self.inner = np.array([vocabulary[s] for s in byte_symbols()], np.int64)
        self.final = np.array([vocabulary[s + "</w>"] for s in byte_symbols()], np.int64)
        pairs = np.array(list(self.merges), np.int64).reshape(-1, 2)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.pair_rank = np.argsort(keys)
        self.pair_keys = keys[self.pair_rank]
        self.merged = np.array([m for _, m in self.merges.values()], np.int64)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        if len(self.words) > REMEMBERED_WORDS:  # before looking up which words are new
            for word in list(self.words)[: len(self.words) // 2]:
                del self.words[word]
        parts = [self._parts(t) for t in texts]
        self._learn({w for words in parts for w in words} - self.words.keys() - self.special_ids.keys())
        known = self.words | self.special_ids if any("<|" in t for t in texts) else self.words
        return [b"".join(map(known.__getitem__, words)) for words in parts]

    def _parts(self, text: str) -> list[str]:
        if "<|" in text and self.special.search(text):
            pieces = self.special.split(text)
            return [w for i, p in enumerate(pieces) for w in ([p] if i % 2 else self._parts(p))]
        if not text.isascii():
            # A capital sigma has one lower case here, wherever it stands.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.split(text.lower())

    def _learn(self, words: set[str]) -> None:
        """Encode new words, those of like length together."""
        symbols = sorted((w.encode(), w) for w in words)
        symbols.sort(key=lambda x: len(x[0]))
        lengths = np.array([len(s) for s, _ in symbols], np.int64)
        at = 0
        while at < len(symbols) and lengths[at] <= SHORT_WORD:
            to = int(np.searchsorted(lengths, max(8, lengths[at] * 5 // 4), "right"))
            found = self._merge_short(b"".join(s for s, _ in symbols[at:to]), lengths[at:to])
            self.words.update(zip((w for _, w in symbols[at:to]), found))
            at = to
        for symbol, word in symbols[at:]:
            ids = self.inner[np.frombuffer(symbol, np.uint8)].tolist()
            ids[-1] = int(self.final[symbol[-1]])
            self.words[word] = np.array(merge_long(ids, self.merges), np.int32).tobytes()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_rank[at], _NONE)

    def _merge_short(self, symbols: bytes, lengths: np.ndarray) -> list[bytes]:
        """One row of parts and one of neighbours' ranks per word; each step merges one pair in every row."""
        data, ends = np.frombuffer(symbols, np.uint8), np.cumsum(lengths)
        word, width = np.arange(len(lengths)), int(lengths.max())
        parts = np.full((len(lengths), width + 1), -1, np.int64)  # the last column is never a part
        parts[:, :-1][np.arange(width) < lengths[:, None]] = self.inner[data]
        parts[word, lengths - 1] = self.final[data[ends - 1]]
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        out = np.full((len(lengths), width), -1, np.int32)
        while len(word):
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(word)), at]
            done = lowest == _NONE
            out[word[done], : parts.shape[1] - 1] = parts[done, :-1]
            word, parts, ranks, at, lowest = (x[~done] for x in (word, parts, ranks, at, lowest))
            row = np.arange(len(word))
            parts[row, at] = self.merged[lowest]
            parts = _without(parts, at + 1)
            ranks = _without(ranks, at)
            inner = at < ranks.shape[1]
            ranks[row[inner], at[inner]] = self._ranks(parts[row[inner], at[inner]], parts[row[inner], at[inner] + 1])
            inner = at > 0
            ranks[row[inner], at[inner] - 1] = self._ranks(parts[row[inner], at[inner] - 1], parts[row[inner], at[inner]])
        flat, ends = out[out >= 0].tobytes(), (4 * np.cumsum((out >= 0).sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


_NONE = 1 << 40


def _without(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``rows`` less one cell of each."""
    keep = np.ones(rows.shape, bool)
    keep[np.arange(len(rows)), at] = False
    return rows[keep].reshape(len(rows), rows.shape[1] - 1)


def merge_long(parts: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge one long word's parts by a queue, in time that grows little faster than the word."""
    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    found = ((merges.get((parts[i], parts[i + 1])), i) for i in range(n - 1))
    queue = [(m[0], i, m[1], parts[i], parts[i + 1]) for m, i in found if m]
    heapq.heapify(queue)

    def push(i: int, j: int) -> None:
        if i >= 0 and j < n and (m := merges.get((parts[i], parts[j]))):
            heapq.heappush(queue, (m[0], i, m[1], parts[i], parts[j]))

    while queue:
        _, i, merged, left, right = heapq.heappop(queue)
        j = after[i]
        if parts[i] != left or j >= n or parts[j] != right:
            continue
        parts[i], parts[j], after[i] = merged, -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        push(before[i], i)
        push(i, after[i])
    return [p for p in parts if p >= 0]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _parsed(tokenizer: str):
    file = json.loads(tokenizer)
    vocabulary = file["model"]["vocab"]
    merges = {}
    for rank, pair in enumerate(file["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    pattern = next(p["pattern"]["Regex"] for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return (
        vocabulary | special,
        merges,
        regex.compile(pattern),
        regex.compile("(" + "|".join(map(regex.escape, special)) + ")"),
    )
