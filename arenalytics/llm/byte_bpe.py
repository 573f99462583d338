"""Byte-level byte-pair encoding in which each different word of the whole corpus is encoded once.

Texts are split into words. A block of texts keeps the places of its words as numbers and sends each different word out
once. Equal words of all blocks meet by hash and are encoded together; their ids go back to the blocks that sent
them, where the numbers are replaced by ids in their order. Decoding looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from arenalytics.llm import word_arrays as wa
from arenalytics.llm.bpe import merge_long

#: Bytes of text in a block; a longer single text is one of its own.
BLOCK_BYTES = 4_000_000
#: Rows decoded at once.
ROWS = 500
#: Code points that newer Unicode versions count as letters or numbers, but the vocabularies' own library doesn't yet.
NEWER_LETTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    r"\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    r"\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_LETTER, _NUMBER = rf"[\p{{L}}--[{NEWER_LETTERS}]]", rf"[\p{{N}}--[{NEWER_LETTERS}]]"
_OTHER = rf"[[^\s\p{{L}}\p{{N}}]||[{NEWER_LETTERS}]]"
#: Contractions, letters, numbers, other signs, white space.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts with newer letters. It takes twice the time.
_WORD_OR_NEWER = regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?{_OTHER}+|\s+(?!\S)|\s+")
_HAS_NEWER = re.compile(f"[{NEWER_LETTERS}]").search


def split_words(text: str) -> list[str]:
    """The words of a text with the white space before or between them: they add up to the text."""
    return (_WORD_OR_NEWER if not text.isascii() and _HAS_NEWER(text) else _WORD).findall(text)


def read_ranks(spark: SparkSession, path: str) -> str:
    """The text of a rank file (a token in base 64 and its rank per line), from any store that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


class Vocabulary:
    """The tokens of a rank file. Two tokens merge if their bytes together are a token, and its rank says when."""

    def __init__(self, ranks: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.bytes = [self.ranks[bytes([b])] for b in range(256)]

    def get(self, pair: tuple[int, int]) -> tuple[int, int] | None:
        """When two tokens merge, and into which, if they do."""
        rank = self.ranks.get(self.tokens[pair[0]] + self.tokens[pair[1]])
        return None if rank is None else (rank, rank)

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word: itself, if it is a token, else its bytes merged by ascending rank."""
        rank = self.ranks.get(word)
        return merge_long([self.bytes[b] for b in word], self) if rank is None else [rank]


@lru_cache(maxsize=1)
def vocabulary(ranks: str) -> Vocabulary:
    """The parsed rank file, kept by each worker."""
    return Vocabulary(ranks)


def encode(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The columns of ``docs`` but ``text``, and ``ids``: the token ids of each whole text.

    Ids are packed as files of training tokens hold them, in 32 bits each, lowest byte first. ``ranks`` is the text of a rank file (``read_ranks``). Every word that the split pattern finds is encoded by itself;
    there are no special tokens. A null or empty text has no ids. An older column named ``ids`` is replaced.
    """
    names = [c for c in docs.columns if c not in (text, ids)]
    rest = F.struct(*(F.col(f"`{c}`") for c in names)) if names else F.struct(F.lit(0))
    rows = docs.select(rest.alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = rows.schema["row"].dataType
    blocks = StructType().add("rows", ArrayType(kind)).add("block", "long").add("counts", "binary")
    blocks = blocks.add("places", "binary").add("words", "binary")
    # Both uses below read this one shuffle, as they take all of its columns.
    placed = rows.mapInArrow(_number_words, blocks).repartition("block")
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = placed.mapInArrow(_deal(buckets), "block long, bucket int, words binary")
    known = docs.sparkSession.sparkContext.broadcast(ranks)
    encoded = words.groupBy("bucket").applyInArrow(_encode_words(known), "block long, bucket int, sizes binary, ids binary")
    whole = placed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        _put_ids(buckets), StructType().add("row", kind).add("ids", "binary")
    )
    return whole.select(*(F.col(f"row.`{c}`") for c in names), F.col("ids").alias(ids))


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its texts as numbers of words, and its different words, the most common first."""
    task = TaskContext.get().partitionId()
    for batch in batches:
        for at, to in wa.slices(batch["text"], BLOCK_BYTES):
            numbers = defaultdict(count().__next__)
            texts = (batch["text"][i].as_py() for i in range(at, to))
            places = [np.array([numbers[w] for w in split_words(t)] if t else [], np.int32) for t in texts]
            counts, flat = np.array([*map(len, places)]), np.concatenate(places)
            order = np.argsort(-np.bincount(flat, minlength=len(numbers)), kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            words = pa.array(list(numbers), pa.string()).take(pa.array(order))
            cells = [_packed(counts), _packed(rank[flat]), _packed_words(words)]
            # Should a lost block be made anew from texts in another order, it no longer matches its answers.
            block = zlib.crc32(cells[1], zlib.crc32(cells[2])) | task << 32
            rows = pa.ListArray.from_arrays(pa.array([0, to - at], pa.int32()), batch["row"].slice(at, to - at))
            columns = [rows, pa.array([block], pa.int64()), *(pa.array([c], pa.binary()) for c in cells)]
            yield pa.RecordBatch.from_arrays(columns, names=["rows", "block", "counts", "places", "words"])


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(packed_numbers(values)[0].tobytes())


def _unpacked(cell: bytes) -> np.ndarray:
    return unpacked_numbers(np.frombuffer(zstandard.decompress(cell), np.uint8))


def _packed_words(words: pa.Array) -> bytes:
    """Words end to end, after the size of each."""
    data, ends = wa.buffers(words)
    sizes = packed_numbers(np.diff(ends))[0].tobytes()
    return zstandard.compress(len(sizes).to_bytes(8) + sizes + data[ends[0] : ends[-1]].tobytes())


def _unpacked_words(cell: bytes) -> pa.Array:
    data = zstandard.decompress(cell)
    split = 8 + int.from_bytes(data[:8])
    sizes = unpacked_numbers(np.frombuffer(data[8:split], np.uint8))
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data[split:])])


def _by_bucket(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word by its hash, and the order of the words by bucket."""
    data, ends = wa.buffers(words)
    bucket = (wa.span_hashes(data, ends[:-1], ends[1:]) >> np.uint64(33)) % np.uint64(buckets)
    return bucket.astype(np.int32), np.argsort(bucket, kind="stable")


def _deal(buckets: int):
    """Send the words of each block to their buckets, where they meet equal words of other blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, cell in zip(batch["block"], batch["words"]):
                words = _unpacked_words(cell.as_py())
                if not len(words):
                    continue
                bucket, order = _by_bucket(words, buckets)
                words, bucket = words.take(pa.array(order)), bucket[order]
                bounds = wa.runs(bucket)
                cells = [_packed_words(words.slice(a, b - a)) for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [pa.array([block.as_py()] * len(cells), pa.int64()), pa.array(bucket[bounds[:-1]]), pa.array(cells, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "bucket", "words"])

    return run


def packed_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as few bytes as each needs, seven bits a byte, and how many bytes each takes."""
    size = 1 + sum((values >> 7 * i) > 0 for i in range(1, 5))
    out = np.zeros(int(size.sum()), np.uint8)
    at = np.cumsum(size) - size
    for i in range(int(size.max(initial=0))):
        more = size > i
        out[at[more] + i] = (values[more] >> 7 * i) & 127 | np.where(size[more] > i + 1, 128, 0)
    return out, size


def unpacked_numbers(data: np.ndarray) -> np.ndarray:
    """What ``packed_numbers`` packed."""
    end = np.flatnonzero(data < 128) + 1
    start = np.concatenate([[0], end[:-1]]) if len(end) else end
    size, values = end - start, np.zeros(len(end), np.int64)
    for i in range(int(size.max(initial=0))):
        more = size > i
        values[more] |= (data[start[more] + i].astype(np.int64) & 127) << 7 * i
    return values


def _encode_words(ranks):
    """Answer each block's words with their ids; a word that several blocks sent is encoded once."""

    def run(table: pa.Table) -> pa.Table:
        tokens, known, out = vocabulary(ranks.value), {}, []
        for cell in table["words"]:
            words = _unpacked_words(cell.as_py()).to_pylist()
            for word in words:
                if word not in known:
                    known[word] = tokens.encode_word(word)
            found = [known[word] for word in words]
            out.append((_packed(np.array([*map(len, found)])), _packed(np.array([i for ids in found for i in ids]))))
        sizes, ids = (pa.array(column, pa.binary()) for column in zip(*out))
        return pa.table({"block": table["block"], "bucket": table["bucket"], "sizes": sizes, "ids": ids})

    return run


def _put_ids(buckets: int):
    """Replace the word numbers of a block's texts by the ids of the words."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        (rows,), (counts,), (places,), (words,) = (block[c] for c in ("rows", "counts", "places", "words"))
        order = _by_bucket(_unpacked_words(words.as_py()), buckets)[1]
        answers, none = answers.sort_by("bucket"), [np.zeros(0, np.int64)]
        size, ids = (np.concatenate(none + [_unpacked(c.as_py()) for c in answers[name]]) for name in ("sizes", "ids"))
        start, length = np.zeros((2, len(order)), np.int64)
        start[order], length[order] = np.cumsum(size) - size, size
        word, bounds = _unpacked(places.as_py()), np.concatenate([[0], np.cumsum(_unpacked(counts.as_py()))])
        upto = np.concatenate([[0], np.cumsum(length[word])])
        flat = ids[np.repeat(start[word] - upto[:-1], length[word]) + np.arange(upto[-1])]
        return pa.table({"row": rows.values, "ids": wa.packed(flat.astype("<u4"), upto[bounds])})

    return run


def decode(encoded: DataFrame, ranks: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``data``: the bytes of its tokens, end to end. Null ids give no bytes.

    Bytes, not text: ids that don't come from an encoded text may end within a character.
    """
    schema = encoded.withColumn(data, F.lit(b"")).schema
    known = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary(known.value).tokens
        size = np.array([*map(len, table)])
        start, table = np.cumsum(size) - size, np.frombuffer(b"".join(table), np.uint8)
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                packed, ends = wa.buffers(batch[ids])
                token, ends = np.frombuffer(packed[ends[0] : ends[-1]].tobytes(), "<u4"), (ends - ends[0]) // 4
                n = size[token]
                upto = np.concatenate([[0], np.cumsum(n)])
                flat = table[np.repeat(start[token] - upto[:-1], n) + np.arange(upto[-1])]
                columns = {c: batch[c] for c in batch.schema.names} | {data: wa.packed(flat, upto[ends])}
                yield pa.RecordBatch.from_arrays([columns[c] for c in schema.names], names=schema.names)
        wa.release_memory()

    return encoded.mapInArrow(run, schema)
