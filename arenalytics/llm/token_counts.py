"""Token counts of the fields of a document, from one encoding of the whole document.

Counting fields one by one gives other tokens than the document has once its parts stand together. Here the
parts are joined and encoded once; the places of the tokens then meet those of the fields.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm.byte_bpe import split_words, vocabulary

#: White space too long for the library's splitting, which remembers a step for each character.
_LONG_GAP = re.compile(r"\s{10000}")
#: How the rank files' vocabularies split text: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(spark: SparkSession, path: str) -> str:
    """The text of a rank file (a token in base 64 and its rank per line), from any store that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def field_tokens(docs: DataFrame, fields: dict[str, Column], ranks: str, between: str = "\n") -> DataFrame:
    """``doc_id``, ``n_tokens``, and the tokens of each field in a column ``<name>_tokens``.

    ``fields`` maps names to text columns of ``docs``, in the order in which they are joined, with ``between`` in
    between. A token belongs to the field that holds most of its bytes, of equals to the earlier one; a token that
    touches no field counts in ``between_tokens``. So the columns always add up to ``n_tokens``.

    A null field is left out together with the separator after it. Repeated rows each get their row.
    """
    names = list(fields)
    counts = ["n_tokens", *(f"{n}_tokens" for n in names), "between_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks)

        def encode(text: str) -> list[int]:
            if not _LONG_GAP.search(text):
                return encoding.encode_ordinary(text)
            return [i for word in split_words(text) for i in vocabulary(ranks).encode_word(word.encode())]

        for batch in batches:
            parts = zip(*(batch[f"field {i}"].to_pylist() for i in range(len(names))))
            rows = np.array([_attribute(p, between, encode, sizes) for p in parts], np.int64)
            columns = rows.reshape(-1, len(counts)).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], names=["doc_id", *counts])

    chosen = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *(c.cast("string").alias(f"field {i}") for i, c in enumerate(fields.values())),
    )
    return chosen.mapInArrow(run, "doc_id long, " + ", ".join(f"`{c}` long" for c in counts))


@lru_cache(maxsize=1)
def _encoding(ranks: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding, and the bytes of each token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def _attribute(parts: tuple, between: str, encode: Callable[[str], list[int]], sizes: np.ndarray) -> list[int]:
    """Tokens in all, in each field, and in none."""
    whole = between.join(p for p in parts if p is not None)
    ends = np.cumsum(sizes[np.array(encode(whole), np.int64)])
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    counts, at, gap = [0] * len(parts), 0, len(between.encode())
    best, owner = np.zeros(len(ends), np.int64), np.full(len(ends), -1)
    for i, part in enumerate(parts):
        if part is not None:
            to = at + len(part.encode())
            near = slice(np.searchsorted(ends, at, "right"), np.searchsorted(starts, to))
            share = np.minimum(ends[near], to) - np.maximum(starts[near], at)
            more = share > best[near]
            best[near] = np.where(more, share, best[near])
            owner[near] = np.where(more, i, owner[near])
            at = to + gap
    for i, n in zip(*np.unique(owner[owner >= 0], return_counts=True)):
        counts[i] = int(n)
    return [len(ends), *counts, len(ends) - sum(counts)]
