"""Group spelling variants: words one letter apart, each led to the far more common word that it most likely stands for.

A word's letter counts form a vector. Of two words that differ by one letter added, missing or replaced, the squared
distance of these vectors is at most two, so products of whole blocks of vectors find the few pairs worth a look.
Blocks hold words of one length; to keep them small, they are split further by how many letters of each of a few
classes a word has. One edit moves a word to a neighbouring block only, so a block meets no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm import word_arrays as wa
from arenalytics.sources.tables import materialize

#: Bytes of text whose words are counted at once.
SLICE_BYTES = 2_000_000
#: Classes of letters that split the words of a length.
CLASSES = 6
#: Words of a block that one task compares with all those that may be near them.
BLOCK_WORDS = 4_000
#: Columns of the letter counts. Letters may share one: that adds pairs to look at and loses none.
LETTERS = 96
_LETTER = ~wa.separators(bytes(b for b in range(256) if not (65 <= b <= 90 or 97 <= b <= 122 or b == 0xC3)))
#: One odd number per class: a block's key is the sum of those of its letters, so an edit changes it by known steps.
_STEPS = wa.mix(np.arange(1, CLASSES + 1, dtype=np.uint64)) | np.uint64(1)


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_uses: int = 5, ratio: int = 5) -> DataFrame:
    """The words of ``docs`` (text) and which more common word each is a variant of.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are folded. Those of ``least_letters``
    letters and ``least_uses`` uses in all texts count. Words are near if one letter added, missing or replaced turns one
    into the other. Returns ``word``; ``n``, its uses; ``n_near``, its near words; ``form``, the near word with most uses (of
    equals the first in code-point order) if it has ``ratio`` times as many, with its uses ``form_n``; and ``root``, where
    following forms from word to word ends: the word itself if it has no form.

    Null and empty texts have no words. Other columns are ignored.
    """
    words = materialize(word_counts(docs, least_letters).filter(F.col("n") >= least_uses))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    often = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.form")).alias("form"),
        F.when(often, -F.col("best.less")).alias("form_n"),
    ))
    return formed.join(_roots(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(formed: DataFrame) -> DataFrame:
    """``word`` and ``root`` of all words with a form. Each turn doubles the steps taken, so few are needed."""
    roots = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.select("word", "root")
        if moved.filter("next IS NOT NULL").isEmpty():
            return roots


def letter_runs(texts: pa.Array, at: int, to: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of the rows ``at`` to ``to``, the bounds of the rows, and where each word starts and ends."""
    data, ends = wa.buffers(texts)
    ends = ends[at : to + 1]
    data, ends = data[ends[0] : ends[-1]], ends - ends[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data]
    inside[2:-1] |= data[:-1] == 0xC3  # the second byte of a letter from U+00C0 to U+00FF
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = np.unique(ends)
    cut = cut[inside[cut] & inside[cut + 1]]  # a word at a text's end meets one at the next text's start
    begins[cut] = stops[cut] = True
    return data, ends, np.flatnonzero(begins), np.flatnonzero(stops)


def fold(data: np.ndarray) -> np.ndarray:
    """Bytes of text with A to Z as small letters."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts between each start and end."""
    upto = np.concatenate([[0], np.cumsum(end - start)])
    flat = data[np.repeat(start - upto[:-1], end - start) + np.arange(upto[-1])]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(upto), pa.py_buffer(flat)).cast(pa.string())


def word_counts(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """``word`` and ``n``, its uses in the column ``text``, for words of ``least_letters`` letters or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in wa.slices(batch["text"], SLICE_BYTES):
                data, _, start, end = letter_runs(batch["text"], at, to)
                data = fold(data)
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                long = letters[end] - letters[start] >= least_letters
                start, end = start[long], end[long]
                _, first, n = np.unique(wa.span_hashes(data, start, end), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([strings(data, start[first], end[first]), pa.array(n)], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Every two near words of ``words`` (word, n), both ways: ``word``, ``near`` and ``near_n``. No word may come twice."""
    sent = words.mapInArrow(_visits, "key long, own boolean, word string, n long")
    sizes = sent.filter("own").groupBy("key").agg(F.count("*").alias("size"))
    blocks = sizes.select("key", F.ceil(F.col("size") / BLOCK_WORDS).cast("int").alias("parts"))
    # Each word of a block is at home in one of its parts; all words of the block and its visitors meet every part.
    met = sent.join(blocks, "key").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.withColumn("home", F.col("own") & (F.pmod(F.xxhash64("word"), "parts") == F.col("part")))
    return met.groupBy("key", "part").applyInArrow(_compare, "word string, near string, near_n long")


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words, end to end, and the bounds of the words."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    size = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    return codes, np.concatenate([[0], np.cumsum(size, dtype=np.int64)])


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the key of its own block and those of the blocks where one edit may lead.

    Of two blocks of equal length, one visits the other; of different lengths, the longer words visit.
    """
    for batch in batches:
        codes, bounds = _letters(batch["word"])
        row = np.repeat(np.arange(len(batch)), np.diff(bounds))
        has = np.zeros((len(batch), CLASSES), np.int64)
        np.add.at(has, (row, codes % CLASSES), 1)
        key = (has.astype(np.uint64) * _STEPS).sum(1, dtype=np.uint64)
        rows, keys = [np.arange(len(batch))], [key]
        for i in range(CLASSES):
            held = np.flatnonzero(has[:, i])
            less = key[held] - _STEPS[i]
            for other in [less, *(less + _STEPS[j] for j in range(i + 1, CLASSES))]:
                rows.append(held)
                keys.append(other)
        row = np.concatenate(rows)
        own = np.arange(len(row)) < len(batch)
        columns = [pa.array(np.concatenate(keys).view(np.int64)), pa.array(own), *(batch[c].take(pa.array(row)) for c in ("word", "n"))]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "own", "word", "n"])


def _compare(table: pa.Table) -> pa.Table:
    """Near words of the words at home here."""
    own, home = (table[c].to_numpy() for c in ("own", "home"))
    words, n = table["word"].combine_chunks(), table["n"].combine_chunks()
    codes, bounds = _letters(words)
    row = np.repeat(np.arange(len(words)), np.diff(bounds))
    has = np.bincount(row * LETTERS + codes % LETTERS, minlength=len(words) * LETTERS).reshape(-1, LETTERS)
    length, one = (has**2).sum(1, keepdims=True) / 2, np.ones((len(words), 1))
    # With these two columns more, a product is minus half the squared distance.
    left = np.hstack([has, one, -length]).astype(np.float32)
    right = np.hstack([has, -length, one]).astype(np.float32)
    at, found = np.flatnonzero(home), [np.zeros((2, 0), np.int64)]
    for i in range(0, len(at), 512):
        for j in range(0, len(words), 8192):
            a, b = np.nonzero(left[at[i : i + 512]] @ right[j : j + 8192].T > -1.5)
            a, b = at[i + a], j + b
            near = one_edit(codes, bounds, a, b)
            found.append(np.array([a[near], b[near]]))
    a, b = np.hstack(found)
    guest = ~own[b]  # words of the same block are at home in some part, and find their near words there
    a, b = np.concatenate([a, b[guest]]), np.concatenate([b, a[guest]])
    return pa.table({"word": words.take(pa.array(a)), "near": words.take(pa.array(b)), "near_n": n.take(pa.array(b))})


def one_edit(codes: np.ndarray, bounds: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one letter added, missing or replaced turns word ``a`` into word ``b``, for many pairs."""
    sizes = np.diff(bounds)
    short, most = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
    forward, backward = np.zeros((2, len(a)), np.int64)
    for same, first, second, step in ((forward, bounds[a], bounds[b], 1), (backward, bounds[a + 1] - 1, bounds[b + 1] - 1, -1)):
        open_, k = np.flatnonzero(short > 0), 0
        while len(open_):
            open_ = open_[codes[first[open_] + k * step] == codes[second[open_] + k * step]]
            same[open_] += 1
            k += 1
            open_ = open_[short[open_] > k]
    equal = (forward == short) & (short == most)
    return ~equal & (most - short <= 1) & (forward + backward >= most - 1)
