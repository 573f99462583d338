"""A modified Kneser-Ney model over pairs of words, counted by Spark and kept in sorted arrays.

Words get numbers, the most frequent first. Words so rare that their number has no bound share one number, and each
is charged for its part of what they have in common. What the model knows of single words and of frequent pairs
has a size bound, so every task gets it. All other pairs are counted in buckets by hash, which hold an even share
each: no such pair comes up often enough to crowd one.

The model learns from the texts that it judges, so each pair is judged without its own occurrence: what comes up
only once counts as never seen before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm import word_arrays as wa

#: A word or pair that makes up more than one in so many has its own entry in every task. There can't be more than that.
FREQUENT_WORD = FREQUENT_PAIR = 1 << 20
#: Different pairs that a task holds before it sends them, and words whose figures are added up together.
HELD, PART = 2_000_000, 1 << 16
_BITS = 21
#: What is counted of each word: how often it begins a pair, how many different pairs it begins that come up
#: 1, 2, 3, 4 and more times, and how many different words come before it.
_FIGURES = 7


class Vocabulary(NamedTuple):
    """Hashes of the frequent words in order, their numbers, and how many words and different rare words there are."""

    hashes: np.ndarray
    numbers: np.ndarray
    n_words: int
    n_rare: int


class Model(NamedTuple):
    """What every task knows: see ``surprise``."""

    words: Vocabulary
    total: np.ndarray
    off: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    often: np.ndarray
    high: np.ndarray
    low: np.ndarray


def squeezed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed: first all their lowest bytes, then all second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes())


def restored(cell: bytes) -> np.ndarray:
    """What ``squeezed`` compressed."""
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(cell), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``wanted`` values are in the sorted ``table``, and where."""
    if not len(table):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return table[at] == wanted, at


def _short(hashes: np.ndarray) -> np.ndarray:
    """40 bits of each hash: a rare word is taken for a frequent one once in a million words at most."""
    return (hashes >> np.uint64(24)).view(np.int64)


def count_words(texts: DataFrame) -> Vocabulary:
    """The vocabulary of the column ``text``; letters A to Z count as small ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in wa.slices(batch["text"]):
                word, n = np.unique(_short(wa.split_words(batch["text"], at, to, lower=True).hash), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])

    counted = texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    sums = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds"))
    # A subquery over the same counts, so that Spark shuffles them once.
    known = counted.filter(F.col("n") * FREQUENT_WORD > sums.select("n").scalar())
    table = known.withColumn("kinds", F.lit(None).cast("long")).unionByName(sums.withColumn("word", F.lit(0).cast("long"))).toArrow()
    whole = table["kinds"].is_valid()
    n_words, kinds = (table.filter(whole)[c][0].as_py() for c in ("n", "kinds"))
    table = table.filter(pa.compute.invert(whole))
    word, n = table["word"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(word)
    numbers = np.empty(len(word), np.int64)
    numbers[np.lexsort((word[order], -n[order]))] = np.arange(len(word))
    return Vocabulary(word[order], numbers, n_words, kinds - len(word))


def pairs_of(words: wa.Words, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The row of each pair of neighbouring words, and the numbers of both words in one."""
    found, at = _find(known.hashes, _short(words.hash))
    number = np.full(len(at), len(known.hashes))
    number[found] = known.numbers[at[found]]
    start = np.flatnonzero(words.row[:-1] == words.row[1:])
    return words.row[start], number[start] << _BITS | number[start + 1]


def bucket_of(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return (wa.mix(pairs.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs in order, and the sum of their counts."""
    pairs, n = (np.concatenate([part[i] for part in held]) for i in (0, 1))
    order = np.argsort(pairs, kind="stable")
    bounds = wa.runs(pairs[order])[:-1] if len(pairs) else order
    return pairs[order][bounds], np.add.reduceat(n[order], bounds) if len(bounds) else n


def _send_pairs(known: Vocabulary, buckets: int):
    def send(held: list) -> Iterator[pa.RecordBatch]:
        pairs, n = _merged(held)
        bucket = bucket_of(pairs, buckets)
        order = np.argsort(bucket, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
            cells = [pa.array([squeezed(v)], pa.binary()) for v in (np.diff(pairs[own], prepend=0), n[own])]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[own[:1]]), *cells], names=["bucket", "pairs", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at, to in wa.slices(batch["text"]):
                _, pairs = pairs_of(wa.split_words(batch["text"], at, to, lower=True), known)
                held.append(np.unique(pairs, return_counts=True))
                size += len(held[-1][0])
                if size > HELD:
                    held = [_merged(held)]
                    size = len(held[0][0])
                    if size > HELD // 2:
                        yield from send(held)
                        held, size = [], 0
        if held:
            yield from send(held)

    return run


def _count_pairs(n_known: int, n_words: int, frequent: int):
    """Figures of the words of one bucket's pairs, part by part, and its frequent pairs as part -1."""

    def run(table: pa.Table) -> pa.Table:
        cells = zip(table["pairs"].to_pylist(), table["n"].to_pylist())
        pairs, n = _merged([(np.cumsum(restored(p)), restored(c)) for p, c in cells])
        first, last = pairs >> _BITS, pairs & (1 << _BITS) - 1
        figures = np.zeros((_FIGURES, n_known + 1), np.int64)
        np.add.at(figures[0], first, n)
        np.add.at(figures, (np.minimum(n, 5), first), 1)
        np.add.at(figures[6], last, 1)
        often = n * frequent > n_words
        parts = [-1, *range(-(-(n_known + 1) // PART))]
        values = [np.concatenate([pairs[often], n[often]]), *(figures[:, p * PART : (p + 1) * PART].ravel() for p in parts[1:])]
        return pa.table({"part": pa.array(parts, pa.int32()), "cell": pa.array([squeezed(v) for v in values], pa.binary())})

    return run


def _add_figures(table: pa.Table) -> pa.Table:
    part, cells = table["part"][0].as_py(), (restored(c.as_py()) for c in table["cell"])
    if part < 0:
        total = np.concatenate([c.reshape(2, -1) for c in cells], axis=1).ravel()
    else:
        total = next(cells).copy()
        for cell in cells:
            total += cell
    return pa.table({"part": pa.array([part], pa.int32()), "cell": pa.array([squeezed(total)], pa.binary())})


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, if ``seen`` things have counts 1 to 4."""
    if not all(seen):
        return np.array([0.0, 0.5, 0.75, 0.9])
    share = seen[0] / (seen[0] + 2 * seen[1])
    return np.array([0.0, *(min(max(i - (i + 1) * share * seen[i] / seen[i - 1], 0.05), i - 0.05) for i in (1, 2, 3))])


def learn(texts: DataFrame, buckets: int) -> Model:
    """The model of all pairs in the column ``text``."""
    known = count_words(texts)
    shared = texts.sparkSession.sparkContext.broadcast(known)
    sent = texts.select("text").mapInArrow(_lazily(_send_pairs, shared, buckets), "bucket int, pairs binary, n binary")
    counted = sent.groupBy("bucket").applyInArrow(_count_pairs(len(known.hashes), known.n_words, FREQUENT_PAIR), "part int, cell binary")
    parts = {r.part: restored(r.cell) for r in counted.groupBy("part").applyInArrow(_add_figures, "part int, cell binary").collect()}
    figures = [parts[p].reshape(_FIGURES, -1) for p in sorted(parts) if p >= 0]
    figures = np.concatenate(figures, axis=1) if figures else np.zeros((_FIGURES, len(known.hashes) + 1), np.int64)
    pairs, often = parts.get(-1, np.zeros(0, np.int64)).reshape(2, -1)
    order = np.argsort(pairs)
    high = _discounts(figures[1:5].sum(axis=1))
    low = _discounts(np.array([(figures[6] == i).sum() for i in (1, 2, 3, 4)]))
    off = high[1] * figures[1] + high[2] * figures[2] + high[3] * figures[3:6].sum(axis=0)
    return Model(known, figures[0], off, figures[6], pairs[order], often[order], high, low)


def _lazily(make, shared, *rest):
    """``make`` applied in the task, to the broadcast value."""
    return lambda batches: make(shared.value, *rest)(batches)


def single_chance(model: Model, last: np.ndarray, once: np.ndarray | bool) -> np.ndarray:
    """The probability of each word whatever comes before it; ``once``: leave out one word before it."""
    before = model.before[last] - once
    spared = model.low[np.minimum(model.before, 3)].sum() / max((model.before > 0).sum(), 1)
    return (before - model.low[np.clip(before, 0, 3)] + spared) / max(model.before.sum(), 1)


def surprise(model: Model, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Minus the log probability of each pair's last word after its first, for pairs that come up ``n`` times."""
    first, last = pairs >> _BITS, pairs & (1 << _BITS) - 1
    off, others = model.high[np.minimum(n, 3)], n - 1
    off_others = model.high[np.minimum(others, 3)]
    single = single_chance(model, last, n == 1)
    total = model.total[first]
    backed = (model.off[first] - off + off_others) * single
    chance = np.where(total > 1, (others - off_others + backed) / np.maximum(total - 1, 1), single)
    return -np.log(chance) + _rare_share(model, last)


def single_surprise(model: Model, pairs: np.ndarray) -> np.ndarray:
    """Minus the log probability of each pair's last word whatever comes before it. Copies of a text don't change it."""
    last = pairs & (1 << _BITS) - 1
    return -np.log(single_chance(model, last, False)) + _rare_share(model, last)


def _rare_share(model: Model, last: np.ndarray) -> np.ndarray:
    """What a rare word is charged for sharing its number with others."""
    return np.where(last == len(model.words.hashes), np.log(max(model.words.n_rare, 1)), 0.0)


def frequent_counts(model: Model, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs are frequent, and how often each comes up as far as every task knows: once, if not."""
    found, at = _find(model.pairs, pairs)
    n = np.ones(len(pairs), np.int64)
    n[found] = model.often[at[found]]
    return found, n
