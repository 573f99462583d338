"""Find benchmark passages in documents by winnowed fingerprints.

Of the short word runs in each window, the one with the smallest hash is the window's fingerprint. Equal windows
have equal fingerprints, so any shared window is found, while neighbouring windows mostly share theirs and cost one
entry together. Fingerprints of documents meet those of the benchmark in a join; each hit is then extended to
the full windows that it stands for, and only equal windows count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm import word_arrays as wa
from arenalytics.sources.tables import materialize

#: Letters a to z, digits and everything beyond ASCII make up words.
SEPARATORS = wa.separators(bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122)))
#: Benchmark windows, with their items, up to which they are sent to every task.
BROADCAST_ENTRIES = 500_000

_RUNS = "version long, size int, fingerprint long, start int, windows array<long>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of ``docs`` (doc_id, text) lie in a window of ``benchmark`` (item_id, text).

    A window is ``window`` consecutive words of an item, or all of a shorter item that has a word. Words are runs
    of letters and digits; A to Z are folded. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (ids of the items concerned, as sorted strings) and ``contaminated``.

    Null texts have no words, items without an id aren't named but do count. Repeated rows each get their row.
    A benchmark of any size works: a large one is joined by shuffling. Other columns are ignored.
    """
    tests = _windows(benchmark.select(F.col("item_id").alias("id"), "text"), window, [window], items=True)
    tests = tests.select("id", "size", "fingerprint", F.explode("windows").alias("window"))
    tests = materialize(
        tests.groupBy("size", "fingerprint", "window").agg(F.collect_set("id").alias("items"))
    )
    sizes = [r.size for r in tests.select("size").distinct().collect()]
    entries = tests.agg(F.sum(1 + F.size("items"))).first()[0] or 0
    small = F.broadcast if entries <= BROADCAST_ENTRIES else lambda df: df
    marks = small(tests.select("size", "fingerprint").distinct().withColumn("known", F.lit(True)))
    found = _windows(docs.select(F.col("doc_id").alias("id"), "text"), window, sizes, items=False)
    # A row without a fingerprint stands for the text itself, with its word count as the start.
    found = found.join(marks, ["size", "fingerprint"], "left").filter("known OR fingerprint IS NULL")
    found = found.select("*", F.posexplode_outer("windows").alias("at", "window"))
    found = found.join(small(tests), ["size", "fingerprint", "window"], "left")
    span = F.when(F.col("items").isNotNull(), F.sequence(F.col("start") + F.col("at"), F.expr("start + at + size - 1")))
    by_text = found.groupBy("id", "version").agg(
        F.count_if(F.col("fingerprint").isNull()).alias("copies"),
        F.max(F.when(F.col("fingerprint").isNull(), F.col("start"))).cast("long").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_set(span))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return by_text.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        "items",
        (F.size("hit") > 0).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


def _windows(texts: DataFrame, window: int, sizes: list[int], items: bool) -> DataFrame:
    """Fingerprints of the column ``text`` with the windows each stands for: ``id`` and ``_RUNS``.

    Windows have the lengths ``sizes``. For ``items``, texts shorter than ``window`` are one window, and there
    is no row for the text itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in wa.slices(batch["text"]):
                words = wa.split_words(batch["text"], at, to, SEPARATORS, lower=True)
                ids, count = batch["id"].slice(at, to - at), np.diff(words.first)
                version = _row_hashes(words)
                if not items:
                    yield _runs_batch(ids, version, np.arange(to - at), None, count, None, None)
                short = [n for n in range(1, window) if (count == n).any()] if items else []
                for size in dict.fromkeys([*sizes, *short]):
                    start, key, mark, bounds = _winnow(words, size, window)
                    row = words.row[start[bounds[:-1]]]
                    if items and size < window:
                        whole = count[row] == size
                        start, key, mark, row = start[whole], key[whole], mark[whole], row[whole]
                        bounds = np.arange(len(start) + 1)
                    first = start[bounds[:-1]] - words.first[row]
                    yield _runs_batch(ids, version, row, size, first, mark[bounds[:-1]], (key, bounds))

    kind = "string" if items else "long"
    cast = texts.select(F.col("id").cast(kind).alias("id"), F.col("text").cast("string").alias("text"))
    return cast.mapInArrow(run, f"id {kind}, {_RUNS}")


def _row_hashes(words: wa.Words) -> np.ndarray:
    """A hash of each row's words: tells apart different texts under one id."""
    place = np.arange(len(words.row)) - words.first[words.row]
    total = np.zeros(len(words.row) + 1, np.uint64)
    np.cumsum(wa.mix(words.hash + place.astype(np.uint64)), out=total[1:])
    return (total[words.first[1:]] - total[words.first[:-1]]).view(np.int64)


def _winnow(words: wa.Words, size: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``size`` words: start, hash, fingerprint, and bounds of the runs that share a fingerprint.

    Short windows are their own fingerprints.
    """
    start, key = wa.windows(words, size)
    if size < window or size < 4:
        return start, key, key, np.arange(len(start) + 1)
    gram = size // 2 + 1
    begins, grams = wa.windows(words, gram)
    at = np.searchsorted(begins, start)
    mark = np.min([grams[at + i] for i in range(size - gram + 1)], axis=0) if len(start) else key
    bounds = wa.runs(words.row[start], mark) if len(start) else np.zeros(1, np.int64)
    return start, key, mark, bounds


def _runs_batch(ids, version, row, size, start, mark, windows) -> pa.RecordBatch:
    n = len(row)
    if windows is None:
        sizes, marks = pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())
        lists = pa.nulls(n, pa.list_(pa.int64()))
    else:
        key, bounds = windows
        sizes, marks = pa.array(np.full(n, size), pa.int32()), pa.array(mark.view(np.int64))
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(key.view(np.int64)))
    columns = [ids.take(pa.array(row)), pa.array(version[row]), sizes, marks, pa.array(start, pa.int32()), lists]
    return pa.RecordBatch.from_arrays(columns, names=["id", "version", "size", "fingerprint", "start", "windows"])
