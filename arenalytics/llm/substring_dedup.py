"""Remove passages that an earlier document already holds, word for word.

Every document is cut into blocks of half a window that don't overlap; the blocks are the index. Each
rolling run of as many words then probes it. A repeated window always covers a whole block of the
earlier document, so no repeat is missed. Hits are extended word by word: each full window that touches a
hit is compared with the same windows of all other documents, and windows that overlap or adjoin make up
the maximal repeat.

Both comparisons deal hashes out to buckets by value. A bucket holds an even share of all words, however
often one passage repeats, and it answers with one entry per document: pairs are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm import word_arrays as wa

_SENT = "bucket int, block boolean, docs binary, counts binary, hashes binary"
_ANSWER = "doc_id long, hashes binary"


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Each document of ``docs`` (doc_id, text) without the words of repeated windows.

    A window is ``window`` consecutive words of one text, words being separated by white space. A word goes
    if any window over it also starts in a document with a smaller ``doc_id``; windows are judged on the
    input. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    A null text has no words. A row without a ``doc_id`` stays whole and takes nothing from others. Rows
    that share a ``doc_id`` never remove words of each other. Other columns are ignored.
    """
    if window < 2:
        raise ValueError("a window needs two words at least")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = window // 2 if window % 2 == 0 else (window + 1) // 2
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = texts.mapInArrow(_probe(size, buckets), _SENT)
    shared = _by_document(probes.groupBy("bucket").applyInArrow(_shared_blocks, _ANSWER))
    near = texts.join(shared, "doc_id", "left").mapInArrow(_extend(size, window, buckets), _SENT)
    repeats = _by_document(near.groupBy("bucket").applyInArrow(_later_windows, _ANSWER))
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, text string"
    )


def _by_document(answers: DataFrame) -> DataFrame:
    return answers.groupBy("doc_id").agg(F.collect_list("hashes").alias("hashes"))


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def _short(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and low half of a hash: all that a bucket can tell apart."""
    return (_bucket(hashes, buckets).astype(np.uint64) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _deal(bucket: np.ndarray, hashes: np.ndarray, docs: np.ndarray, block: bool, dtype: type) -> pa.RecordBatch:
    """One row per bucket: the hashes that belong there, after the documents they come from."""
    order = np.argsort(bucket, kind="stable")
    bucket, docs, hashes = bucket[order], docs[order], hashes[order].astype(dtype)
    by_doc, by_bucket = wa.runs(bucket, docs), wa.runs(bucket)
    if not len(hashes):
        by_doc = by_bucket = np.zeros(1, np.int64)
    rows = np.searchsorted(by_doc, by_bucket)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[by_bucket[:-1]], pa.int32()),
            pa.array(np.full(len(by_bucket) - 1, block)),
            wa.packed(docs[by_doc[:-1]], rows),
            wa.packed(np.diff(by_doc).astype(np.int32), rows),
            wa.packed(hashes, by_bucket),
        ],
        names=["bucket", "block", "docs", "counts", "hashes"],
    )


def _received(table: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    docs, counts = wa.unpacked(table["docs"], np.int64), wa.unpacked(table["counts"], np.int32)
    return np.repeat(docs, counts), wa.unpacked(table["hashes"], dtype)


def _answer(docs: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """One row per document with all its hashes."""
    order = np.argsort(docs, kind="stable")
    docs, hashes = docs[order], hashes[order].astype(np.uint64)
    bounds = wa.runs(docs) if len(docs) else np.zeros(1, np.int64)
    return pa.table({"doc_id": pa.array(docs[bounds[:-1]], pa.int64()), "hashes": wa.packed(hashes, bounds)})


def _known(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.filter(batch["doc_id"].is_valid())


def _probe(size: int, buckets: int):
    """Send every run of ``size`` words, and again those at multiples of ``size`` as the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_known, batches):
            ids = batch["doc_id"].to_numpy()
            for at, to in wa.slices(batch["text"]):
                words = wa.split_words(batch["text"], at, to)
                start, hashes = wa.windows(words, size)
                row = words.row[start]
                block = (start - words.first[row]) % size == 0
                docs = ids[at:to][row]
                bucket = _bucket(hashes, buckets)
                yield _deal(bucket, hashes, docs, False, np.uint32)
                yield _deal(bucket[block], hashes[block], docs[block], True, np.uint32)

    return run


def _shared_blocks(table: pa.Table) -> pa.Table:
    """Which documents hold a block that two or more documents hold."""
    bucket = np.uint64(table["bucket"][0].as_py())
    index = np.unique(wa.unpacked(table.filter(table["block"])["hashes"], np.uint32))
    docs, hashes = _received(table.filter(pa.compute.invert(table["block"])), np.uint32)
    if not len(index):
        return _answer(docs[:0], hashes[:0])
    at = np.minimum(np.searchsorted(index, hashes), len(index) - 1)
    hit = np.flatnonzero(index[at] == hashes)
    docs, at = docs[hit], at[hit]
    least, most = _extremes(docs, at, len(index))
    shared = (least < most)[at]
    return _answer(docs[shared], index[at[shared]].astype(np.uint64) | (bucket << np.uint64(32)))


def _extremes(docs: np.ndarray, group: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest document of each of ``n`` groups."""
    least, most = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(least, group, docs)
    np.maximum.at(most, group, docs)
    return least, most


def _least_within(start: np.ndarray, hashes: np.ndarray, n: int, reach: int) -> np.ndarray:
    """For each of ``n`` words, the smallest hash that starts there or up to ``reach`` words on."""
    least = np.full(n + reach + 1, np.iinfo(np.uint64).max, np.uint64)
    least[start] = hashes
    seen = 1
    while seen <= reach:
        step = min(seen, reach + 1 - seen)
        least[:-step] = np.minimum(least[:-step], least[step:])
        seen += step
    return least[:n]


def _extend(size: int, window: int, buckets: int):
    """Send each window that covers a shared block.

    The smallest run within a window picks its bucket. Equal windows still meet, and so do most neighbours,
    which a bucket then answers together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_known, batches):
            batch = batch.filter(batch["hashes"].is_valid())
            ids = batch["doc_id"].to_numpy()
            for at, to in wa.slices(batch["text"]):
                words = wa.split_words(batch["text"], at, to)
                start, hashes = wa.windows(words, size)
                shared = np.unique(wa.unpacked(batch["hashes"].slice(at, to - at).flatten(), np.uint64))
                hit = start[np.isin(_short(hashes, buckets), shared)]
                touched = np.zeros(len(words.row) + 1, np.int32)
                np.add.at(touched, np.maximum(hit - (window - size), 0), 1)
                np.add.at(touched, hit + 1, -1)
                least = _least_within(start, hashes, len(words.row), window - size)
                start, hashes = wa.windows(words, window)
                near = np.cumsum(touched)[start] > 0
                start, hashes = start[near], hashes[near]
                yield _deal(_bucket(wa.mix(least[start]), buckets), hashes, ids[at:to][words.row[start]], False, np.uint64)

    return run


def _later_windows(table: pa.Table) -> pa.Table:
    """Which documents hold a window that a document with a smaller id holds."""
    docs, hashes = _received(table, np.uint64)
    distinct, at = np.unique(hashes, return_inverse=True)
    later = docs > _extremes(docs, at, len(distinct))[0][at]
    return _answer(docs[later], hashes[later])


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in wa.slices(batch["text"]):
                words = wa.split_words(batch["text"], at, to)
                start, hashes = wa.windows(words, window)
                bounds = np.searchsorted(start, words.first)
                known = batch["hashes"].slice(at, to - at)
                edges = np.zeros(len(words.row) + 1, np.int32)
                for row in np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False)):
                    own = slice(bounds[row], bounds[row + 1])
                    hit = start[own][np.isin(hashes[own], wa.unpacked(known[row].values, np.uint64))]
                    edges[hit] += 1
                    edges[hit + window] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(at, to - at),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array(np.bincount(words.row[gone], minlength=to - at), pa.int64()),
                        wa.join_words(words, ~gone),
                    ],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    return run
