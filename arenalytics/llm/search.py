"""Ranked word search: the best documents for each of a set of query texts.

The index is made of segments, each with one posting list per asked term: the documents that hold it, in order, and
the term's impact on their score. A sparse table over the lists finds the largest impact within any stretch of
documents at once. The sum of these maxima bounds the score of every document there, so a search takes the stretch
with the highest bound first, splits it at the document of the largest impact, and leaves alone whatever can't
beat the best documents known. A stretch of one document has its exact score as its bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.llm import word_arrays as wa
from arenalytics.llm.decontamination import SEPARATORS
from arenalytics.sources.tables import materialize

#: Bytes of text in a segment; a longer single text is one of its own.
SEGMENT_BYTES = 8_000_000
#: Bytes of query texts that are searched for at once. More are taken in several turns over the documents.
QUERY_BYTES = 64_000_000
#: Stretches of documents split at once.
SPLITS = 64

_SEGMENT = "n_docs long, n_terms long, docs binary, sizes binary, terms binary, counts binary, places binary, uses binary"


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Terms are runs of letters and digits, A to Z folded. A document's score sums, over the query's distinct terms,
    a weight for rare terms times a count that saturates and allows for the document's length (see ``_weights`` and
    ``_impacts``), all in whole numbers. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank
    by ascending ``doc_id``. Documents with a score of 0 aren't returned, so a query may have fewer or no rows.

    A null text has no terms. Documents without an id are left out, also of the statistics; those that share one rank
    each on their own. Queries that share an id count as one text. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter("doc_id IS NOT NULL")
    asked = queries.select("item_id", F.col("text").cast("string").alias("text")).filter("item_id IS NOT NULL")
    turns = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = [_search(texts, asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == i), k) for i in range(turns)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = texts.sparkSession
    items, terms = _query_terms(asked)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    wanted = spark.sparkContext.broadcast((vocabulary, [np.searchsorted(vocabulary, t) for t in terms]))
    segments = materialize(texts.mapInArrow(_build(wanted), _SEGMENT))
    n_docs, n_terms = segments.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    held = segments.select("terms", "counts").mapInArrow(_total(len(vocabulary)), "term long, docs long")
    held = held.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    weights = _weights(n_docs or 0, held["term"].to_numpy(), held["docs"].to_numpy(), len(vocabulary))
    best = segments.mapInArrow(_find(wanted, weights, n_docs or 0, n_terms or 0, k), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(items)), f"item long, item_id {asked.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _query_terms(asked: DataFrame) -> tuple[list, list[np.ndarray]]:
    """The ids of the queries, and the distinct term hashes of each."""
    terms: dict = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = wa.split_words(batch["text"], 0, len(batch), SEPARATORS, lower=True)
            yield pa.RecordBatch.from_arrays([batch["item_id"], wa.packed(words.hash, words.first)], names=["item_id", "hashes"])

    kind = asked.schema["item_id"].dataType.simpleString()
    for row in asked.mapInArrow(run, f"item_id {kind}, hashes binary").collect():
        terms.setdefault(row["item_id"], []).append(np.frombuffer(row["hashes"], np.uint64))
    return list(terms), [np.unique(np.concatenate(t)) for t in terms.values()]


def _build(wanted):
    """Index texts: per segment its documents with their number of terms, and the postings of the wanted terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = wanted.value[0]
        for batch in batches:
            for at, to in wa.slices(batch["text"], SEGMENT_BYTES):
                yield _segment(batch["doc_id"].slice(at, to - at).to_numpy(), batch["text"], at, to, vocabulary)

    return run


def _segment(ids: np.ndarray, texts: pa.Array, at: int, to: int, vocabulary: np.ndarray) -> pa.RecordBatch:
    words = wa.split_words(texts, at, to, SEPARATORS, lower=True)
    size = np.diff(words.first)
    order = np.argsort(ids, kind="stable")  # equal scores then stand in the order of ids
    order = order[size[order] > 0]
    place = np.zeros(len(size), np.int64)
    place[order] = np.arange(len(order))
    term = np.minimum(np.searchsorted(vocabulary, words.hash), max(len(vocabulary) - 1, 0))
    known = np.flatnonzero(vocabulary[term] == words.hash) if len(vocabulary) else term[:0]
    key, uses = np.unique(term[known] * len(size) + place[words.row[known]], return_counts=True)
    term, place = np.divmod(key, max(len(size), 1))
    bounds = wa.runs(term) if len(term) else np.zeros(1, np.int64)
    columns = (ids[order], size[order].astype(np.int32), term[bounds[:-1]].astype(np.int32), np.diff(bounds).astype(np.int32))
    columns = (*columns, place.astype(np.int32), uses.astype(np.int32))
    cells = [wa.packed(c, np.array([0, len(c)])) for c in columns]
    totals = [pa.array([len(order)], pa.int64()), pa.array([int(size.sum())], pa.int64())]
    names = ["n_docs", "n_terms", "docs", "sizes", "terms", "counts", "places", "uses"]
    return pa.RecordBatch.from_arrays([*totals, *cells], names=names)


def _total(n: int):
    """How many documents of a task's segments hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(n, np.int64)
        for batch in batches:
            np.add.at(docs, wa.unpacked(batch["terms"], np.int32), wa.unpacked(batch["counts"], np.int32))
        term = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(docs[term])], names=["term", "docs"])

    return run


def _weights(n_docs: int, terms: np.ndarray, docs: np.ndarray, size: int) -> np.ndarray:
    """A term's weight: a thousand times the logarithm of how rare it is among documents, rounded down."""
    weights = np.zeros(size, np.int64)
    weights[terms] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in docs]
    return weights


def _impacts(weight: np.ndarray, uses: np.ndarray, size: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to the score of a document of ``size`` terms that uses it ``uses`` times."""
    length = 10 + 90 * size.astype(np.int64) * n_docs // max(n_terms, 1)
    return weight * (1_000_000_000 * uses // (1000 * uses + 8 * length))


class Postings(NamedTuple):
    """The posting lists of one segment end to end, and sparse tables over them."""

    docs: np.ndarray
    bounds: np.ndarray  # per term of the segment, and one past the last: where its list begins
    key: np.ndarray  # list and document place of each posting, ascending
    place: np.ndarray
    impact: np.ndarray
    highest: np.ndarray  # row i, column j: which of the 2**i postings from j on has the largest impact

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting of largest impact between each start and end; any posting where there is none."""
        level = np.maximum(np.frexp((end - start).astype(np.float64))[1] - 1, 0)
        first = self.highest[level, np.minimum(start, len(self.place) - 1)]
        last = self.highest[level, np.maximum(end - (1 << level), 0)]
        return np.where(self.impact[last] > self.impact[first], last, first)


def _postings(row: dict, weights: np.ndarray, n_docs: int, n_terms: int) -> tuple[np.ndarray, Postings]:
    """The terms of a stored segment, and their postings."""
    read = lambda name, kind: np.frombuffer(row[name], kind)
    docs, terms, counts = read("docs", np.int64), read("terms", np.int32), read("counts", np.int32).astype(np.int64)
    place, uses = read("places", np.int32).astype(np.int64), read("uses", np.int32).astype(np.int64)
    impact = _impacts(np.repeat(weights[terms], counts), uses, read("sizes", np.int32)[place], n_docs, n_terms)
    levels = [np.arange(len(impact), dtype=np.int32)]
    while 2 << len(levels) - 1 <= max(counts, default=0):
        half, below = 1 << len(levels) - 1, levels[-1]
        other = np.append(below[half:], below[-half:])
        levels.append(np.where(impact[other] > impact[below], other, below))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    key = np.repeat(np.arange(len(terms)), counts) * (len(docs) + 1) + place
    return terms, Postings(docs, bounds, key, place, impact, np.array(levels))


def _find(wanted, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Search all segments of a task for every query; what one segment holds raises the bar for the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = wanted.value[1]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in batch.to_pylist():
                terms, postings = _postings(row, weights, n_docs, n_terms)
                for i, query in enumerate(queries):
                    lists = np.flatnonzero(np.isin(terms, query, assume_unique=True))
                    if len(lists):
                        best[i] = _best(postings, lists, k, *best[i])
        item = np.repeat(np.arange(len(queries)), [len(s) for s, _ in best])
        columns = [item, *(np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item", "doc_id", "score"])
        wa.release_memory()

    return run


def _best(postings: Postings, lists: np.ndarray, k: int, scores: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the known ``docs`` with ``scores`` and the segment's documents, best first.

    Each open stretch has a row in ``start`` and ``end``, the part of every list that falls into it.
    """
    size = len(postings.docs)
    start, end = postings.bounds[lists][None], postings.bounds[lists + 1][None]
    low = np.zeros(1, np.int64)  # the first document of each stretch
    bound, split = _bounds(postings, start, end)
    while len(bound):
        bar, last = (scores[k - 1], docs[k - 1]) if len(scores) >= k else (1, np.iinfo(np.int64).max)
        open_ = (bound > bar) | ((bound == bar) & (postings.docs[np.minimum(low, size - 1)] <= last))
        start, end, low, bound, split = (x[open_] for x in (start, end, low, bound, split))
        if not len(bound):
            break
        if len(bound) > SPLITS:
            order = np.argpartition(-bound, SPLITS)
            start, end, low, bound, split = (x[order] for x in (start, end, low, bound, split))
        now, rest = slice(None, SPLITS), slice(SPLITS, None)
        # Where each list reaches the document at which its stretch is split, and where it has passed it.
        at = np.searchsorted(postings.key, lists * (size + 1) + split[now, None])
        at = np.clip(at, start[now], end[now])
        inside = at < end[now]
        after = at + (inside & (postings.place[np.minimum(at, len(postings.place) - 1)] == split[now, None]))
        score = np.where(after > at, postings.impact[np.minimum(at, len(postings.impact) - 1)], 0).sum(1)
        scores, docs = np.concatenate([scores, score]), np.concatenate([docs, postings.docs[split[now]]])
        top = np.lexsort((docs, -scores))[:k]
        scores, docs = scores[top], docs[top]
        left, right = np.concatenate([start[now], after]), np.concatenate([at, end[now]])
        first = np.concatenate([low[now], split[now] + 1])
        highest, where = _bounds(postings, left, right)
        start, end = np.concatenate([left, start[rest]]), np.concatenate([right, end[rest]])
        low, bound = np.concatenate([first, low[rest]]), np.concatenate([highest, bound[rest]])
        split = np.concatenate([where, split[rest]])
    return scores[scores > 0], docs[scores > 0]


def _bounds(postings: Postings, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch: no document there can score higher than this, and the one where a list has its largest impact."""
    largest = postings.largest(start, end)
    impact = np.where(end > start, postings.impact[largest], 0)
    chosen = impact.argmax(1)
    return impact.sum(1), postings.place[largest[np.arange(len(largest)), chosen]]
