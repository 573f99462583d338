"""A quality score for texts: a generalised additive model with pairwise interactions.

The score is a sum of table lookups: one table per feature, and one per chosen pair of features. Boosting
visits the features in turn; each visit fits a shallow tree to what the tables still miss and adds it, a
little at a time, to that feature's table. Then the pairs that explain most of the rest get tables of their
own in the same way. Scoring adds up table cells for all rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.llm import word_arrays as wa
from arenalytics.llm.text_stats import text_stats
from arenalytics.sources.tables import materialize

#: Labelled texts that the model is fitted on at most: an even draw by a hash of their id.
SAMPLE_ROWS = 50_000
FEATURES = tuple(
    "length word_length symbols upper digits stops exclaims bars line_words repeated_lines repeated_words "
    "distinct_words".split()
)
BINS, PAIR_BINS, PAIRS, ROUNDS, RATE = 32, 8, 4, 150, 0.1


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1, higher for good texts) of every document.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality (1 good, 0 bad). ``held_out`` is a condition
    on ``doc_id``: labels of rows for which it holds are never learned from. Features come from the text alone.

    A null text is an empty one; empty texts are scored like any other. Null labels and labels without a
    document are left out, repeated ones count again. With no labels or one class only, every score is the
    share of label 1, or 0.5 without labels. Repeated rows each get their row. Other columns are ignored.
    """
    featured = materialize(text_features(docs)).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
    known = featured.filter(~F.col("held_out")).join(known.filter("label IN (0, 1)"), "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), *FEATURES).limit(sample_rows).select("label", *FEATURES).toArrow()
    model = fit(np.column_stack([sample[f].to_numpy() for f in FEATURES]), sample["label"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([batch[f].to_numpy() for f in FEATURES])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(predict(model, rows))],
                names=["doc_id", "held_out", "score"],
            )

    return featured.mapInArrow(run, "doc_id long, held_out boolean, score double")


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the columns of ``FEATURES``: shares and averages, so that length has its own column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in wa.slices(batch["text"]):
                s = text_stats(batch["text"], at, to)
                chars, words, lines = (np.maximum(s[n], 1) for n in ("word_chars", "n_words", "n_lines"))
                values = [
                    np.log1p(s["n_words"]),
                    s["word_chars"] / words,
                    *(s[n] / chars for n in ("n_symbols", "n_upper", "n_digits", "n_stops", "n_exclaims", "n_bars")),
                    s["n_words"] / lines,
                    s["n_dup_lines"] / lines,
                    s["n_repeat_words"] / words,
                    s["n_distinct"] / words,
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, to - at), *(pa.array(v, pa.float64()) for v in values)],
                    names=["doc_id", *FEATURES],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


class Model(NamedTuple):
    """Bin edges per feature, the base score, and tables by feature or pair; a pair's cells lie in one row."""

    edges: list[np.ndarray]
    base: float
    tables: dict[tuple[int, ...], np.ndarray]


def _cells(binned: np.ndarray, key: tuple[int, ...]) -> np.ndarray:
    """The table cell of each row; pairs use coarser bins."""
    if len(key) == 1:
        return binned[:, key[0]]
    coarse = binned[:, list(key)] * PAIR_BINS // BINS
    return coarse[:, 0] * PAIR_BINS + coarse[:, 1]


def _binned(edges: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(edges)])


def predict(model: Model, rows: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row of features."""
    binned = _binned(model.edges, rows)
    total = np.full(len(rows), model.base)
    for key, table in model.tables.items():
        total += table[_cells(binned, key)]
    return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Tables that predict ``labels`` (0 or 1) from ``rows`` of features."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else c for c in rows.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = Model(edges, float(np.log(share / (1 - share))), {})
    if len(np.unique(labels)) < 2:
        return model
    binned, total = _binned(edges, rows), np.full(len(rows), model.base)
    _boost(model, [(i,) for i in range(rows.shape[1])], binned, labels, total)
    pairs = combinations(range(rows.shape[1]), 2)
    gains = {p: _step(binned, p, labels, total)[1] for p in pairs}
    _boost(model, sorted(gains, key=gains.get, reverse=True)[:PAIRS], binned, labels, total)
    return model


def _boost(model: Model, keys: list, binned: np.ndarray, labels: np.ndarray, total: np.ndarray) -> None:
    """Go through ``keys`` again and again, adding a small step to each one's table."""
    for _ in range(ROUNDS):
        for key in keys:
            step = RATE * _step(binned, key, labels, total)[0]
            model.tables[key] = model.tables.get(key, 0) + step
            total += step[_cells(binned, key)]


def _step(binned: np.ndarray, key: tuple[int, ...], labels: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, float]:
    """The values of a shallow tree over one table's cells, and how much it gains."""
    chance = 1 / (1 + np.exp(-total))
    shape = (BINS,) if len(key) == 1 else (PAIR_BINS, PAIR_BINS)
    cells, size = _cells(binned, key), int(np.prod(shape))
    slope = np.bincount(cells, labels - chance, size).reshape(shape)
    curve = np.bincount(cells, chance * (1 - chance), size).reshape(shape)
    values = np.zeros(shape)
    return values.ravel(), _grow(slope, curve, values, depth=2)


def _grow(slope: np.ndarray, curve: np.ndarray, values: np.ndarray, depth: int) -> float:
    """Split the cells where that gains most, ``depth`` times over, and write each part's value."""

    def worth(s, c):
        return s * s / (c + 1.0)

    best, cut = 1e-9, None
    if depth:
        for axis in range(slope.ndim):
            rest = tuple(a for a in range(slope.ndim) if a != axis)
            s, c = np.cumsum(slope.sum(rest)), np.cumsum(curve.sum(rest))
            gain = (worth(s, c) + worth(s[-1] - s, c[-1] - c) - worth(s[-1], c[-1]))[:-1]
            if len(gain) and gain.max() > best:
                best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        values[...] = slope.sum() / (curve.sum() + 1.0)
        return float(worth(slope.sum(), curve.sum()))
    axis, at = cut
    parts = [tuple(slice(None) if a != axis else side for a in range(slope.ndim)) for side in (slice(at), slice(at, None))]
    return sum(_grow(slope[p], curve[p], values[p], depth - 1) for p in parts)
