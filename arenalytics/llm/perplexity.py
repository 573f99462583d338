"""Quality rules: fixed limits on length and repetition, then n-gram perplexity bands per language.

The language model is a modified Kneser-Ney model over pairs of words (``pair_model``), which grows with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm import pair_model as pm
from arenalytics.llm import word_arrays as wa
from arenalytics.llm.text_stats import text_stats
from arenalytics.sources.tables import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Widest band on each side of a language's median, in spreads of its texts, and the least spread that counts.
BAND, LEAST_SPREAD = 6.0, 0.01
#: Words at which chance still makes up half of a text's squared distance from the median.
SETTLING_WORDS = 400
#: Bytes of text whose pairs are sent together.
SENT_BYTES = 4_000_000
#: Parts of a unit in which corrections are added up: whole numbers have the same sum in any order.
UNIT = 1 << 20


def quality_rules(docs: DataFrame, band: float = BAND) -> DataFrame:
    """The verdict on each document of ``docs`` (doc_id, text, lang).

    Returns ``doc_id``, the counts of ``COUNTS``, ``base_failed`` (under 50 words, or over half of the words in
    repeated 3-word runs), ``perplexity`` per word, and ``kept``: false if the base rules fail or if the
    perplexity lies outside its language's band. The band reaches ``band`` spreads from the median (median distance of
    the texts on that side, of the logarithm), measured on all texts that pass the base rules. Short texts stray further
    by chance, so their distance counts for less (``SETTLING_WORDS``). Texts that others repeat are easy to foretell, and
    to drop them for that would leave none of the copies. So the lower side judges each word by how many different words
    it follows in the corpus, to which copies add nothing.

    A null text is empty; a text of fewer than two words has no perplexity and fails the base rules. A null ``lang`` is a
    language of its own. Repeated rows each get their row. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
    )
    scored = materialize(_score(texts)).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    passed = scored.filter(~F.col("base_failed")).select("lang", "surprise", "common", "n_words")
    settled = F.sqrt(F.col("n_words") / (F.col("n_words") + SETTLING_WORDS))
    above, below = (F.col("surprise") - F.col("median")) * settled, (F.col("usual") - F.col("common")) * settled
    middle = passed.groupBy("lang").agg(
        F.percentile_approx("surprise", 0.5, 1000).alias("median"), F.percentile_approx("common", 0.5, 1000).alias("usual")
    )
    away = _join_by_language(passed, middle, "inner").select(
        "lang", "median", "usual", F.when(above >= 0, above).alias("above"), F.when(below >= 0, below).alias("below")
    )
    bands = away.groupBy("lang").agg(
        *(F.first(c).alias(c) for c in ("median", "usual")),
        *((band * F.greatest(F.percentile_approx(side, 0.5, 1000), F.lit(LEAST_SPREAD))).alias(f"most {side}") for side in ("above", "below")),
    )
    inside = (above <= F.col("most above")) & (below <= F.col("most below"))
    return _join_by_language(scored, bands, "left").select(
        "doc_id",
        *COUNTS,
        "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        F.exp("surprise").alias("perplexity"),
    )


def _join_by_language(texts: DataFrame, figures: DataFrame, how: str) -> DataFrame:
    """``texts`` with the ``figures`` of their language, of which one may hold most texts.

    Each row of ``figures`` is repeated once per shuffle partition, and the texts of a language are dealt over
    its copies, so that they don't meet in one task.
    """
    copies = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = texts.withColumn("copy", F.pmod(F.xxhash64(*texts.columns), F.lit(copies)))
    repeated = figures.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")))
    return dealt.join(repeated, ["lang", "copy"], how).drop("copy")


def _keys(ids: pa.Array, words: wa.Words) -> np.ndarray:
    """One key per row from its id and its words: rows with equal keys have equal perplexity."""
    place = np.arange(len(words.row), dtype=np.uint64)
    total = np.zeros(len(words.row) + 1, np.uint64)
    np.cumsum(wa.mix(words.hash + place - words.first[words.row].astype(np.uint64)), out=total[1:])
    own = total[words.first[1:]] - total[words.first[:-1]]
    return wa.mix(own + wa.mix(ids.fill_null(-1).to_numpy().view(np.uint64))).view(np.int64)


def _message(bucket: int, block: int, cell: bytes, pairs: bytes | None) -> pa.RecordBatch:
    """What a block of texts sends to one bucket: its pairs and how many each text has, or the keys of its texts."""
    columns = [pa.array([bucket], pa.int32()), pa.array([block]), pa.array([cell], pa.binary()), pa.array([pairs], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "block", "cell", "pairs"])


def _add_up(table: pa.Table) -> pa.Table:
    """The correction of each text of a block, from all buckets that answered."""
    keys = [k for k in table["keys"].to_pylist() if k is not None]
    if len(keys) != 1:
        raise RuntimeError("the texts came in another order when a lost block was made anew")
    keys = np.frombuffer(keys[0], np.int64)
    total = np.zeros(len(keys), np.int64)
    for cell in table["more"].drop_null():
        total += pm.restored(cell.as_py())
    return pa.table({"key": keys, "more": total})


def _score(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the counts of ``COUNTS`` and the mean ``surprise`` of each text's pairs of words.

    ``common`` is the mean surprise of the pairs' last words alone, whatever comes before them.

    Each task judges its texts by what it knows of words and frequent pairs. The other pairs go to their buckets, which
    answer with one correction per text for those that came up before.
    """
    buckets = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = texts.sparkSession.sparkContext.broadcast(pm.learn(texts, buckets))

    def rare_pairs(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, bytes]:
        """The row and number of each pair that isn't frequent, and the keys of the texts, read in small slices."""
        rows, found, keys = [], [], []
        for at, to in wa.slices(texts["text"]):
            words = wa.split_words(texts["text"], at, to, lower=True)
            row, pairs = pm.pairs_of(words, model.value.words)
            away = ~pm.frequent_counts(model.value, pairs)[0]
            rows.append(row[away] + at)
            found.append(pairs[away])
            keys.append(_keys(texts["doc_id"].slice(at, to - at), words))
        return np.concatenate(rows), np.concatenate(found), np.concatenate(keys).tobytes()

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sent = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, to in wa.slices(batch["text"], SENT_BYTES):
                row, pairs, keys = rare_pairs(batch.slice(at, to - at))
                # Should a lost block be made anew from texts in another order, it has another number.
                block, sent = zlib.crc32(keys, sent) | task << 32, sent + 1
                bucket = pm.bucket_of(pairs, buckets)
                order = np.lexsort((pairs, row, bucket))
                yield _message(block % buckets, block, keys, None)
                for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
                    sizes = np.bincount(row[own], minlength=to - at)
                    yield _message(bucket[own[0]], block, pm.squeezed(sizes), pm.squeezed(pairs[own]))

    def correct(table: pa.Table) -> pa.Table:
        keys = table.filter(table["pairs"].is_null())
        asked = table.filter(table["pairs"].is_valid())
        parts = [pm.restored(c.as_py()) for c in asked["pairs"]]
        pairs = np.concatenate([np.zeros(0, np.int64), *parts])
        distinct, at, n = np.unique(pairs, return_inverse=True, return_counts=True)
        more = pm.surprise(model.value, distinct, n) - pm.surprise(model.value, distinct, np.ones_like(n))
        more = np.split(np.rint(more * UNIT).astype(np.int64)[at], np.cumsum([len(p) for p in parts])[:-1])
        answers = []
        for cell, own in zip(asked["cell"], more):
            sizes = pm.restored(cell.as_py())
            total = np.concatenate([[0], np.cumsum(own)])
            answers.append(pm.squeezed(np.diff(total[np.cumsum(sizes)], prepend=0)))
        return pa.table(
            {
                "block": pa.chunked_array([*keys["block"].chunks, *asked["block"].chunks], pa.int64()),
                "keys": pa.array([*keys["cell"].to_pylist(), *[None] * len(answers)], pa.binary()),
                "more": pa.array([*[None] * len(keys), *answers], pa.binary()),
            }
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in wa.slices(batch["text"]):
                stats = text_stats(batch["text"], at, to)
                words = wa.split_words(batch["text"], at, to, lower=True)
                row, pairs = pm.pairs_of(words, model.value.words)
                _, n = pm.frequent_counts(model.value, pairs)
                ids = batch["doc_id"].slice(at, to - at)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        batch["lang"].slice(at, to - at),
                        *(pa.array(stats[c], pa.int64()) for c in COUNTS),
                        pa.array(_keys(ids, words)),
                        pa.array(np.bincount(row, pm.surprise(model.value, pairs, n), to - at).astype(np.float64)),
                        pa.array(np.bincount(row, pm.single_surprise(model.value, pairs), to - at).astype(np.float64)),
                        pa.array(np.bincount(row, minlength=to - at)),
                    ],
                    names=["doc_id", "lang", *COUNTS, "key", "known", "alone", "n_pairs"],
                )

    columns = ", ".join(f"{c} long" for c in COUNTS)
    counted = texts.mapInArrow(count, f"doc_id long, lang string, {columns}, key long, known double, alone double, n_pairs long")
    sent = texts.select("doc_id", "text").mapInArrow(rare, "bucket int, block long, cell binary, pairs binary")
    answers = sent.groupBy("bucket").applyInArrow(correct, "block long, keys binary, more binary")
    # Repeated rows share a key, and have the same correction.
    more = answers.groupBy("block").applyInArrow(_add_up, "key long, more long").groupBy("key").agg(F.max("more").alias("more"))
    total = F.col("known") + F.coalesce("more", F.lit(0)) / UNIT
    surprise, common = (F.when(F.col("n_pairs") > 0, c / F.col("n_pairs")) for c in (total, F.col("alone")))
    return counted.join(more, "key", "left").select("doc_id", "lang", *COUNTS, surprise.alias("surprise"), common.alias("common"))
