"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

A fingerprint holds, bit by bit, the majority of a text's shingle hashes. Equal fingerprints count once
from then on. To find those within the radius, the 64 bits are cut into blocks: two fingerprints that differ
in ``radius`` bits agree on all other blocks, so each one joins a group per choice of agreeing blocks. Within
a group a BK-tree holds the fingerprints: a child hangs on its parent by their distance in bits, and a search
follows only the edges that can lead into the radius. A group answers with one link per fingerprint, to the
first of those it hangs together with, so links never outnumber fingerprints and groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm import word_arrays as wa
from arenalytics.llm.components import connected_components
from arenalytics.sources.tables import materialize

#: Seed of the shingle hash.
SEED = 42


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and group of every document of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` that can
    be reached over links of at most ``radius`` differing bits. A text with fewer words than a shingle is one
    shingle; without words, and for a null text, the fingerprint is zero and links like any other. A null
    ``doc_id`` is linked too but names no group. Repeated rows each get their row. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    placed = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = placed.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t or "", shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )
            wa.release_memory()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def fingerprint(text: str, shingle: int) -> int:
    """Majority bits over the XXH64 hashes of a text's shingles; the letters A to Z are folded."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    digest, total = xxhash.xxh64_digest, np.zeros(64, np.int64)
    n = len(words) - size + 1
    for at in range(0, n, 1 << 16):  # a long text's bits are unpacked piece by piece
        runs = zip(*(words[at + i : min(n, at + (1 << 16)) + i] for i in range(size)))
        bits = np.unpackbits(np.frombuffer(b"".join([digest(b" ".join(r), SEED) for r in runs]), np.uint8))
        total += _column_sums(bits.reshape(-1, 64))
    return int.from_bytes(np.packbits(2 * total > n).tobytes(), "big")


def _column_sums(bits: np.ndarray) -> np.ndarray:
    """Sums of 0/1 columns; up to 255 rows fit a byte, so most additions are on bytes."""
    whole = len(bits) // 255 * 255
    parts = bits[:whole].reshape(-1, 255, 64).sum(1, dtype=np.uint8) if whole else bits[:0]
    return parts.sum(0, dtype=np.int64) + bits[whole:].sum(0, dtype=np.uint8)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (left, right) that connect all distinct fingerprints within ``radius`` bits of each other."""
    if not 0 <= radius <= 6:
        raise ValueError("the radius must be 0 to 6 bits")
    blocks = radius + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [
        sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        for chosen in combinations(range(blocks), blocks - radius)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    shards = 4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = prints.select("fingerprint", F.explode(F.transform(keys, lambda k: F.xxhash64(k))).alias("block"))

    def run(table: pa.Table) -> pa.Table:
        block, own = table["block"].to_numpy(), table["fingerprint"].to_numpy()
        order = np.lexsort((own, block))
        block, own = block[order], own[order]
        bounds = wa.runs(block)
        left, right = [], []
        for at in np.flatnonzero(np.diff(bounds) > 1):
            group = own[bounds[at] : bounds[at + 1]]
            for a, b in cluster(group.view(np.uint64).tolist(), radius):
                left.append(group[a])
                right.append(group[b])
        return pa.table({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})

    dealt = dealt.withColumn("shard", F.pmod("block", F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(run, "left long, right long")


def cluster(prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links, by position, that hang together whatever lies within ``radius`` bits, by a growing BK-tree."""
    children: list[dict[int, int]] = [{}]
    head = list(range(len(prints)))

    def first(i: int) -> int:
        while head[i] != i:
            head[i] = head[head[i]]
            i = head[i]
        return i

    for i in range(1, len(prints)):
        own, stack = prints[i], [0]
        while stack:
            node = stack.pop()
            away = (own ^ prints[node]).bit_count()
            if away <= radius and (a := first(node)) != (b := first(i)):
                head[max(a, b)] = min(a, b)
            stack += [child for edge, child in children[node].items() if away - radius <= edge <= away + radius]
        node = 0
        while (away := (own ^ prints[node]).bit_count()) in children[node]:
            node = children[node][away]
        children[node][away] = i
        children.append({})
    return ((i, first(i)) for i in range(len(prints)) if first(i) != i)
