"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from arenalytics.llm import search
from arenalytics.llm.queries import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return TERM.findall(folded)


def brute(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(terms(text))
    out = []
    for item, words in asked.items():
        scored = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n // total
            score = 0
            for t in words & c.keys():
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                score += w * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_matches_scoring_every_document(spark, tmp_path):
    rng = random.Random(5)
    pool = [f"{a}{b}" for a in "abcdefghij" for b in ("", "é", "1", "zz")]
    weights = [1 / (i + 1) for i in range(len(pool))]
    docs = [(i * 7 % 1000, " ".join(rng.choices(pool, weights, k=rng.randrange(1, 60)))) for i in range(400)]
    docs += [(2000 + i, docs[3][1].upper()) for i in range(30)]  # ties
    docs += [(None, "a b c"), (5000, None), (5001, ""), (5002, "--- !"), (5003, "a " * 50_000), (5003, "b a")]
    items = [(i, "-".join(rng.choices(pool, k=12))) for i in range(25)]
    items += [(90, docs[3][1]), (91, None), (92, "nowhere"), (93, "a"), (93, "J1 j1")]
    spark.createDataFrame([(i, t, "k") for i, t in docs], "doc_id long, text string, rank string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = ranked_documents(spark, str(tmp_path))
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == brute(docs, items)


def test_one_segment_of_many_stretches():
    rng = np.random.default_rng(1)
    impact = rng.integers(0, 50, 500)
    counts = [300, 1, 199]
    place = np.concatenate([np.sort(rng.choice(400, n, replace=False)) for n in counts])
    row = {
        "docs": np.arange(400).tobytes(), "sizes": np.full(400, 9, np.int32).tobytes(),
        "terms": np.arange(3, dtype=np.int32).tobytes(), "counts": np.array(counts, np.int32).tobytes(),
        "places": place.astype(np.int32).tobytes(), "uses": (impact + 1).astype(np.int32).tobytes(),
    }
    terms, postings = search._postings(row, np.array([3, 1, 2]), 400, 3600)
    for a, b in rng.integers(0, 300, (50, 2)):
        a, b = min(a, b), max(a, b) + 1
        assert postings.impact[postings.largest(np.array([a]), np.array([b]))[0]] == postings.impact[a:b].max()
    total = np.bincount(place, postings.impact, 400).astype(np.int64)
    want = sorted((-s, d) for d, s in enumerate(total) if s)[:20]
    none = np.zeros(0, np.int64)
    scores, docs = search._best(postings, np.arange(3), 20, none, none)
    assert list(zip((-scores).tolist(), docs.tolist())) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a b")], "item_id string, text string")
    assert search.best_documents(docs, items).collect() == []
    full = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert search.best_documents(full, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in search.best_documents(full, items).collect()] == [("x", 1, 1)]
