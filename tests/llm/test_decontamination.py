"""Benchmark passages against a brute-force reading of the rule."""

import random
import re

import pytest

from arenalytics.llm import decontamination
from arenalytics.llm.decontamination import find_leaks


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(docs, items, window):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            size = min(window, len(own))
            known = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
            for i in range(len(words) - size + 1 if size else 0):
                if tuple(words[i : i + size]) in known:
                    hit.update(range(i, i + size))
                    found.update([] if item is None else [str(item)])
        out.append((doc_id, len(words), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("limit", [decontamination.BROADCAST_ENTRIES, 0])
def test_matches_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_ENTRIES", limit)
    rng = random.Random(1)
    draw = lambda n: [rng.choice(["Ab", "cd", "é1", "x", "Y", "日"]) + str(rng.randrange(9)) for _ in range(n)]
    items = [(i, " ".join(draw(rng.choice([12, 25])))) for i in range(12)]
    items += [(100, items[0][1]), (101, "Tiny Item"), (102, None), (103, "--"), (None, items[1][1]), (2, "one, two three")]
    docs = [(1, None), (2, ""), (3, "a tiny-ITEM a"), (4, "tiny tiny item one two"), (None, items[3][1])]
    for doc_id in range(10, 60):
        words = draw(rng.randrange(30))
        passage = rng.choice(items[:12])[1].split()
        at = rng.randrange(len(passage))
        docs.append((doc_id, rng.choice([" ", ", ", "\n"]).join(words + passage[at : at + 14] + draw(3))))
    docs += [docs[-1], (docs[-1][0], docs[-2][1])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, size int").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((tuple(r) for r in find_leaks(frame, tests).collect()), key=str) == brute(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, tests).collect()] == [(1, 2, 0, [], False)]
    assert find_leaks(docs.limit(0), tests).collect() == []
