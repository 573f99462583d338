"""Repeated passages against a brute-force reading of the rule."""

import random

import pytest

from arenalytics.llm.substring_dedup import remove_repeats


def brute(rows, window):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and first[tuple(words[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc_id, len(words), len(gone), kept))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [2, 5, 10])
def test_matches_brute_force(spark, window):
    rng = random.Random(window)
    passage = [rng.choice("abcdefgh") * 3 for _ in range(60)]
    rows = [(None, " ".join(passage)), (3, None), (4, ""), (5, " \n\t "), (6, "é x " * 12), (7, "é x " * 11)]
    for doc_id in range(10, 60):
        words = [rng.choice(["x", "yy", "zzz", "é", "日本"]) + str(rng.randrange(40)) for _ in range(rng.randrange(40))]
        cut = rng.randrange(50)
        at = rng.randrange(len(words) + 1)
        words[at:at] = passage[cut : cut + rng.randrange(25)]
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [rows[-1], (rows[-1][0], rows[-2][1]), (1000, rows[-1][1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, hashes int").repartition(3)
    got = sorted((tuple(r) for r in remove_repeats(docs, window).collect()), key=str)
    assert got == brute(rows, window)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).collect() == []
