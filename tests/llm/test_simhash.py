"""Fingerprints and groups against a plain reading of their definition."""

import random

import xxhash

from arenalytics.llm.components import connected_components
from arenalytics.llm.simhash import near_duplicates


def plain_print(text):
    words = (text or "").encode().lower().split()
    n = max(1, len(words) - 2)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(n)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_matches_plain_reading(spark):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "ONE"), (5, "one"), (6, "one two"), (7, "Éa b c")]
    for i in range(10, 70):
        words = [str(rng.randrange(1000)) for _ in range(300)]
        for copy in range(rng.choice([1, 1, 2, 4])):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(300)] = "x"
            rows.append((10 * i + copy, "\t".join(changed)))
    docs = spark.createDataFrame([(i, t, "n") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: plain_print(t) for i, t in rows}
    groups = plain_groups(prints, 2)
    assert len({*groups.values()}) < len({*prints.values()})
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (9, "a b c"), (9, "a b c"), (None, "zz")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 9), (9, 9), (9, 9)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id AS left", "id - 1 AS right")
    got = connected_components(links).collect()
    assert {r.root for r in got} == {0} and len(got) == 200
