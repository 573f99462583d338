"""Secret spans against Python's own regular expressions. All credentials here are made up for the test."""

import random
import re

from arenalytics.llm.secrets import RULES, find_secrets, trigram_query


def brute(text):
    found = []
    for rank, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), rank, rule.kind, m.end()))
    return sorted(found)


def test_matches_python(spark):
    rng = random.Random(2)
    parts = [
        "PassWord: 'hunter2hunter'", "token=abc", "secret: token :abcdef", "api_key=\"A/b+c_d.e=f-\"", "APIKEY = zzzzzzz",
        "AKIA" + "A1" * 8, "AKIAAKIA" + "B" * 12, "AKIA12", "0123456789abcdef" * 2, "deadbeef", "ghp_" + "a1B2" * 9,
        "xoxb-1234567890-ab", "-----BEGIN RSA PRIVATE KEY-----", "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl",
        "AIza" + "x" * 35, "日本é😀", "passwd=", "ſecret=abcdefgh", "\n", " ",
    ]
    rows = [(None, "token=abcdefg"), (1, None), (2, "")] + [(3, "secret=first1"), (3, "nothing")]
    rows += [(i, "".join(rng.choice(parts) + rng.choice(["", " ", ","]) for _ in range(9))) for i in range(10, 90)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, kinds string")
    got = sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in find_secrets(docs).collect()), key=str)
    assert got == sorted(((i, brute(t)) for i, t in rows), key=str)
    assert find_secrets(docs.limit(0)).collect() == []


def test_trigram_queries():
    assert trigram_query("[0-9a-f]+") == []
    assert trigram_query("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]]
    assert trigram_query("(abc|xyz1)[a-z]*tail") == [[{"abc"}, {"xyz", "yz1"}], [{"tai", "ail"}]]
    assert trigram_query("ab(c|d*)") == []
