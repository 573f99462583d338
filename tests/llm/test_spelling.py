"""Spelling variants against comparing every two words."""

import random
import re
from collections import Counter

from arenalytics.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(texts, least_letters, least_uses, ratio):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    words = {w: n for w, n in count.items() if len(w) >= least_letters and n >= least_uses}
    form, others = {}, {}
    for w, n in words.items():
        others[w] = sorted((-words[o], o) for o in words if near(w, o))
        best = others[w][0] if others[w] else None
        form[w] = best[1] if best and -best[0] >= ratio * n else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(others[w]), words.get(form[w])))
    return sorted(out, key=str)


def test_matches_comparing_every_two_words(spark, monkeypatch):
    rng = random.Random(4)
    stems = ["".join(rng.choices("abcdeéÀü", k=rng.randrange(3, 12))) for _ in range(60)] + ["éééé", "x" * 300]
    words = [(s, 125) for s in stems]
    for s in stems:
        for weight in (25, 5, 1, 1):
            i = rng.randrange(len(s))
            s = s[:i] + rng.choice(["", "a", "é", "Z"]) + s[i + rng.randrange(2) :]
            words.append((s, weight))
    texts = [None, "", "a", "naïve—Naïve×NAÏVE", "日本語 Ωmega"]
    for _ in range(300):
        texts.append(rng.choice([" ", ", ", "1", "\n"]).join(rng.choices([w for w, _ in words], [n for _, n in words], k=40)))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(4)
    for size in (4_000, 3):  # in one part each, and in many
        monkeypatch.setattr(spelling, "BLOCK_WORDS", size)
        found = spelling.spelling_variants(docs, least_letters=4, least_uses=2, ratio=3)
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        got = sorted((tuple(r) for r in found.collect()), key=str)
        assert got == brute(texts, 4, 2, 3)
    assert any(r[1] and r[2] != r[1] for r in got)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
