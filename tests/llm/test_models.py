"""Quality rules, learned scores and token counts on small texts with known answers."""

import math
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from arenalytics.llm import pair_model, queries, token_counts
from arenalytics.llm.perplexity import quality_rules
from arenalytics.llm.quality_model import quality_scores
from arenalytics.llm.toxicity import build_automaton, toxicity_scores


def texts(n, seed, extra=()):
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ka", "lo", "mi", "ren", "tu"]) for _ in range(rng.randrange(1, 4))) for _ in range(300)]
    return [" ".join([*(rng.choice(words) for _ in range(80)), *(rng.choice(extra) for _ in range(4 if extra else 0))]) for _ in range(n)]


def test_rule_counts_by_hand(spark):
    rows = [(1, "a b c\n\na b c\nx# é"), (2, None), (3, ""), (4, " \n"), (5, "a b c\r\na b c")]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], "doc_id long, text string, lang string, kept int")
    got = {r[0]: tuple(r)[1:8] for r in quality_rules(docs).collect()}
    assert got[1] == (8, 9, 1, 1, 6, True, False)
    assert got[2] == got[3] == got[4] == (0, 0, 0, 0, 0, True, False)
    assert got[5] == (6, 6, 0, 0, 6, True, False)  # the first line ends in a carriage return, the second doesn't
    assert quality_rules(docs.limit(0)).collect() == []


def test_strange_texts_leave_the_band(spark):
    rng = random.Random(9)
    noise = " ".join("".join(chr(rng.randrange(33, 127)) for _ in range(5)) for _ in range(90))
    rows = [(i, t, "x") for i, t in enumerate(texts(200, 1))] + [(999, noise, "x")]
    kept = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(999) and sum(kept.values()) >= 198


def test_real_words_in_senseless_order_leave_the_band(spark):
    rng = random.Random(4)
    sentences = [t.split()[:8] for t in texts(150, 5)]
    prose = lambda: [w for _ in range(40) for w in rng.choice(sentences)]
    rows = [(i, " ".join(prose()), "x") for i in range(200)]
    rows += [(i, " ".join(rng.sample(words := prose(), len(words))), "x") for i in (998, 999)]
    rows += rows[:1]
    judged = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(judged) == 203 and not any(r.base_failed for r in judged if r.doc_id > 900)
    assert sum(r.kept for r in judged if r.doc_id < 900) >= 195 and not any(r.kept for r in judged if r.doc_id > 900)


def brute_surprise(rows, rare=1 << 20):
    """Mean surprise per text of a smoothed model of word pairs, each pair judged without one occurrence of its own.

    Words that make up at most one in ``rare`` are one word, and share its probability evenly.
    """
    words = Counter(w for r in rows for w in r)
    folded = {w for w, n in words.items() if n * rare <= words.total()}
    rows = [["*" if w in folded else w for w in r] for r in rows]
    pairs = Counter(p for words in rows for p in zip(words, words[1:]))
    befores = Counter(b for _, b in pairs)

    def discounts(counts):
        n = [0, *(sum(c == i for c in counts.values()) for i in (1, 2, 3, 4))]
        if not all(n[1:]):
            return [0, 0.5, 0.75, 0.9]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.05), i - 0.05) for i in (1, 2, 3))]

    high, low = discounts(pairs), discounts(befores)
    spared = sum(low[min(c, 3)] for c in befores.values())

    def surprise(a, b):
        before = befores[b] - (pairs[a, b] == 1)
        single = (before - low[min(before, 3)] + spared / len(befores)) / len(pairs)
        left = {p: n - (p == (a, b)) for p, n in pairs.items() if p[0] == a}
        share = math.log(len(folded)) if b == "*" else 0
        if not (total := sum(left.values())):
            return share - math.log(single)
        own = left[a, b] - high[min(left[a, b], 3)]
        return share - math.log((own + sum(high[min(n, 3)] for n in left.values()) * single) / total)

    return [sum(surprise(*p) for p in zip(w, w[1:])) / (len(w) - 1) if len(w) > 1 else None for w in rows]


@pytest.mark.parametrize("word, frequent", [(1 << 20, 1), (1 << 20, 1000), (12, 100), (1, 100)])
def test_perplexity_matches_brute_force(spark, monkeypatch, word, frequent):
    monkeypatch.setattr(pair_model, "FREQUENT_WORD", word)
    monkeypatch.setattr(pair_model, "FREQUENT_PAIR", frequent)
    rng = random.Random(6)
    rows = [[rng.choice("aabbbcdefghijklmnop") for _ in range(rng.randrange(12))] for _ in range(40)]
    docs = spark.createDataFrame([(i, " ".join(w), "x") for i, w in enumerate(rows)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.perplexity for r in quality_rules(docs).collect()}
    for i, expected in enumerate(brute_surprise(rows, word)):
        assert got[i] == (None if expected is None else pytest.approx(math.exp(expected)))


def test_quality_is_learned_from_the_other_rows(spark):
    rows = [(i, t if i % 2 else t.replace(" ", "$$ "), i % 2) for i, t in enumerate(texts(400, 2))]
    table = spark.createDataFrame([*rows, (1000, None, None)], "doc_id long, text string, quality int")
    held_out = F.col("doc_id") % 5 == 0
    got = [r for r in quality_scores(table.drop("quality"), table.drop("text"), held_out).collect() if r.doc_id < 1000]
    assert len(got) == 400 and all((r.score >= 0.7) == bool(r.doc_id % 2) for r in got if r.held_out)
    lone = quality_scores(table, table.limit(0), held_out).select("score").distinct().collect()
    assert [r.score for r in lone] == [0.5]


def test_toxic_terms_are_learned_and_misspellings_caught(spark):
    clean, toxic = texts(200, 3), texts(200, 3, ["grumblefoot", "vexling"])  # invented insults
    rows = [(i, t, i % 2) for i, t in enumerate(x for pair in zip(clean, toxic) for x in pair)]
    table = spark.createDataFrame([*rows, (1001, "You GRUMBLEFOOT!", None), (1000, None, None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity_scores(table, table, F.col("doc_id") % 5 == 0).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(0, 400, 5))
    assert scores[1001] > 0.5 > scores[1000]


def read(automaton, word):
    state = 1
    for letter in word:
        state = automaton.steps[state, automaton.letters[ord(letter)]]
    return automaton.found[state]


def test_automaton_reads_terms_edits_and_beginnings():
    automaton = build_automaton(["idiot", "scum", "vequ*"])
    exact, edited = ("idiot", "scum", "vequ", "vequonda"), ("idot", "idi0t", "idioot", "xidiot", "diot", "idio")
    assert {read(automaton, w) for w in exact} == {1} and {read(automaton, w) for w in edited} == {2}
    assert {read(automaton, w) for w in ("idt", "scm", "veq", "", "idixxt")} == {0}


def test_words_under_a_beginning_stay_open_to_edits(spark):
    automaton = build_automaton(["idio*", "idiot", "idiots", "vexli*", "vexli"])
    assert {read(automaton, w) for w in ("idiot", "idiots", "idiotic", "vexli", "vexling")} == {1}
    assert {read(automaton, w) for w in ("1diot", "idi0ts", "idot", "vexl1")} == {2}

    clean, toxic = texts(200, 7), [t + (" idiot", " idiots")[i % 2] for i, t in enumerate(texts(200, 8))]
    rows = [(i, t, i % 2) for i, t in enumerate(x for pair in zip(clean, toxic) for x in pair)]
    probes = [(1000 + i, f"you {w}", None) for i, w in enumerate(["idiotic", "1diot", "idi0t", "idot", "idol"])]
    table = spark.createDataFrame([*rows, *probes], "doc_id long, text string, toxic int")
    scored = {r.doc_id: (r.plain, r.misspelled) for r in toxicity_scores(table, table, F.lit(False)).collect()}
    assert [scored[1000 + i] for i in range(5)] == [(1, 0), (0, 1), (0, 1), (0, 1), (0, 0)]


def test_tokens_add_up_over_fields(spark):
    ranks = token_counts.read_ranks(spark, queries.tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(1, "A title", "Body té"), (2, None, "x"), (3, "x", None), (4, None, None), (5, "", "")], "doc_id long, a string, b string")
    got = {r[0]: tuple(r)[1:] for r in token_counts.field_tokens(docs, {"a": F.col("a"), "b": F.col("b")}, ranks).collect()}
    encoding = tiktoken.Encoding("t", pat_str=token_counts.PATTERN, mergeable_ranks=token_counts._encoding(ranks)[0]._mergeable_ranks, special_tokens={})
    assert got[1][0] == len(encoding.encode_ordinary("A title\nBody té")) == sum(got[1][1:]) and got[1][3] == 1
    assert got[2] == (1, 0, 1, 0) and got[3] == (1, 1, 0, 0) and got[4] == (0, 0, 0, 0) and got[5] == (1, 0, 0, 1)
