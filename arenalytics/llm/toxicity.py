"""A toxicity score for texts, from a learned lexicon that also catches misspelled terms.

Terms (whole words, and word beginnings ending in ``*``) are learned from labelled texts: those that toxic texts
hold far more often. They form a trie. Intersecting it with a Levenshtein automaton gives one table of states that
reads a word letter by letter and tells whether it is a term, or one edit away from a longer term. All words
of a slice of text go through the table together. Around each hit, a window of words is searched for quotation
marks on both sides, and quoted hits count on their own, so that the model can weigh reports apart from abuse.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.llm import word_arrays as wa

#: Labelled texts of each class that terms and weights are learned from at most: an even draw by a hash of their id.
SAMPLE_ROWS = 5_000
#: Terms in the lexicon at most, strongest first; the letters of shortest word beginnings and of words open to edits.
TERMS, SHORTEST_STEM, EDITABLE = 200, 4, 5
#: How sure a term must be: a log-likelihood ratio that chance reaches about once in 10,000 terms.
LEAST_EVIDENCE = 15.0
#: Words on either side in which quotation marks are sought.
CONTEXT = 6
_QUOTES = '"«»„“”‹›'
_HITS = ("plain", "misspelled", "quoted")


class Automaton(NamedTuple):
    """``steps[state, letter class]`` is the next state; ``found[state]`` is 1 for a term, 2 for a misspelled one."""

    letters: np.ndarray
    steps: np.ndarray
    found: np.ndarray


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher for toxic texts) and the counts of hits per document.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (1 or 0). ``held_out`` is a condition on
    ``doc_id``: labels of rows for which it holds are never learned from. Scores come from the text alone.

    A null text is an empty one and scores like a text without hits. Null labels and labels without a document are
    left out. Without both classes of labels, every score is the share of label 1, or 0.5 without labels.
    Repeated rows each get their row. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    held_out = F.coalesce(held_out, F.lit(False))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("label"))
    known = known.filter(~held_out & F.col("doc_id").isNotNull())
    draw = lambda label: known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = _without_copies(texts.join(F.broadcast(draw(0).unionByName(draw(1))), "doc_id"))
    automaton = build_automaton(learn_terms(sample))
    seen = count_hits(sample, automaton, ["label"]).drop("doc_id").toArrow()
    weights = _fit(_inputs(seen), seen["label"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = 1 / (1 + np.exp(-_inputs(batch) @ weights))
            yield batch.append_column("score", pa.array(score))

    hits = count_hits(texts.withColumn("held_out", held_out), automaton, ["held_out"])
    counts = ", ".join(f"{h} long" for h in _HITS)
    return hits.mapInArrow(run, f"doc_id long, held_out boolean, {counts}, score double")


def _without_copies(sample: DataFrame) -> DataFrame:
    """One text of those that share their least shingle: chance words of a copied text aren't evidence."""
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")
    places = F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1)))
    least = F.array_min(F.transform(places, lambda i: F.xxhash64(F.slice("words", i, 3))))
    return sample.withColumn("words", words).withColumn("least", least).dropDuplicates(["label", "least"]).drop("words", "least")


def _terms_of(text: str) -> set[str]:
    words = set(re.findall(r"[^\W_]+", text.lower()))
    return words | {w[:n] + "*" for w in words for n in range(SHORTEST_STEM, min(len(w), SHORTEST_STEM + 4))}


def learn_terms(sample: DataFrame) -> list[str]:
    """Terms that texts with label 1 hold far more often than the others, from a bounded ``sample`` (text, label).

    A chosen beginning stands for all words that it covers. Those of them that are terms on their own follow at the
    end, up to ``TERMS`` again, so that their misspellings are found too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                counts[label].update(_terms_of(text or ""))
        terms = list(counts[1])  # a term that no toxic text holds is never chosen
        rest = list(counts[0].keys() - counts[1].keys())
        ones = [counts[1][t] for t in terms] + [0] * len(rest)
        yield pa.RecordBatch.from_pydict({"term": terms + rest, "ones": ones, "zeros": [counts[0][t] for t in terms + rest]})

    sizes = dict(sample.groupBy("label").count().collect())
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return []
    counted = sample.select("text", "label").mapInArrow(run, "term string, ones long, zeros long")
    counted = counted.groupBy("term").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    part = lambda n, total: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) * (n1 + n0) / ((F.col("ones") + F.col("zeros")) * total)))
    evidence = 2 * (F.coalesce(part("ones", n1), F.lit(0.0)) + F.coalesce(part("zeros", n0), F.lit(0.0)))
    strong = counted.filter((F.col("ones") * n0 > 9 * F.col("zeros") * n1)).withColumn("evidence", evidence)
    strong = strong.filter(F.col("evidence") >= LEAST_EVIDENCE)
    # Of terms with equal evidence the most specific comes first: a whole word, then a longer beginning.
    order = [F.desc("evidence"), F.col("term").endswith("*"), F.desc(F.length("term")), F.col("term")]
    chosen: list[str] = []
    covered: list[str] = []
    for row in strong.orderBy(*order).limit(50 * TERMS).collect():
        stem = row.term.rstrip("*")
        if any(c.endswith("*") and stem.startswith(c[:-1]) for c in chosen):
            if stem == row.term and len(stem) >= EDITABLE and len(covered) < TERMS:
                covered.append(row.term)
        elif len(chosen) < TERMS and not any(stem.startswith(c.rstrip("*")) or c.startswith(stem) for c in chosen):
            chosen.append(row.term)
    return chosen + covered


def build_automaton(terms: list[str]) -> Automaton:
    """States that read words letter by letter: each stands for all places in the trie that are still possible."""
    children: list[dict[str, int]] = [{}]
    words, open_words, beginnings = set(), set(), set()
    editable = [False]
    for term in terms:
        node, word = 0, term.rstrip("*")
        open_to_edits = word == term and len(word) >= EDITABLE
        for letter in word:
            editable[node] |= open_to_edits
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                editable.append(False)
            node = children[node][letter]
        editable[node] |= open_to_edits
        (words if word == term else beginnings).add(node)
        if open_to_edits:
            open_words.add(node)
    alphabet = sorted({c for t in terms for c in t.rstrip("*")})
    letters = np.zeros(1 << 16, np.int64)
    letters[[ord(c) for c in alphabet if ord(c) < 1 << 16]] = [i + 1 for i, c in enumerate(alphabet) if ord(c) < 1 << 16]

    def closed(places: set[tuple[int, int]]) -> frozenset:
        """With one edit left, a letter of the term may be missing. After a beginning, nothing else matters."""
        if begun := [(node, edits) for node, edits in places if node in beginnings and not edits]:
            return frozenset(begun[:1])
        skipped = {(child, 1) for node, edits in places if not edits for child in children[node].values() if editable[child]}
        return frozenset(places | skipped)

    def after(places: frozenset, letter: str | None) -> frozenset:
        nexts = set()
        for node, edits in places:
            if node in beginnings and not edits:
                nexts.add((node, edits))
            if letter in children[node]:
                nexts.add((children[node][letter], edits))
            if not edits and editable[node]:
                nexts |= {(child, 1) for child in children[node].values() if editable[child]} | {(node, 1)}
        return closed(nexts)

    states, steps = {frozenset(): 0, closed({(0, 0)}): 1}, []
    for places in (queue := list(states)):
        row = []
        for letter in (None, *alphabet):
            nexts = after(places, letter)
            if nexts not in states:
                states[nexts] = len(states)
                queue.append(nexts)
            row.append(states[nexts])
        steps.append(row)
    found = np.zeros(len(queue), np.int64)
    for i, places in enumerate(queue):
        whole = [edits for node, edits in places if node in (open_words if edits else words | beginnings)]
        found[i] = 1 + min(whole) if whole else 0
    return Automaton(letters, np.array(steps, np.int64), found)


def _letter_table() -> np.ndarray:
    """Which characters below U+10000 make up words."""
    return np.array([chr(c).isalnum() for c in range(1 << 16)])


def count_hits(texts: DataFrame, automaton: Automaton, keep: list[str]) -> DataFrame:
    """``doc_id``, the columns ``keep``, and how many terms each text holds: plain, misspelled and quoted ones."""
    quotes = np.zeros(1 << 16, bool)
    quotes[[ord(c) for c in _QUOTES]] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_word = _letter_table()
        for batch in batches:
            for at, to in wa.slices(batch["text"]):
                part = batch.slice(at, to - at)
                lower = [(t or "").lower() + "\n" for t in part["text"].to_pylist()]
                chars = np.minimum(np.frombuffer("".join(lower).encode("utf-32-le"), np.uint32), 0xFFFF)
                ends = np.cumsum([len(t) for t in lower])
                row, quoted, kind = _find(chars, ends, automaton, in_word, quotes)
                plain = np.where(quoted, 3, kind)
                counts = [pa.array(np.bincount(row[plain == k], minlength=to - at), pa.int64()) for k in (1, 2, 3)]
                columns = [part["doc_id"], *(part[c] for c in keep), *counts]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *keep, *_HITS])

    kept = texts.select("doc_id", *keep).schema
    for name in _HITS:
        kept = kept.add(name, "long")
    return texts.select("doc_id", "text", *keep).mapInArrow(run, kept)


def _find(chars, ends, automaton: Automaton, in_word, quotes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, quotation and kind of every hit among the words of ``chars``."""
    edges = np.diff(in_word[chars].astype(np.int8), prepend=0)
    start, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    state, going, place = np.ones(len(start), np.int64), np.arange(len(start)), 0
    while len(going):
        state[going] = automaton.steps[state[going], automaton.letters[chars[start[going] + place]]]
        place += 1
        going = going[(state[going] > 0) & (start[going] + place < stop[going])]
    hit = np.flatnonzero(automaton.found[state])
    row = np.searchsorted(ends, start[hit], "right")
    first = np.concatenate([[0], ends])[row]
    marks = np.concatenate([[0], np.cumsum(quotes[chars])])
    left = np.maximum(start[np.maximum(hit - CONTEXT, 0)], first)
    right = np.minimum(stop[np.minimum(hit + CONTEXT, len(stop) - 1)] + 1, ends[row])
    quoted = (marks[start[hit]] > marks[left]) & (marks[right] > marks[stop[hit]])
    return row, quoted, automaton.found[state[hit]]


def _inputs(hits: pa.Table | pa.RecordBatch) -> np.ndarray:
    plain, misspelled, quoted = (hits[h].to_numpy() for h in _HITS)
    logs = [np.log1p(plain), np.log1p(misspelled), np.log1p(quoted)]
    return np.column_stack([np.ones(len(plain)), plain > 0, *logs])


def _fit(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, held back a little so that clear cases can't drive them off."""
    weights, held = np.zeros(inputs.shape[1]), np.diag([1e-3, *[0.1] * (inputs.shape[1] - 1)])
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        weights[0] = np.log(share / (1 - share))
        return weights
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + held
        weights += np.linalg.solve(curve, inputs.T @ (labels - chance) - held @ weights)
    return weights
