"""Find secrets in texts: a trigram index picks the candidates, and each rule's pattern verifies them.

From every rule's pattern a Boolean query over trigrams is derived: runs of letters that any match must hold.
The index keeps, per block of documents, which of them hold each of those trigrams; intersecting and uniting
these lists answers the queries. A rule whose pattern demands no trigram is tried on every text.

Everything runs in built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how many characters a group of it must have."""

    kind: str
    pattern: str
    group: int
    least: int


#: In the order in which spans with the same start are listed. The first three are the basic rules.
RULES = (
    Rule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}", 0, 40),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}", 0, 39),
    Rule("slack", r"xox[abp]-[A-Za-z0-9-]{10,}", 0, 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 27),
)
#: Different strings that one part of a trigram query may list.
_CHOICES = 12
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every document of ``docs`` (doc_id, text).

    ``spans`` is an array of (start, rank, kind, end), by start and then by the order of ``rules``. Places count
    characters from 0, the end being the first one after. Matches of one rule don't overlap and are taken from
    the left; those whose group is too short are dropped afterwards.

    A null or empty text has no spans. Texts without a ``doc_id`` are tried with every rule. Repeated rows each
    get their row. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    asked = candidates(texts, {k: q for k, q in queries.items() if q})
    asked = asked.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("kind").alias("kinds"))
    joined = texts.join(asked, texts["doc_id"] == asked["id"], "left")
    found = []
    for rank, rule in enumerate(rules):
        tried = F.col("doc_id").isNull() | F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.lit(True)
        hit = tried & F.col("text").rlike(rule.pattern)
        found.append(F.when(hit, _spans(rule, rank)).otherwise(F.array().cast(_SPANS)))
    return joined.select("doc_id", F.array_sort(F.flatten(F.array(*found))).alias("spans"))


def _spans(rule: Rule, rank: int) -> Column:
    """Where a rule matches: the lengths of matches and of the text between them add up to the places."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    part = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern), F.length).alias("gap"),
        F.transform(whole, F.length).alias("size"),
        F.transform(part, F.length).alias("part"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        spans = F.when(x["part"] >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.cast(_SPANS).alias("spans"))

    return F.aggregate(steps, start, step, lambda done: done["spans"])


def candidates(texts: DataFrame, queries: dict[str, list]) -> DataFrame:
    """``doc_id`` and ``kind`` wherever a text can match by its trigrams."""
    trigrams = sorted({t for query in queries.values() for clause in query for choice in clause for t in choice})
    held = F.array_compact(F.array(*(F.when(F.contains("folded", F.lit(t)), t) for t in trigrams)))
    blocks = 16 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = (
        texts.filter("doc_id IS NOT NULL")
        .select("doc_id", F.lower("text").alias("folded"))
        .select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), F.explode(held).alias("trigram"))
        .groupBy("block", "trigram")
        .agg(F.collect_set("doc_id").alias("docs"))
        .groupBy("block")
        .agg(F.map_from_entries(F.collect_list(F.struct("trigram", "docs"))).alias("postings"))
    )

    def posting(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("postings", F.lit(trigram)), F.array().cast("array<long>"))

    def answer(query: list) -> Column:
        both, either = F.array_intersect, F.array_union
        clauses = [reduce(either, [reduce(both, map(posting, sorted(c))) for c in clause]) for clause in query]
        return reduce(both, clauses)

    lists = F.array(*(F.struct(F.lit(k).alias("kind"), answer(q).alias("docs")) for k, q in queries.items()))
    return index.select(F.inline(lists)).select("kind", F.explode("docs").alias("doc_id"))


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Trigrams that any match of ``pattern`` holds, in lower case.

    All clauses must hold; a clause holds if all trigrams of one of its choices do. An empty list asks for nothing.
    """
    clauses: list[list[set[str]]] = []
    run = _collect(_parser.parse(pattern), {""}, clauses)
    _close(run, clauses)
    return clauses


def _close(run: set[str], clauses: list) -> None:
    if all(len(s) >= 3 for s in run):
        clauses.append([{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(run)])


def _strings(items) -> set[str] | None:
    """All strings that some parsed pattern matches, if they are few."""
    return _collect(items, {""}, [], whole=True)


def _collect(items, run: set[str], clauses: list, whole: bool = False) -> set[str] | None:
    """Extend ``run``, the possible strings since the last gap, by parsed items; with ``whole``, no gap may come."""
    for code, value in items:
        if code is op.LITERAL:
            nexts = {chr(value).lower()}
        elif code is op.IN:
            nexts = {chr(v).lower() for _, v in value} if all(c is op.LITERAL for c, _ in value) else None
        elif code is op.SUBPATTERN:
            nexts = _strings(value[3])
        elif code is op.BRANCH:
            each = [_strings(b) for b in value[1]]
            nexts = None if None in each else set().union(*each)
        elif code is op.MAX_REPEAT and value[:2] == (0, 1):
            nexts = _strings(value[2])
            nexts = None if nexts is None else nexts | {""}
        else:
            nexts = None
        if nexts is not None and len(run) * len(nexts) <= _CHOICES:
            run = {a + b for a in run for b in nexts}
        elif whole:
            return None
        else:
            _close(run, clauses)
            run = nexts if nexts is not None and len(nexts) <= _CHOICES else {""}
    return run

