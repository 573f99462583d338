"""Find the column sets that identify a table's rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.sources.tables import materialize

#: Rows that column sets are first tried on. A repeat among them rules a set out; what is left is tried on all rows.
FIRST_ROWS = (500, 10_000)
#: Then they are tried on one in so many values of a column, with all rows that hold those, and last on all rows.
VALUE_SHARES = (64, 8, 1)


def minimal_keys(rows: DataFrame, most: int = 3) -> DataFrame:
    """The smallest sets of up to ``most`` columns in whose values no two rows agree: ``columns`` and ``n_columns``.

    NULL agrees with NULL, and NaN with NaN. Sets are tried by size, and none that holds a key already found. Most sets
    repeat within a few rows, so a small part of the table rules them out. Rows that agree in a set agree in each of its
    columns, so of the rest, most show a repeat among the rows of a few values of one column. Only sets that hardly
    ever repeat are tried on the whole table.
    Values are compared by two 64-bit hashes.
    """
    stored = materialize(rows)
    first, keys = [materialize(stored.limit(n)) for n in FIRST_ROWS], []
    kinds = first[-1].agg(*(F.approx_count_distinct(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(rows.columns))).first()
    finest = dict(zip(rows.columns, kinds))
    for size in range(1, most + 1):
        open_ = [s for s in combinations(rows.columns, size) if not any(set(k) <= set(s) for k in keys)]
        # The column of most values comes first: its values are dealt out most evenly.
        open_ = [tuple(sorted(s, key=finest.get, reverse=True)) for s in open_]
        for part in first:
            open_ = _unrepeated(part, open_)
        for share in VALUE_SHARES:
            open_ = _unrepeated(stored, open_, share)
        open_ = [tuple(sorted(s, key=rows.columns.index)) for s in open_]
        keys += open_
    return rows.sparkSession.createDataFrame([(list(k), len(k)) for k in keys], "columns array<string>, n_columns int")


def _chosen(hashes: str) -> Column:
    """One hash of the column hashes at ``places``."""
    return F.xxhash64(F.transform("places", lambda i: F.get(hashes, i)))


def _unrepeated(rows: DataFrame, sets: list[tuple[str, ...]], share: int = 1) -> list[tuple[str, ...]]:
    """Those of ``sets`` in which no two of ``rows`` agree, looking at one in ``share`` values of each set's first column."""
    if not sets:
        return []

    def hashes(seed: int) -> Column:
        # The plain hash passes over NULLs, so where they are is hashed too.
        return F.array(*(F.xxhash64(F.lit(seed), F.col(c), F.col(c).isNull()) for c in rows.columns))

    numbered = [(i, [rows.columns.index(c) for c in s]) for i, s in enumerate(sets)]
    tried = F.broadcast(rows.sparkSession.createDataFrame(numbered, "`set` int, places array<int>"))
    both = rows.select(hashes(1).alias("one"), hashes(2).alias("two")).crossJoin(tried)
    both = both.filter(F.pmod(F.get("one", F.get("places", F.lit(0))), F.lit(share)) == 0)
    marks = both.select("set", *(_chosen(h).alias(name) for h, name in (("one", "a"), ("two", "b"))))
    repeated = marks.groupBy("set", "a", "b").count().filter("count > 1").select("set").distinct()
    gone = {r["set"] for r in repeated.collect()}
    return [s for i, s in enumerate(sets) if i not in gone]
