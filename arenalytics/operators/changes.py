"""Compare two builds of a table, reading closely only the parts that differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of a day are dealt to.
PARTS = 64


def _part(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(PARTS))


def _checksums(rows: DataFrame, day: str, keys: Sequence[str], name: str) -> DataFrame:
    """A sum of row hashes per day and part. NULLs are hashed too: the plain hash passes over them."""
    row = F.xxhash64(*rows.columns, *(F.col(c).isNull() for c in rows.columns))
    return rows.groupBy(F.col(day).alias("day"), _part(keys).alias("part")).agg(
        F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).alias(name)
    )


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """The rows that differ between two tables of the same columns, in which ``keys`` (``day`` among them) are unique.

    Returns the keys; ``change``: 'added' (only after), 'removed' (only before) or 'changed'; ``changed_columns``, the
    names of the other columns with different values, empty unless changed; and both rows as structs ``before`` and
    ``after``, NULL where there is none. NULL equals NULL, and NaN equals NaN. Equal rows aren't listed.

    Checksums per day and part are compared first. Only parts with unequal checksums are read again and joined by
    key, so comparing two builds that differ in a few days costs little more than a scan.
    """
    keys, after = list(keys), after.select(*before.columns)
    sums = _checksums(before, day, keys, "old").join(_checksums(after, day, keys, "new"), ["day", "part"], "full")
    unequal = sums.filter(~F.col("old").eqNullSafe(F.col("new"))).select(F.col("day").alias("its day"), F.col("part").alias("its part"))

    def differing(rows: DataFrame, name: str) -> DataFrame:
        # A row per day and part at most: few enough to send to every task, so that equal rows are never shuffled.
        kept = rows.join(F.broadcast(unequal), (F.col(day) == F.col("its day")) & (_part(keys) == F.col("its part")), "left_semi")
        return kept.select(*keys, F.struct(*rows.columns).alias(name))

    both = differing(before, "before").join(differing(after, "after"), keys, "full")
    values = [c for c in before.columns if c not in keys]
    same = [F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in values]
    names = F.filter(F.array(*(F.when(~s, F.lit(c)) for s, c in zip(same, values))), lambda c: c.isNotNull())
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    listed = both.withColumn("change", change)
    listed = listed.withColumn("changed_columns", F.when(F.col("change") == "changed", names).otherwise(F.array().cast("array<string>")))
    return listed.filter("change != 'changed' OR size(changed_columns) > 0").select(
        *keys, "change", "changed_columns", "before", "after"
    )
