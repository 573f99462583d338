"""Declared data checks: not NULL, accepted values and unique keys.

Each check yields its failing rows and passes when there are none. The report
runs the nine checks declared on the raw table and the mart, sharing one
aggregate pass per relation for the not-NULL counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.schemas import ACCEPTED_PLATFORMS, MART_DIMS

RAW_NOT_NULL = ["user_id", "event_date", "platform"]
MART_NOT_NULL = ["event_date", "country", "platform", "dau"]


def not_null_failures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per input row and per listed column that is NULL in it:
    ``column_name`` followed by the row's columns. One pass, no shuffle."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    failing = F.filter(names, lambda x: x.isNotNull())
    return df.select(F.explode(failing).alias("column_name"), *df.columns)


def accepted_values_failures(df: DataFrame, col: str = "platform",
                             values: Sequence[str] = tuple(ACCEPTED_PLATFORMS)) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its row count."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def unique_failures(df: DataFrame, keys: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """Keys held by more than one row; rows with a NULL key part are exempt."""
    keys = list(keys)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (
        df.filter(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def _verdicts(relation: str, check: str, counts: DataFrame, names: Sequence[str],
              column_names: Sequence[str] | None = None) -> DataFrame:
    shown = list(column_names) if column_names is not None else list(names)
    rows = [
        F.struct(
            F.lit(relation).alias("relation"),
            F.lit(check).alias("check_name"),
            F.lit(label).alias("column_name"),
            F.col(n).cast("bigint").alias("failures"),
        )
        for n, label in zip(names, shown)
    ]
    return (
        counts.select(F.explode(F.array(*rows)).alias("r"))
        .select("r.*")
        .withColumn("passed", F.col("failures") == 0)
    )


def _null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.agg(*[F.coalesce(F.count_if(F.col(c).isNull()), F.lit(0)).alias(c) for c in cols])


def check_source_not_null(raw: DataFrame) -> DataFrame:
    """Verdicts of the three raw not-NULL checks."""
    return _verdicts("raw", "not_null", _null_counts(raw, RAW_NOT_NULL), RAW_NOT_NULL)


def check_mart_not_null(mart: DataFrame) -> DataFrame:
    """Verdicts of the four mart not-NULL checks."""
    return _verdicts("mart", "not_null", _null_counts(mart, MART_NOT_NULL), MART_NOT_NULL)


def check_accepted_values(mart: DataFrame, col: str = "platform",
                          values: Sequence[str] = tuple(ACCEPTED_PLATFORMS)) -> DataFrame:
    """Verdict of the accepted-values check: failures = distinct bad values."""
    n = accepted_values_failures(mart, col, values).agg(F.count(F.lit(1)).alias(col))
    return _verdicts("mart", "accepted_values", n, [col])


def check_unique(mart: DataFrame, keys: Sequence[str] = tuple(MART_DIMS)) -> DataFrame:
    """Verdict of the unique-key check: failures = keys held by several rows."""
    n = unique_failures(mart, keys).agg(F.count(F.lit(1)).alias("n"))
    return _verdicts("mart", "unique", n, ["n"], ["|".join(keys)])


def run_checks(raw: DataFrame, mart: DataFrame) -> DataFrame:
    """All nine checks: (relation, check_name, column_name, failures, passed)."""
    return (
        check_source_not_null(raw)
        .unionByName(check_mart_not_null(mart))
        .unionByName(check_accepted_values(mart))
        .unionByName(check_unique(mart))
    )


def check_table_constraints(df: DataFrame, key: str, not_null: Sequence[str]) -> DataFrame:
    """Key uniqueness and not-NULL checks of a stored table:
    (check_name, column_name, failures, passed)."""
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    unique = dup.agg(F.count(F.lit(1)).alias(key))
    parts = [_verdicts("", "unique", unique, [key]),
             _verdicts("", "not_null", _null_counts(df, not_null), list(not_null))]
    return parts[0].unionByName(parts[1]).drop("relation")

