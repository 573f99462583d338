"""Data profiling of raw player-day rows: counts that describe, never change, the data.

Every count treats NaN as NULL. Plain counters share one aggregate pass; the
distinct users and both duplicate counts share another, and the platform split
has its own. All groupings pre-aggregate in each input task, so a
key that holds a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalytics.functions.numeric import MONEY, count_decimal, money_sum, ratio
from arenalytics.functions.text import is_blank
from arenalytics.schemas import KEY_COLUMNS, REVENUE_COLUMNS

REPORT_SCHEMA = "section string, metric string, item string, count bigint, amount double, flagged boolean"


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    fl = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in fl}) if fl else df


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("bigint")


def profile_overview(df: DataFrame, date_col: str = "event_date", user_col: str = "user_id") -> DataFrame:
    """Rows, columns, first and last date, and distinct non-NULL users."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count_distinct(F.col(user_col)).alias("distinct_users"),
    )


def distinct_values(df: DataFrame, col: str = "platform") -> DataFrame:
    """Each distinct value of ``col`` as stored, NULL included, with its row count."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column, listing only the columns that have some."""
    df = nan_as_null(df)
    counts = df.agg(*[_count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return (
        counts.unpivot([], df.columns, "column_name", "nulls")
        .filter(F.col("nulls") > 0)
    )


def column_fill(df: DataFrame, relation: str) -> DataFrame:
    """Per column of ``df``: relation, column_name, row_count and filled_count, the rows where it is not NULL."""
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    counts = numbered.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(c) for c in numbered.columns])
    rows = [F.struct(F.lit(relation).alias("relation"), F.lit(name).alias("column_name"), "row_count",
                     F.col(f"c{i}").alias("filled_count")) for i, name in enumerate(df.columns)]
    return counts.select(F.inline(F.array(*rows)))


def blank_count(df: DataFrame, col: str = "country") -> DataFrame:
    """Rows whose ``col`` is NULL, empty or only white space."""
    return df.agg(_count_if(is_blank(F.col(col))).alias("blank_countries"))


def _duplicates(df: DataFrame, keys: Sequence[str], users: str | None = None) -> DataFrame:
    """One row: ``key_duplicates`` and ``row_duplicates``, and the distinct values of ``users`` if it is given.

    Equal rows are counted once, then added up per key and per user: one scan, and no row is copied for a second
    count. Grouping treats NULL keys as equal.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_key = rows.groupBy(*keys).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    counts = {
        "key_duplicates": F.sum("_rows") - F.sum("_keys"),
        "row_duplicates": F.sum("_rows") - F.sum("_distinct"),
    }
    if users:
        counts["distinct_users"] = F.count(users)
    per_user = per_key.groupBy(*([users] if users else [])).agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct"), F.count(F.lit(1)).alias("_keys")
    )
    return per_user.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()])


def duplicate_counts(df: DataFrame, keys: Sequence[str] = tuple(KEY_COLUMNS)) -> DataFrame:
    """Repeated keys and whole repeated rows: rows beyond the first of each group, NULLs comparing equal."""
    return _duplicates(nan_as_null(df), keys)


def anomaly_flags(df: DataFrame) -> dict[str, Column]:
    """Row-level rule checks on match counters; a NULL side is not a violation."""
    c = F.col
    return {
        "victories_over_ended": F.coalesce(c("victory_count") > c("match_end_count"), F.lit(False)),
        "defeats_over_ended": F.coalesce(c("defeat_count") > c("match_end_count"), F.lit(False)),
        "ended_over_started": F.coalesce(c("match_end_count") > c("match_start_count"), F.lit(False)),
    }


def match_anomaly_counts(df: DataFrame) -> DataFrame:
    """Rows with victories or defeats above matches ended, or ended above started."""
    flags = anomaly_flags(df)
    return df.agg(*[_count_if(v).alias(k) for k, v in flags.items()])


def victories_over_ended(df: DataFrame) -> DataFrame:
    """Rows with more victories than matches ended."""
    return df.agg(_count_if(anomaly_flags(df)["victories_over_ended"]).alias("victories_over_ended"))


def defeats_over_ended(df: DataFrame) -> DataFrame:
    """Rows with more defeats than matches ended."""
    return df.agg(_count_if(anomaly_flags(df)["defeats_over_ended"]).alias("defeats_over_ended"))


def ended_over_started(df: DataFrame) -> DataFrame:
    """Rows with more matches ended than started."""
    return df.agg(_count_if(anomaly_flags(df)["ended_over_started"]).alias("ended_over_started"))


def negative_flags(df: DataFrame, cols: Sequence[str] | None = None) -> dict[str, Column]:
    cols = list(cols) if cols is not None else _numeric_columns(df)
    return {c: F.coalesce(F.col(c) < 0, F.lit(False)) for c in cols}


def negative_cell_count(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Negative cells per numeric column, in table order (NULL and NaN are not negative)."""
    df = nan_as_null(df)
    flags = negative_flags(df, cols)
    counts = df.agg(*[_count_if(v).alias(k) for k, v in flags.items()])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(k).alias("column_name"), F.col(k).alias("negatives"))
                      for i, k in enumerate(flags)])
        ).alias("s")
    )
    return stacked.select("s.*").orderBy("pos").drop("pos")


def value_split(df: DataFrame, col: str = "platform") -> DataFrame:
    """Rows and percent (one place) per non-NULL value, largest first.

    NULL values are not listed but stay in the denominator. The total comes from
    a window over the per-value counts, one row per distinct value.
    """
    per = distinct_values(df, col)
    total = F.sum("rows").over(Window.partitionBy())
    with_pct = per.withColumn("_total", total).filter(F.col(col).isNotNull())
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(col)))
    return with_pct.select(
        rank.cast("bigint").alias("rank"),
        col,
        "rows",
        ratio(count_decimal(F.col("rows") * 100), count_decimal("_total"), 1).alias("pct"),
    ).orderBy("rank")


def revenue_summary(df: DataFrame, cols: Sequence[str] = tuple(REVENUE_COLUMNS)) -> DataFrame:
    """Per revenue column: total at two places (0 when none) and rows above zero."""
    df = nan_as_null(df)
    aggs = []
    for c in cols:
        aggs.append(F.round(F.coalesce(money_sum(c), F.lit(0).cast("decimal(28,9)")), 2).cast("double").alias(f"{c}__total"))
        aggs.append(_count_if(F.col(c) > 0).alias(f"{c}__pos"))
    one = df.agg(*aggs)
    return one.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                               F.col(f"{c}__total").alias("total"), F.col(f"{c}__pos").alias("positive_rows"))
                      for i, c in enumerate(cols)])
        ).alias("s")
    ).select("s.*").orderBy("pos").drop("pos")


def _row(section: str, metric: str, item: Column | None = None, count: Column | None = None,
         amount: Column | None = None, flagged: Column | None = None) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(metric).alias("metric"),
        (item if item is not None else F.lit(None)).cast("string").alias("item"),
        (count if count is not None else F.lit(None)).cast("bigint").alias("count"),
        (amount if amount is not None else F.lit(None)).cast("double").alias("amount"),
        (flagged if flagged is not None else F.lit(False)).alias("flagged"),
    )


def quality_report(df: DataFrame, keys: Sequence[str] = tuple(KEY_COLUMNS)) -> DataFrame:
    """The full profile as rows (section, metric, item, count, amount, flagged).

    Sections: overview, nulls, quality, platform and revenue. ``flagged`` marks
    anomalies (a count above zero in nulls and quality). Reads, never changes,
    the input.
    """
    df = nan_as_null(df)
    cols = df.columns
    numeric = _numeric_columns(df)
    anomalies = anomaly_flags(df)
    negatives = negative_flags(df, numeric)
    c = F.col

    scalars = {
        "row_count": F.count(F.lit(1)),
        "first_date": F.min("event_date"),
        "last_date": F.max("event_date"),
        "blank_country": _count_if(is_blank(c("country"))),
        "negative_cells": sum((_count_if(v) for v in negatives.values()), F.lit(0)),
    }
    scalars.update({f"null__{x}": _count_if(c(x).isNull()) for x in cols})
    scalars.update({k: _count_if(v) for k, v in anomalies.items()})
    for r in REVENUE_COLUMNS:
        scalars[f"rev__{r}"] = F.round(F.coalesce(money_sum(r), F.lit(0).cast("decimal(28,9)")), 2)
        scalars[f"pos__{r}"] = _count_if(c(r) > 0)
    one = df.agg(*[v.alias(k) for k, v in scalars.items()])

    one = one.withColumn("column_count", F.lit(len(cols)))
    repeats = _duplicates(df, keys, users="user_id")

    def rows_of(piece: DataFrame, specs: list[Column]) -> DataFrame:
        return piece.select(F.explode(F.array(*specs)).alias("r")).select("r.*")

    scalar_rows = [
        _row("overview", "row_count", count=c("row_count")),
        _row("overview", "column_count", count=c("column_count")),
        _row("overview", "first_date", item=F.date_format("first_date", "yyyy-MM-dd")),
        _row("overview", "last_date", item=F.date_format("last_date", "yyyy-MM-dd")),
    ]
    scalar_rows += [
        _row("nulls", "null_count", item=F.lit(x), count=c(f"null__{x}"), flagged=c(f"null__{x}") > 0)
        for x in cols
    ]
    for m in ["blank_country", *anomalies, "negative_cells"]:
        scalar_rows.append(_row("quality", m, count=c(m), flagged=c(m) > 0))
    for r in REVENUE_COLUMNS:
        scalar_rows.append(_row("revenue", r, count=c(f"pos__{r}"), amount=c(f"rev__{r}")))
    report = rows_of(one, scalar_rows).filter(~((c("section") == "nulls") & (c("count") == 0)))
    report = report.unionByName(rows_of(repeats, [
        _row("overview", "distinct_users", count=c("distinct_users")),
        *(_row("quality", m, count=c(m), flagged=c(m) > 0) for m in ("key_duplicates", "row_duplicates")),
    ]))

    per_platform = distinct_values(df, "platform")
    total = F.sum("rows").over(Window.partitionBy())
    shares = per_platform.withColumn("_total", total).filter(c("platform").isNotNull())
    share_rows = rows_of(shares, [_row("platform", "share", item=c("platform"), count=c("rows"),
                                       amount=ratio(count_decimal(c("rows") * 100), count_decimal("_total"), 1))])
    # Counting by ``rows`` asks for the same columns as the shares do, so both read one shuffle.
    n_values = rows_of(per_platform.agg(F.count("rows").alias("n")),
                       [_row("platform", "distinct_values", count=c("n"))])
    return report.unionByName(n_values).unionByName(share_rows)


def anomalous_rows(df: DataFrame) -> DataFrame:
    """Raw rows breaking a match or sign rule, with one flag per rule.

    Flags: victories_over_ended, defeats_over_ended, ended_over_started and
    has_negative (any numeric cell below zero). Repeated rows are kept.
    """
    df = nan_as_null(df)
    flags = anomaly_flags(df)
    neg = list(negative_flags(df, _numeric_columns(df)).values())
    has_negative = F.lit(False)
    for n in neg:
        has_negative = has_negative | n
    flagged = df.withColumns({**flags, "has_negative": has_negative})
    names = [*flags, "has_negative"]
    cond = F.lit(False)
    for n in names:
        cond = cond | F.col(n)
    return flagged.filter(cond)


def _revenue_or_zero(df_cols: Sequence[str] = tuple(REVENUE_COLUMNS)) -> Column:
    total = None
    for c in df_cols:
        part = F.coalesce(F.col(c).cast(MONEY), F.lit(0).cast(MONEY))
        total = part if total is None else total + part
    return total


def duplicate_key_groups(raw: DataFrame, staged: DataFrame, keys: Sequence[str] = tuple(KEY_COLUMNS)) -> DataFrame:
    """Every repeated (user_id, event_date) key with how its rows differ.

    Per key: rows, distinct whole rows, distinct non-NULL platforms and
    countries as stored, and the revenue that de-duplication discards (all rows'
    revenue, NULL as 0, minus the kept row's). ``staged`` is the staging of
    ``raw``; both sides are partitioned by the key, so the join adds no shuffle.
    Equal rows are reduced first; a key then gathers only its spellings.
    """
    raw = nan_as_null(raw)
    keys = list(keys)
    cols = raw.columns
    nonnull = raw.filter(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    distinct = nonnull.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.sum(_revenue_or_zero()).alias("_rev"))
    groups = (
        distinct.groupBy(*keys)
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.size(F.collect_set("platform")).cast("bigint").alias("platforms"),
            F.size(F.collect_set("country")).cast("bigint").alias("countries"),
            F.sum("_rev").alias("_raw_rev"),
        )
        .filter(F.col("rows") > 1)
    )
    kept = staged.select(*keys, _revenue_or_zero().alias("_kept_rev"))
    return groups.join(kept, keys, "left").select(
        *keys, "rows", "distinct_rows", "platforms", "countries",
        (F.col("_raw_rev") - F.coalesce(F.col("_kept_rev"), F.lit(0))).cast("double").alias("revenue_lost"),
    )


def dedup_revenue_loss(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Per activity day: raw rows, rows with no user, staged rows, and revenue
    (NULL as 0) before and after de-duplication."""
    raw = nan_as_null(raw)
    has_user = F.col("user_id").isNotNull()
    before = (
        raw.filter(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            _count_if(~has_user).alias("null_user_rows"),
            F.sum(F.when(has_user, _revenue_or_zero())).alias("_raw_rev"),
        )
    )
    after = staged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.sum(_revenue_or_zero()).alias("_stg_rev")
    )
    return (
        before.join(after, "event_date", "left")
        .select(
            "event_date", "raw_rows", "null_user_rows",
            F.coalesce(F.col("staged_rows"), F.lit(0)).alias("staged_rows"),
            F.coalesce(F.col("_raw_rev"), F.lit(0)).cast("double").alias("raw_revenue"),
            F.coalesce(F.col("_stg_rev"), F.lit(0)).cast("double").alias("staged_revenue"),
        )
        .orderBy("event_date")
    )
