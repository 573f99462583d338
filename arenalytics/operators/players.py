"""Player-level tables from staged player days: profiles, install cohorts and active-player spans.

Staged rows hold each player and day once. So a player's rows are at most as
many as there are days, and one window per player tells each row the player's
install day; all counts are then plain sums that Spark combines before it
shuffles. Windows without a key run over one row per day only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.functions.numeric import count_decimal, money, money_sum, ratio

#: Days after the install day at which cohorts are looked at.
COHORT_DAYS = (1, 7, 30)


def player_profiles(staged: DataFrame) -> DataFrame:
    """One row per player: first and last activity, latest platform and country, matches and spending."""
    latest = F.max(F.struct("event_date", "platform", "country"))
    return staged.groupBy("user_id").agg(
        F.min("install_date").alias("install_date"),
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        latest["platform"].alias("platform"),
        latest["country"].alias("country"),
        F.sum("match_start_count").alias("matches_started"),
        money_sum("iap_revenue").cast("double").alias("total_iap_revenue"),
        money_sum("ad_revenue").cast("double").alias("total_ad_revenue"),
    )


def _with_install_day(staged: DataFrame) -> DataFrame:
    """``staged`` with each player's earliest install date, and ``is_first`` on their first active day."""
    player = Window.partitionBy("user_id")
    return staged.withColumns({
        "install_date": F.min("install_date").over(player),
        "is_first": F.col("event_date") == F.min("event_date").over(player),
    })


def installs_by_day(staged: DataFrame) -> DataFrame:
    """New players per install day and platform, that of their first active day."""
    first = _with_install_day(staged).filter("is_first AND install_date IS NOT NULL")
    return first.groupBy("install_date", "platform").agg(F.count(F.lit(1)).alias("installs"))


def _cohorts(staged: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Players and ``measures`` per install day, with the first and last day of all staged rows."""
    per_day = _with_install_day(staged).groupBy("install_date").agg(
        F.count_if("is_first").alias("players"),
        F.min("event_date").alias("_first"),
        F.max("event_date").alias("_last"),
        *[c.alias(name) for name, c in measures.items()],
    )
    all_days = Window.partitionBy()
    return per_day.withColumns(
        {"_first": F.min("_first").over(all_days), "_last": F.max("_last").over(all_days)}
    ).filter(F.col("install_date").isNotNull())


def _if_known(days: int, value: Column) -> Column:
    """``value``, or NULL where the data don't reach from the install day to ``days`` after it."""
    inside = (F.col("install_date") >= F.col("_first")) & (F.date_add("install_date", days) <= F.col("_last"))
    return F.when(inside, value)


def _age() -> Column:
    return F.date_diff("event_date", "install_date")


def retention(staged: DataFrame) -> DataFrame:
    """Players of each install day who played exactly 1, 7 and 30 days later, and their share."""
    cohorts = _cohorts(staged, {f"day{n}_players": F.count_if(_age() == n) for n in COHORT_DAYS})

    def rate(n: int) -> Column:
        share = ratio(count_decimal(f"day{n}_players"), count_decimal("players"), 4)
        return _if_known(n, share).alias(f"day{n}_rate")

    return cohorts.select(
        "install_date", "players", *[f"day{n}_players" for n in COHORT_DAYS], *map(rate, COHORT_DAYS)
    ).orderBy("install_date")


def lifetime_value(staged: DataFrame) -> DataFrame:
    """What the players of each install day earned within 1, 7 and 30 days, in total and per player."""
    nothing = F.lit(0).cast("decimal(1,0)")
    earned = F.coalesce(money("iap_revenue"), nothing) + F.coalesce(money("ad_revenue"), nothing)

    def within(n: int) -> Column:
        return F.sum(F.when(_age().between(0, n), earned).otherwise(nothing))

    cohorts = _cohorts(staged, {f"_earned{n}": within(n) for n in COHORT_DAYS})
    return cohorts.select(
        "install_date",
        "players",
        *[_if_known(n, F.col(f"_earned{n}").cast("double")).alias(f"day{n}_revenue") for n in COHORT_DAYS],
        *[_if_known(n, ratio(F.col(f"_earned{n}"), count_decimal("players"), 6)).alias(f"day{n}_value")
          for n in COHORT_DAYS],
    ).orderBy("install_date")


def rolling_active_players(staged: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Distinct players per day and in the 7 and 30 days that end with it, and the day's share of the month.

    A player's active day counts them in from that day until their next active day, or until the span is over. So
    players enter and leave a running total, and no row is copied into every span that holds it.
    """
    c = F.col
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    gap = F.least(F.coalesce(F.date_diff(following, c("event_date")), F.lit(month)), F.lit(month))
    gaps = staged.select("event_date", gap.alias("gap")).groupBy("event_date", "gap").agg(F.count(F.lit(1)).alias("n"))

    def change(day: Column, dau: Column, wau: Column, mau: Column) -> Column:
        return F.struct(day.alias("event_date"), dau.alias("dau"), wau.alias("wau"), mau.alias("mau"))

    none = F.lit(0).cast("long")
    changes = gaps.select(F.inline(F.array(
        change(c("event_date"), c("n"), c("n"), c("n")),
        change(F.date_add("event_date", F.least(c("gap"), F.lit(week))), none, -c("n"), none),
        change(F.date_add("event_date", c("gap")), none, none, -c("n")),
    )))
    per_day = changes.groupBy("event_date").agg(*[F.sum(x).alias(x) for x in ("dau", "wau", "mau")])
    so_far = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.withColumns({x: F.sum(x).over(so_far) for x in ("wau", "mau")}).filter(c("dau") > 0)
    return totals.select(
        "event_date", "dau", "wau", "mau", ratio(count_decimal("dau"), count_decimal("mau"), 4).alias("stickiness")
    ).orderBy("event_date")
