"""Column lists and Spark schemas shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 player-day activity columns, in table order.
ACTIVITY_FIELDS: list[tuple[str, T.DataType]] = [
    ("user_id", T.StringType()),
    ("event_date", T.DateType()),
    ("install_date", T.DateType()),
    ("platform", T.StringType()),
    ("country", T.StringType()),
    ("total_session_count", T.LongType()),
    ("total_session_duration", T.DoubleType()),
    ("match_start_count", T.LongType()),
    ("match_end_count", T.LongType()),
    ("victory_count", T.LongType()),
    ("defeat_count", T.LongType()),
    ("server_connection_error", T.LongType()),
    ("iap_revenue", T.DoubleType()),
    ("ad_revenue", T.DoubleType()),
]
ACTIVITY_COLUMNS: list[str] = [name for name, _ in ACTIVITY_FIELDS]
ACTIVITY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACTIVITY_FIELDS])

KEY_COLUMNS = ["user_id", "event_date"]
DATE_COLUMNS = ["event_date", "install_date"]
COUNT_COLUMNS = [n for n, t in ACTIVITY_FIELDS if isinstance(t, T.LongType)]
DOUBLE_COLUMNS = [n for n, t in ACTIVITY_FIELDS if isinstance(t, T.DoubleType)]
NUMERIC_COLUMNS = [n for n, t in ACTIVITY_FIELDS if isinstance(t, (T.LongType, T.DoubleType))]
REVENUE_COLUMNS = ["iap_revenue", "ad_revenue"]

# Default grain of the daily KPI mart.
MART_DIMS = ["event_date", "country", "platform"]
MART_COLUMNS = [
    "event_date", "country", "platform", "dau", "total_iap_revenue", "total_ad_revenue",
    "arpdau", "matches_started", "match_per_dau", "win_ratio", "defeat_ratio",
    "server_error_per_dau",
]

# Platforms the mart accepts.
ACCEPTED_PLATFORMS = ["ANDROID", "IOS"]

CLAN_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("region", T.StringType()),
    ("created_at", T.TimestampType()),
]
CLAN_COLUMNS = [n for n, _ in CLAN_FIELDS]
CLAN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLAN_FIELDS])

MART_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in [
        ("event_date", T.DateType()), ("country", T.StringType()), ("platform", T.StringType()),
        ("dau", T.LongType()), ("total_iap_revenue", T.DoubleType()), ("total_ad_revenue", T.DoubleType()),
        ("arpdau", T.DoubleType()), ("matches_started", T.LongType()), ("match_per_dau", T.DoubleType()),
        ("win_ratio", T.DoubleType()), ("defeat_ratio", T.DoubleType()), ("server_error_per_dau", T.DoubleType()),
    ]]
)
