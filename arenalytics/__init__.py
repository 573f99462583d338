"""Game telemetry analytics on Spark.

Plain functions from DataFrames to DataFrames: load the daily activity
exports, profile and clean them, build the daily KPI mart and the dashboard
tables behind it, run the declared data checks, and serve the clan registry's
bulk operations (validate, create, look up, search, delete).
"""

__all__ = ["schemas", "session"]
