"""Sources and sinks: Parquet tables, the CSV drop folder and JSON bodies."""
