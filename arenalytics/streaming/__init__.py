"""Structured Streaming jobs: the daily mart, DAU, quality counters, file ingest and clan calls.

Every job reads a folder as a file stream, keeps its progress in a checkpoint
folder, and writes its results as tables with idempotent writes, so a restart
resumes without losing or double-counting rows.
"""
