"""Reusable DataFrame operators. Each takes and returns DataFrames and keeps
the work inside Spark: joins, aggregates, windows and written checkpoints."""
