"""Structured Streaming jobs that keep derived tables current as rows arrive.

Every job reads its input table as a file stream, checkpoints its progress
and writes its outputs per micro-batch under the batch id, overwriting that
batch's folder, so a replayed batch yields the same outputs and a restarted
job neither repeats nor skips rows.
"""
