"""Structured Streaming jobs: sensor events, SIEM enrichment, duplicate collapsing and storms.

Every job reads a landing folder of Parquet files as a file stream, checkpoints its
progress, and writes micro-batches idempotently (a replayed batch overwrites its own
partition), so a restart at any point neither loses nor repeats output.
"""
