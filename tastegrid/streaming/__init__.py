"""Structured Streaming jobs.

Each job takes a session, a data directory and `output_dir`, and returns its main table. By default
it processes the available files and stops; with `interval` it keeps running. When restarted with
the same `output_dir`, it resumes from its checkpoint with exactly-once semantics. Late data is
always accepted, so no job uses a watermark.
"""
