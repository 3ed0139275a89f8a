"""Structured Streaming jobs over landed pages and card rows.

Every job reads its input folder as a file stream with a declared schema, keeps Spark's
checkpoint (source offsets and aggregation state) in a folder the caller names, and writes each
micro-batch idempotently (a replayed batch overwrites its own output), so a stop and restart
resumes without loss or repeats.
"""
