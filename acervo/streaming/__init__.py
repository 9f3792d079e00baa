"""Incremental jobs on Structured Streaming.

Each job reads a landed table as a file stream and appends what it makes of new
rows to a Parquet table through Spark's file sink.  What a key held before is
remembered in the state store.  Checkpoint and sink log together give every
row once, also after a stop.
"""
