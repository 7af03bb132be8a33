"""Structured Streaming versions of the incremental account jobs.

Stored rows and raw responses arrive as files; each job keeps its result
current as they land. Results go through ``foreachBatch`` sinks that either
overwrite the complete result or write one folder per micro-batch, so a
restart from the checkpoint replays a batch without losing or repeating
rows.
"""
