"""Structured Streaming versions of the lifecycle jobs.

Each stream reads request files with a declared schema and applies the batch
job in ``foreachBatch``. Results are appended as one partition per batch id
(dynamic partition overwrite, so a replayed batch rewrites exactly its own
rows), and the streaming checkpoint keeps progress across restarts.
"""
