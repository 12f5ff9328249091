"""Structured Streaming jobs. Each takes a streaming DataFrame and folders,
returns the started query, and has a reader for its final result.

Sinks are written through ``foreachBatch`` with files named by batch id, so a
replayed micro-batch replaces its own files and every input row is stored
exactly once; offsets and state live in the query's checkpoint folder.
"""
