"""Structured Streaming versions of the snapshot archiver, metric rollup, lock-root stability and burst detection.

All queries run with a checkpoint folder, so a stopped query restarts where
it left off.  Aggregating queries emit updated groups each micro-batch
through ``foreachBatch`` into a batch log keyed by batch id: a retried batch
overwrites its own folder, and readers keep the latest version of each key,
so the stored result is exactly-once.
"""
