"""Structured Streaming jobs: continuous ingest, dedup, newest-version state, upserts,
windowed counts, load sessions and frost alerts.

Every job keeps a checkpoint, so a stopped query resumes where it left off. Sinks are
exactly-once in one of three ways: Spark's file sink (its commit log hides files of
unfinished batches), ``foreachBatch`` writes that are idempotent per batch id
(re-running a batch overwrites its own output), or ``foreachBatch`` upserts guarded by
version (re-applying a batch changes nothing).
"""
