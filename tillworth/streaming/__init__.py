"""Structured Streaming jobs that incrementally update tables as input arrives.

Late data must never be dropped, which rules out watermarks, and streaming deduplication would shuffle
every duplicate of a hot key to one task. Instead, each micro-batch is pre-aggregated with batch operations
and merged into stored tables under its batch ID. Spark replays an incomplete batch with the same ID and
input, and the tables skip IDs they have already committed, which gives exactly-once processing.
"""
