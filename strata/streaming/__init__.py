"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch idempotently (a batch replays into the same partitions it wrote
before), so a stopped stream restarted from its checkpoint neither loses a
delivery nor applies one twice.
"""
