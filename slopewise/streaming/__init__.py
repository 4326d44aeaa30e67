"""Structured Streaming jobs that incrementally update stored tables.

Records are accepted however late they arrive, so a watermark could never evict state. State is
kept in partitioned tables instead of a state store, and each micro-batch reads only the partitions
it affects. Micro-batches are idempotent, which gives exactly-once results across restarts.
"""
