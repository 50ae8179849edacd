"""Structured Streaming jobs that incrementally update stored tables as rows arrive.

Rows can arrive months late and none may be dropped, so no job uses a watermark. Low-cardinality
results are kept in Spark's state store. Results keyed by participant and day would make that state
unbounded, so they use their stored table as state, and each micro-batch reads only the month
partitions it affects.
"""
