"""Structured Streaming jobs that update tables incrementally as files arrive.

Late rows are never dropped, so the jobs do not use watermarks. State bounded by the number of
providers is kept in Spark's state store. State that grows with a log is kept in tables partitioned
by day, from which each micro-batch reads only the relevant partitions and time or ID range.
"""
