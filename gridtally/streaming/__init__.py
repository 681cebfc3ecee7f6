"""Structured Streaming jobs.

Readings can arrive weeks late or have timestamps that are years off, but all must be counted. A
watermark would drop them, so none is used. State that only grows with time, such as one row per
hour, lives in Spark's state store. State that grows with data volume lives in date-partitioned
tables, from which each batch reads only the dates and keys it touches. Results are independent of
batch boundaries and ordering, and processing is exactly-once across restarts.
"""
