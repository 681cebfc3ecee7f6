"""DataFrame-to-DataFrame transformations.

Data may be heavily skewed towards a single meter id, region, file or redelivered message. The
operators therefore pre-aggregate before shuffling, and only use window functions on partitions that
are bounded by the date range (one row per hour or day) or have first been split into buckets.
"""
