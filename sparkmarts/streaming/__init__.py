"""Structured Streaming jobs that update tables incrementally as new data arrives.

These jobs must not drop late data, so they do not use watermarks. State is kept in their tables,
where it can grow, rather than in the executors' state store.
"""
