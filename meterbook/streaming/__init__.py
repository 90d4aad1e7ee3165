"""Structured Streaming jobs that incrementally update a store as files arrive.

Rows may arrive months late and none may be dropped, so there is no watermark and Spark's state
store would grow without bound. State is kept in the store's date-partitioned tables instead, and a
micro-batch reads and rewrites only the affected partitions. Each commit records the batch number,
so a batch that Spark replays after a failure is applied exactly once.
"""
