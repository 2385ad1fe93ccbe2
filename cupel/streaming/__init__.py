"""Structured Streaming jobs whose results do not depend on arrival order, batch sizes or restarts.

These jobs do not use watermarks, because late data must never be dropped. Their state therefore grows with the
number of keys, and is stored on disk in RocksDB instead of on the executor heap.
"""
