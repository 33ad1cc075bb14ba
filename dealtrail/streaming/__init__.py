"""Structured Streaming jobs that incrementally update stored tables between daily builds.

Rows can arrive weeks late and must not be dropped, so a watermark could never evict streaming
state. The stored table serves as the state instead: each micro-batch is aggregated independently
and committed atomically with its batch ID. It is either merged into the few partitions that its
keys map to, or appended and merged on read, so cost scales with batch size rather than table size.

A job's static lookups are re-read for every batch, so they should be stored tables.
"""
