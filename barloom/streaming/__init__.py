"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive weeks late, so no job uses a watermark. Without one, a state store would grow unbounded.
History is therefore kept in month-partitioned tables, and each micro-batch reads back only the dates it affects.

Each job owns one directory for its checkpoint and tables. It processes all available files and then stops, and the
next run picks up only new files. Micro-batches are idempotent: a replay writes the same rows with the same
versions.
"""
