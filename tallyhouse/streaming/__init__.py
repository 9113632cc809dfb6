"""Structured Streaming versions of the batch loads.

Late rows are never dropped, so the jobs cannot use a watermark to bound Spark's state store. Per-line and
per-invoice state is kept in Parquet tables instead, and each micro-batch reads only the key range it needs.
Every step is idempotent, which together with checkpointing gives each job exactly-once semantics.
"""
