"""Structured Streaming jobs that incrementally update stored tables as source files arrive.

Orders and billing lines arrive weeks or months late and must not be dropped, so no watermark could safely
evict their state. State is therefore kept in Parquet tables rather than in the executors' state stores,
and every micro-batch updates those tables idempotently.

Each job processes the available files, returns its table, and resumes from its checkpoint when called again
with the same ``output_dir``. If ``poll_interval`` is set (e.g. "4 hours"), the job keeps running instead,
using a snapshot of its static tables from startup.
"""
