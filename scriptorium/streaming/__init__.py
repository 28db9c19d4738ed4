"""Structured Streaming versions of the classification and counting jobs.

Sources are folders that catalogue partitions (``updated_date=YYYY-MM-DD/``
with Parquet files) arrive in. Every query keeps its progress and state in a
checkpoint folder, so a stopped query restarted with the same folder neither
loses nor repeats input.
"""
