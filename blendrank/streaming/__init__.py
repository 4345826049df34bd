"""Structured Streaming jobs that update tables as rows and pages arrive.

Rows can arrive days late and must not be dropped, so no job sets a watermark. Spark's state store holds only state that
stays small without one: per-window and per-player aggregates. State that grows with row count is stored in
date-partitioned tables, and each micro-batch reads only the dates it affects.

Every job takes a streaming DataFrame and an output directory, checkpoints to that directory and can be restarted
after any stop, since batch processing is idempotent.
"""
