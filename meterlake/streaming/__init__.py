"""Structured Streaming jobs that incrementally update Silver, Gold and the meter feed tables.

No job sets a watermark by default, so late data is never dropped. Each job resumes from its
checkpoint, and writes are idempotent when Spark replays a micro-batch after a failure.
"""
