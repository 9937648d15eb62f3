"""Structured Streaming jobs that process all available data, stop, and resume from a checkpoint.

No job uses a watermark, because late rows must not be dropped and old state must not be evicted.
Each job stores its checkpoint and tables under one directory and uses the micro-batch ID as the
commit ID, so replaying a batch after a crash is idempotent.
"""
