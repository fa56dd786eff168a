"""Structured Streaming jobs: running counts, dedup, derived attendance, late flags, live profile."""

from retrospect.streaming.batches import BatchTable
from retrospect.streaming.jobs import run_until_caught_up, stream_table

__all__ = ["BatchTable", "run_until_caught_up", "stream_table"]
