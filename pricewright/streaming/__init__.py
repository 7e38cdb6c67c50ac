"""Structured Streaming jobs that process a feed of text lines.

Each ``start_`` function takes a stream from ``sources.streams`` and a ``StreamRun``, and returns the running
query; jobs whose results are read back are classes with a ``start`` method. All jobs resume from their
checkpoint, and batch retries are idempotent.
"""
