"""Structured Streaming jobs that read files from landing directories.

Corrections can arrive arbitrarily late, so no job sets an event-time watermark, which would drop them.
State is stored in tables next to the stream's checkpoint, and batch processing is idempotent.
"""
