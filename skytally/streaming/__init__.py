"""Structured Streaming jobs that update results incrementally as readings arrive.

Readings may arrive months late and must still be counted, so no job uses a watermark or evicts
state. Each ``*_job`` function builds a :class:`~skytally.streaming.jobs.StreamJob` on a live inbox; each
``stream_*`` entry point backfills one from the archive.
"""
