"""Batch and streaming analytics for city weather readings, on PySpark."""
