"""Incremental updates to stored tables and published results."""
