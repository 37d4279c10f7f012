"""Ingestion: load delivered files, parse and enrich their rows with locations, and store them for downstream jobs."""
