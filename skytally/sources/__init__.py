"""Readers and writers for Avro, CSV, JSON Lines and Parquet."""
