"""Batch jobs, grouped by topic.

Each job consists of a DataFrame transformation and an entry point that takes ``(spark, data_dir)`` and
applies it to an archive of raw Parquet tables. Entry points that write output also take an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
