"""Batch jobs.

A job takes a Spark session and a data directory and returns a DataFrame. Jobs that write tables,
models or a report also take ``output_dir``, which must not already contain those outputs. It
defaults to a new directory under ``spark.checkpoint.dir``. Each module lists its jobs in ``__all__``.
"""
