"""Runnable jobs.

Each job takes a SparkSession and the landing directory, and returns a DataFrame. Jobs that write
data also take an ``output`` directory, in which they manage only the paths named in their
docstrings. If ``output`` is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
