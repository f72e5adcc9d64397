"""Batch jobs. Each takes a SparkSession and an archive directory, and returns a DataFrame.

Jobs that save their result take an ``output`` path, overwrite it, and return the saved rows. If ``output``
is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
