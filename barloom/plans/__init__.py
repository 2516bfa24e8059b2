"""Predefined queries. Each takes ``(spark, data_dir)``, reads the tables in that directory and returns a DataFrame.

The data directory is treated as read-only. Queries that write output take a ``folder`` argument, which defaults to a
new directory under ``spark.checkpoint.dir``.
"""
