"""Predefined jobs that run on a directory of retail tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist
data write it to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides
DuckDB reference queries for the matching job module, which the tests use as an independent check.
"""
