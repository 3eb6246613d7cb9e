"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every job is a function ``(spark, base_dir) -> DataFrame`` that wires the table
operators of ``tillwise.operators`` to the Parquet tables found in ``base_dir``.
"""
