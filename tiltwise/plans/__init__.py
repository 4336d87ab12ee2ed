"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take an ``output_dir``, which defaults to a new directory in the
cluster's shared storage. The ``*_sql`` modules provide equivalent queries in plain DuckDB SQL.
"""
