"""Predefined queries over a directory of named Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules provide DuckDB SQL reference implementations for independently verifying the results.
"""
