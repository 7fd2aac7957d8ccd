"""Predefined jobs and reports over a directory of Parquet tables.

Each is a function ``(spark, data_dir) -> DataFrame`` that treats ``data_dir`` as read-only. Jobs
that write tables use a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use to verify the results.
"""
