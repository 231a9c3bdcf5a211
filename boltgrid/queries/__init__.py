"""Predefined queries that run the library against a directory of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new scratch directory and never modify ``data_dir``. The ``*_sql`` modules provide reference implementations in plain
DuckDB SQL, without grids, batches or indexes, so that tests can verify the results independently.
"""
