"""Predefined queries that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory with one ``<table>.parquet`` per table in :mod:`clickledger.schemas`. Monetary values are
summed as exact decimals and returned as doubles. Queries that write tables use a new directory under
``spark.checkpoint.dir`` and never modify ``data_dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
