"""Predefined queries over a folder that contains each source table as ``<name>.parquet``.

Every query takes ``(spark, data_dir)`` and optional rules, and returns a DataFrame. Queries that write
data use the session's scratch space; use ``tieout.plans`` and ``tieout.streaming`` to maintain your own
persistent tables. Each module has a companion ``_sql`` module with equivalent queries in plain SQL
(DuckDB dialect), whose results the tests compare with Spark's.
"""
