"""Sales jobs composed from the generic operators.

Each module defines builders, which take and return DataFrames, followed by queries, which take
``(spark, data_dir)`` and read the input tables from that directory. A companion ``*_sql`` module
provides DuckDB reference queries, and the tests check that both produce the same results.
"""
