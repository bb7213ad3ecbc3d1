"""Predefined queries over a directory of the standard tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that write data use a new
directory in the cluster's scratch space; call the underlying job to set the output location.

Where a result can be expressed in SQL, a `*_SQL` constant next to the query holds the DuckDB
equivalent. Spark never runs those statements: they are independent reference queries for the tests.
"""
