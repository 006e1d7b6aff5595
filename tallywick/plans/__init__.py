"""Built-in queries over a directory of tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. Where a query can be
expressed in SQL, an equivalent DuckDB statement is defined next to it as a reference for the tests.
"""
