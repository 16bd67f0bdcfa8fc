"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its outputs to a new directory under ``spark.checkpoint.dir``. When a query
can be expressed in plain SQL, an adjacent ``*_SQL`` constant holds the DuckDB reference query, and the
tests compare the two results.
"""
