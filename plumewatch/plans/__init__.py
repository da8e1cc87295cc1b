"""Named queries that each run a job or report over a directory of the network's tables.

A query takes a SparkSession and that directory, ``sf_dir``, and returns a DataFrame. Queries that
write output use scratch storage and return the data read back. Most queries have a matching
``<NAME>_SQL`` constant, a reference implementation in DuckDB SQL that the tests compare against.
"""
