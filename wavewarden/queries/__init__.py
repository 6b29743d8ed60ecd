"""Reports and jobs, exposed as functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` contains the Parquet tables defined in `wavewarden.sources.tables`. Jobs that persist
output write to a new scratch directory and return the written data. The `*_sql` modules contain
equivalent DuckDB reference queries, which the tests compare against.
"""
