"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)`.

Queries that write output use a new path in the session's shared scratch directory. To choose the
output path, use the functions in `estatelake.jobs`. A companion `<module>_sql` module holds the
DuckDB reference SQL that the tests compare query results against.
"""
