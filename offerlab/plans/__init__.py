"""Predefined queries over a warehouse directory. Each takes (spark, folder) and returns a DataFrame.

Queries never write to the warehouse. A query that runs a job with side effects uses a new scratch store
under the session's shared directory, so it also serves as a dry run of that job. The ``*_sql`` modules
provide DuckDB reference queries wherever SQL can express the result, and the tests compare the two.
"""
