"""Ready-made queries over a data folder.

Each takes a session and the folder that holds the input tables, and returns a DataFrame. Those that publish
tables or models also take ``output``, the workspace to publish to; without it they use a temporary one.

Beside each module, ``<module>_sql`` states the same results in DuckDB's SQL, for the tests to compare with.
"""
