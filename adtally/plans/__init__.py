"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A plan binds a job, analysis, stream or model to the stored tables and its standard parameters.
Any files it writes go to a new path under the shared directory.

The ``*_SQL`` constant next to each plan is the equivalent DuckDB query over the same tables. It is
the plan's reference implementation, not optimized for scale, and the tests compare the two results.
"""
