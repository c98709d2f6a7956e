"""Spark jobs, grouped by subject area.

In each group the modules operate on DataFrames and explicit targets. `queries` runs them on a feed directory,
with one `(spark, data_dir)` function per query, and the .sql files compute the same results independently.
"""
