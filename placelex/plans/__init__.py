"""Batch jobs, grouped by domain.

Functions named with a verb are transformations that take and return DataFrames. Functions named
after their output are entry points that take ``(spark, tables_dir)`` and read a directory of input
tables. Those that write data also accept ``output``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
