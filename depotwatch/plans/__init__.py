"""Batch jobs over the stored tables and recorded topics.

Each analysis is a function that takes DataFrames, followed by a ``(spark, data_dir)`` entry point that runs it
on the tables in a directory.
"""
