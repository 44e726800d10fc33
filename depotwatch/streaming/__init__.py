"""Streaming jobs that consume the live topics.

Each ``watch_*`` function starts its queries on a ``StreamRun`` and returns a function that reads their output
so far. The corresponding ``(spark, data_dir)`` entry points run a job to completion over recorded topics.
"""
