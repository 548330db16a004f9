"""Runnable jobs: each reads the tables of a store folder and returns or writes a result.

Functions named after a query take ``(spark, data_dir)`` and return the query's
DataFrame without writing anything; ``run_*`` functions perform the writes of a
scheduled job.
"""
