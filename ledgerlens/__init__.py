"""ledgerlens: transaction monitoring, credit-risk analytics and table cleaning on Spark.

Every job is a function from DataFrames to a DataFrame built from Spark's own
operators, so Catalyst plans it, pushes filters and column pruning into the
Parquet scans and runs it in parallel. Readers and writers live in
``ledgerlens.sources``; thresholds, windows and column names are arguments.
"""

__version__ = "0.1.0"
