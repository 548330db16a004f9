"""Incremental rolling-volume monitoring: rescore only what new rows can change.

A new transaction at time ``t0`` can change only the rolling sums of its
user's rows at or after ``t0`` (those within 30 days of it). Rows before
``t0`` are needed only as context for windows that start before ``t0``. So
per affected user the job reads the rows from ``t0 - window`` onward, computes
two trailing sums in one window pass, one over all rows and one over stored
rows only, and reports a stored row when the two differ. Users without new
rows are never read past the key filter.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import ntz_literal
from ledgerlens.operators.rolling import TrailingFeature, add_trailing_features
from ledgerlens.plans.monitoring import JOINED_COLUMNS, MONEY, TXN_COLUMNS, USER_PROFILE
from ledgerlens.sources.tables import written


def affected_rows(stored: DataFrame, new_rows: DataFrame, window: timedelta) -> DataFrame:
    """Stored and new rows of users with new rows, from each user's earliest new time minus ``window``.

    Adds ``is_new`` and ``__t0`` (the user's earliest new time). The per-user
    starting points are one row per affected user. They are written once, as both the
    time bound and the join use them. The join keeps only them in memory: an account
    with a large share of all rows passes through without being sorted.
    """
    starts = written(new_rows.groupBy("user_id").agg(F.min("txn_timestamp").alias("__t0")), "affected-users")
    # A static lower time bound lets the scan of stored rows skip files, row
    # groups and date partitions older than any window that can change.
    earliest = starts.agg(F.min("__t0")).collect()[0][0]
    if earliest is not None:
        stored = stored.where(F.col("txn_timestamp") > ntz_literal(earliest - window))
    both = stored.select(*TXN_COLUMNS).withColumn("is_new", F.lit(False)).unionByName(
        new_rows.select(*TXN_COLUMNS).withColumn("is_new", F.lit(True)))
    return both.join(starts.hint("shuffle_hash"), "user_id").where(
        F.col("txn_timestamp") > F.col("__t0") - F.make_dt_interval(days=F.lit(window.days),
                                                                     secs=F.lit(window.seconds)))


def changed_alerts(stored: DataFrame, new_rows: DataFrame, users: DataFrame, days: int = 30,
                   threshold=10000) -> DataFrame:
    """Alerts that are new or whose rolling total the new rows changed, with ``is_new``."""
    window = timedelta(days=days)
    rows = affected_rows(stored, new_rows, window)
    scored = add_trailing_features(
        rows,
        [TrailingFeature("rolling_sum", window, F.col("txn_amount")),
         TrailingFeature("stored_sum", window, F.when(~F.col("is_new"), F.col("txn_amount")))],
    )
    limit = F.lit(Decimal(str(threshold)))
    changed = F.col("is_new") | ~F.col("stored_sum").eqNullSafe(F.col("rolling_sum"))
    hits = scored.where((F.col("txn_timestamp") >= F.col("__t0")) & changed & (F.col("rolling_sum") >= limit))
    return hits.join(users.select(*USER_PROFILE).hint("shuffle_hash"), "user_id").select(
        *JOINED_COLUMNS, F.col("rolling_sum").cast(MONEY).alias(f"rolling_{days}d_sum"), "is_new")


def upsert_alerts(current: DataFrame, changes: DataFrame, key: str = "txn_id") -> DataFrame:
    """The alert table after replacing rows by ``key`` with ``changes``."""
    cols = current.columns
    return current.join(changes.select(key), key, "left_anti").select(*cols).unionByName(
        changes.select(*cols))
