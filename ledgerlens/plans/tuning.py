"""Working with rolling-volume alerts: choosing a rule's parameters, and the evidence behind its alerts."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.latest import add_latest
from ledgerlens.operators.rolling import TrailingFeature, add_trailing_features, add_trailing_sum
from ledgerlens.plans.monitoring import TXN_COLUMNS

WINDOW_DAYS = (7, 14, 30, 60, 90)
THRESHOLDS = (5000, 10000, 15000, 20000, 50000)


def tune_rolling_volume(txns: DataFrame, users: DataFrame, window_days: tuple[int, ...] = WINDOW_DAYS,
                        thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """What the rolling-volume rule would flag: a row for each window length and threshold.

    Returns ``window_days, threshold, flagged_rows, flagged_users``. All windows are
    computed in one pass. A user is flagged if their largest total reaches the
    threshold, so one row per user decides all counts of users, and only these rows
    meet the users table.
    """
    totals = add_trailing_features(txns.select("txn_id", "user_id", "txn_amount", "txn_timestamp"), [
        TrailingFeature(f"total_{days}", timedelta(days=days), F.col("txn_amount")) for days in window_days])
    grid = [(days, Decimal(str(limit))) for days in window_days for limit in thresholds]
    per_user = totals.groupBy("user_id").agg(
        *[F.max(f"total_{days}").alias(f"most_{days}") for days in window_days],
        *[F.count_if(F.col(f"total_{days}") >= F.lit(limit)).alias(f"rows_{i}") for i, (days, limit) in enumerate(grid)])
    known = per_user.join(users.select("user_id"), "user_id", "left_semi")
    counts = known.agg(*[
        F.struct(F.lit(days).alias("window_days"), F.lit(limit).cast("decimal(14,2)").alias("threshold"),
                 F.coalesce(F.sum(f"rows_{i}"), F.lit(0)).alias("flagged_rows"),
                 F.count_if(F.col(f"most_{days}") >= F.lit(limit)).alias("flagged_users")).alias(f"c{i}")
        for i, (days, limit) in enumerate(grid)])
    return counts.select(F.inline(F.array(*counts.columns)))


def alert_evidence(txns: DataFrame, users: DataFrame, days: int = 30, threshold=10000) -> DataFrame:
    """Every transaction that counts towards a rolling-volume alert, with the alerts it supports.

    Adds to the transaction ``is_alert``, ``alert_count`` (alerts whose window holds it)
    and ``first_alert_id``, the earliest of these. A transaction at ``t`` lies in the windows
    of the alerts from itself up to ``t + days``, so the counts are sums over leading
    windows; the earliest alert is the next one at or after it.
    """
    window = timedelta(days=days)
    scored = add_trailing_sum(txns.select(*TXN_COLUMNS), value="txn_amount", window=window, output="total")
    scored = scored.select(*TXN_COLUMNS, F.coalesce(F.col("total") >= F.lit(Decimal(str(threshold))), F.lit(False)).alias("is_alert"))
    alert = F.when(F.col("is_alert"), 1)
    counted = add_trailing_features(scored, [TrailingFeature("alert_count", window, alert)], ahead=True)
    # A row without an alert within its window has no count, so a later alert found for it is not used.
    named = add_latest(counted, F.when(F.col("is_alert"), F.col("txn_id")), "first_alert_id", key="user_id",
                       order=[F.desc("txn_timestamp"), F.desc("txn_id")], part=F.date_trunc("hour", "txn_timestamp"), ahead=True)
    return named.where("alert_count > 0").join(users.select("user_id"), "user_id", "left_semi").select(
        *TXN_COLUMNS, "is_alert", "alert_count", "first_alert_id")
