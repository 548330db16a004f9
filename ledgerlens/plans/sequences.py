"""Suspicious sequences of transactions in one account."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.latest import add_latest
from ledgerlens.operators.rolling import TrailingFeature, add_trailing_features
from ledgerlens.plans.monitoring import TXN_COLUMNS

LEVEL_STEP = 100_000  # money withdrawn by an account within one part of the search


def drained_deposits(txns: DataFrame, within: timedelta = timedelta(hours=48)) -> DataFrame:
    """Deposits that the same account withdraws again soon, a sign of money only passing through.

    Returns the deposit (``txn_id, user_id, txn_amount, txn_timestamp``), the withdrawal at which
    the withdrawals after it reach its amount (``drained_by, drained_at``), and their number
    and sum up to there. A withdrawal can count towards several deposits.

    Everything an account has withdrawn so far only grows. So a deposit is drained at
    the first withdrawal where that sum reaches its value at the deposit plus the
    deposited amount: one search in an ordered list, not a comparison of every
    deposit with every later withdrawal.
    """
    deposit = (F.col("transaction_type") == "deposit") & (F.col("txn_amount") > 0)
    withdrawal = F.col("transaction_type") == "withdrawal"
    flows = txns.select(*TXN_COLUMNS).where(deposit | withdrawal)
    so_far = add_trailing_features(flows, [
        TrailingFeature("sum", None, F.when(withdrawal, F.col("txn_amount"))), TrailingFeature("count", None, F.when(withdrawal, 1))])
    so_far = so_far.withColumns({"sum": F.coalesce("sum", F.lit(0)), "count": F.coalesce("count", F.lit(0))})
    level = F.when(deposit, F.col("sum") + F.col("txn_amount")).otherwise(F.col("sum"))
    reached = F.when(withdrawal, F.struct("txn_id", "txn_timestamp", "sum", "count"))
    # From the highest level down; a withdrawal that just reaches a deposit's level comes before it.
    order = [F.desc("level"), F.asc("is_deposit"), F.desc("txn_timestamp"), F.desc("txn_id")]
    found = add_latest(so_far.withColumns({"level": level, "is_deposit": deposit}), reached, "by", key="user_id", order=order,
                       part=F.floor(F.col("level") / LEVEL_STEP), ahead=True)
    soon = F.col("by.txn_timestamp") <= F.col("txn_timestamp") + F.lit(within)
    return found.where("is_deposit").where(soon).select(
        "txn_id", "user_id", "txn_amount", "txn_timestamp", F.col("by.txn_id").alias("drained_by"),
        F.col("by.txn_timestamp").alias("drained_at"), (F.col("by.count") - F.col("count")).alias("withdrawal_count"),
        (F.col("by.sum") - F.col("sum")).cast("decimal(24,2)").alias("withdrawn_total"))
