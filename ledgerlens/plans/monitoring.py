"""Transaction monitoring: enrichment, the seven alert rules and their feature table.

Rules are data (:class:`Rule`): a pre-filter and trailing-window features over
transaction columns, per-row features and a predicate over the enriched row.
Trailing features are computed on the narrow transaction columns *before* the
join to users, so the window shuffle moves four columns instead of ten and the
filter on the feature is pushed below the join. All rules flag joined rows
only; a user's rows either all join or all drop, so computing windows before
the join gives the same sums as computing them after it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parse import ntz_literal
from ledgerlens.operators.rolling import TrailingFeature, add_trailing_features

TXN_COLUMNS = ["txn_id", "user_id", "txn_amount", "transaction_type", "txn_timestamp"]
USER_PROFILE = ["user_id", "first_name", "last_name", "user_age", "user_income", "occupation"]
JOINED_COLUMNS = [
    "txn_id", "user_id", "first_name", "last_name", "user_age", "user_income", "occupation",
    "txn_amount", "transaction_type", "txn_timestamp",
]
MONEY = T.DecimalType(14, 2)

# Rule names as they appear in alert listings, in the order the rules are reported.
RULE_NAMES = (
    "rolling_volume_30d",
    "large_single_txn",
    "income_ratio",
    "velocity_24h",
    "unemployed_spend",
    "withdrawal_spike_7d",
    "senior_transfer",
)


def enrich_transactions(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Every transaction whose ``user_id`` matches a stored user, with the user's profile.

    Values pass through unchanged; transactions of unknown users drop out.
    Catalyst prunes both scans to the ten columns; adaptive execution picks a
    broadcast join when the users side is measured small at run time and a
    sort-merge join (with skew splitting) otherwise.
    """
    return _join_profile(txns.select(*TXN_COLUMNS), users).select(*JOINED_COLUMNS)


def _join_profile(txn_rows: DataFrame, users: DataFrame) -> DataFrame:
    return txn_rows.join(users.select(*USER_PROFILE), "user_id", "inner")


@dataclass(frozen=True)
class Rule:
    """An alert rule over enriched transactions.

    ``prefilter`` and ``trailing`` may use transaction columns only; they run
    before the join. ``derived`` adds per-row features over the enriched row;
    ``predicate`` decides which rows are flagged; ``outputs`` are the extra
    columns of an alert besides the ten joined columns. ``output_table`` names
    where a run writes the alerts.
    """

    name: str
    predicate: Column
    prefilter: Column | None = None
    trailing: tuple[TrailingFeature, ...] = ()
    derived: tuple[tuple[str, Column], ...] = ()
    outputs: tuple[Column, ...] = ()
    output_table: str | None = None
    description: str = ""
    threshold: object = None


def score(txns: DataFrame, users: DataFrame, rule: Rule) -> DataFrame:
    """Enriched rows after the rule's pre-filter with all its features, before the predicate."""
    rows = txns.select(*TXN_COLUMNS)
    if rule.prefilter is not None:
        rows = rows.where(rule.prefilter)
    if rule.trailing:
        rows = add_trailing_features(rows, list(rule.trailing))
    enriched = _join_profile(rows, users)
    for name, expr in rule.derived:
        enriched = enriched.withColumn(name, expr)
    return enriched


def apply_rule(txns: DataFrame, users: DataFrame, rule: Rule) -> DataFrame:
    """The rows the rule flags: the ten joined columns and the rule's outputs."""
    return score(txns, users, rule).where(rule.predicate).select(*JOINED_COLUMNS, *rule.outputs)


def _money(x) -> Column:
    return F.lit(Decimal(str(x)))


def rolling_volume_rule(days: int = 30, threshold=10000) -> Rule:
    """Trailing ``days`` total of all the user's amounts reaches ``threshold``."""
    return Rule(
        name="rolling_volume_30d" if days == 30 else f"rolling_volume_{days}d",
        trailing=(TrailingFeature("rolling_sum", timedelta(days=days), F.col("txn_amount")),),
        predicate=F.col("rolling_sum") >= _money(threshold),
        outputs=(F.col("rolling_sum").cast(MONEY).alias(f"rolling_{days}d_sum"),),
        output_table="high_value_monitored",
        description=f"trailing {days}-day amount total >= {threshold}",
        threshold=threshold,
    )


def large_single_rule(threshold=5000) -> Rule:
    """A single transaction of at least ``threshold``."""
    return Rule(
        name="large_single_txn",
        predicate=F.col("txn_amount") >= _money(threshold),
        outputs=(F.lit("large_single_txn").alias("rule_name"),),
        description=f"txn_amount >= {threshold}",
        threshold=threshold,
    )


def income_ratio_rule(ratio=0.25) -> Rule:
    """Amount above ``ratio`` times the stated yearly income, compared exactly in decimal.

    Zero income with a positive amount is flagged (its ratio is reported NULL);
    NULL or negative income never is.
    """
    income = F.col("user_income")
    return Rule(
        name="income_ratio",
        derived=(("amount_to_income_ratio", income_ratio_feature()),),
        predicate=income.isNotNull() & (income >= 0) & (F.col("txn_amount") > _money(ratio) * income),
        outputs=(F.col("amount_to_income_ratio"),),
        description=f"txn_amount > {ratio} * user_income",
        threshold=ratio,
    )


def income_ratio_feature() -> Column:
    income = F.col("user_income")
    return F.when(income != 0, F.col("txn_amount").cast("double") / income.cast("double"))


def velocity_rule(hours: int = 24, min_count: int = 5) -> Rule:
    """At least the ``min_count``-th transaction of the user within ``hours``."""
    return Rule(
        name="velocity_24h" if hours == 24 else f"velocity_{hours}h",
        trailing=(TrailingFeature("txn_count", timedelta(hours=hours)),),
        predicate=F.col("txn_count") >= min_count,
        outputs=(F.col("txn_count").alias(f"txn_count_{hours}h"),),
        description=f"{min_count}+ transactions within {hours} hours",
        threshold=min_count,
    )


def occupation_spend_rule(occupation: str = "unemployed", threshold=1000) -> Rule:
    """Users of the given occupation (exact match) spending at least ``threshold``."""
    return Rule(
        name="unemployed_spend" if occupation == "unemployed" else f"{occupation}_spend",
        predicate=(F.col("occupation") == occupation) & (F.col("txn_amount") >= _money(threshold)),
        description=f"occupation = {occupation} and txn_amount >= {threshold}",
        threshold=threshold,
    )


def withdrawal_spike_rule(days: int = 7, threshold=3000) -> Rule:
    """Withdrawals whose trailing ``days`` withdrawal total reaches ``threshold``.

    Only rows typed exactly ``withdrawal`` are kept, before the window, so other
    types neither count nor appear.
    """
    return Rule(
        name="withdrawal_spike_7d" if days == 7 else f"withdrawal_spike_{days}d",
        prefilter=F.col("transaction_type") == "withdrawal",
        trailing=(TrailingFeature("withdrawal_sum", timedelta(days=days), F.col("txn_amount")),),
        predicate=F.col("withdrawal_sum") >= _money(threshold),
        outputs=(F.col("withdrawal_sum").cast(MONEY).alias(f"withdrawal_sum_{days}d"),),
        description=f"trailing {days}-day withdrawals >= {threshold}",
        threshold=threshold,
    )


def senior_transfer_rule(min_age: int = 65, threshold=2000) -> Rule:
    """Transfers (exact type) of at least ``threshold`` by users aged ``min_age`` or more."""
    return Rule(
        name="senior_transfer",
        predicate=(F.col("user_age") >= min_age) & (F.col("transaction_type") == "transfer")
        & (F.col("txn_amount") >= _money(threshold)),
        description=f"age >= {min_age}, transfer >= {threshold}",
        threshold=threshold,
    )


def rule_rolling_volume(txns, users, days: int = 30, threshold=10000) -> DataFrame:
    return apply_rule(txns, users, rolling_volume_rule(days, threshold))


def rule_large_single(txns, users, threshold=5000) -> DataFrame:
    return apply_rule(txns, users, large_single_rule(threshold))


def rule_income_ratio(txns, users, ratio=0.25) -> DataFrame:
    return apply_rule(txns, users, income_ratio_rule(ratio))


def rule_velocity(txns, users, hours: int = 24, min_count: int = 5) -> DataFrame:
    return apply_rule(txns, users, velocity_rule(hours, min_count))


def rule_occupation_spend(txns, users, occupation: str = "unemployed", threshold=1000) -> DataFrame:
    return apply_rule(txns, users, occupation_spend_rule(occupation, threshold))


def rule_withdrawal_spike(txns, users, days: int = 7, threshold=3000) -> DataFrame:
    return apply_rule(txns, users, withdrawal_spike_rule(days, threshold))


def rule_senior_transfer(txns, users, min_age: int = 65, threshold=2000) -> DataFrame:
    return apply_rule(txns, users, senior_transfer_rule(min_age, threshold))


def transaction_features(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Every enriched transaction with all rule features, from one shuffle and one sort.

    The 7-day withdrawal total is a trailing sum of the amount masked to
    withdrawals: other rows add nothing, so for a withdrawal it equals the sum
    over the user's withdrawals alone, and it is NULL on every other row.
    """
    return _all_features(txns, users).select(
        "txn_id", "user_id", "rolling_30d_sum", "txn_count_24h", "withdrawal_sum_7d", "amount_to_income_ratio")


def _all_features(txns: DataFrame, users: DataFrame) -> DataFrame:
    is_withdrawal = F.col("transaction_type") == "withdrawal"
    rows = add_trailing_features(
        txns.select(*TXN_COLUMNS),
        [
            TrailingFeature("rolling_30d_sum", timedelta(days=30), F.col("txn_amount")),
            TrailingFeature("txn_count_24h", timedelta(hours=24)),
            TrailingFeature("withdrawal_sum_7d", timedelta(days=7),
                            F.when(is_withdrawal, F.col("txn_amount"))),
        ],
    )
    return _join_profile(rows, users).select(
        *JOINED_COLUMNS,
        F.col("rolling_30d_sum").cast(MONEY).alias("rolling_30d_sum"),
        F.col("txn_count_24h"),
        F.when(is_withdrawal, F.col("withdrawal_sum_7d")).cast(MONEY).alias("withdrawal_sum_7d"),
        income_ratio_feature().alias("amount_to_income_ratio"),
    )


def all_rules_alerts(txns: DataFrame, users: DataFrame) -> DataFrame:
    """Every (transaction, rule) alert of the seven default rules, in one pass.

    The features come from one window pass; each row then carries an array of
    (rule, flagged, feature) entries that ``inline`` turns into rows, which
    are filtered, so a row flagged by several rules appears once per rule.
    """
    e = _all_features(txns, users)
    amount, income = F.col("txn_amount"), F.col("user_income")

    def entry(name: str, flagged: Column, feature: Column | None) -> Column:
        value = F.lit(None).cast("double") if feature is None else feature.cast("double")
        return F.struct(F.lit(name).alias("rule_name"), F.coalesce(flagged, F.lit(False)).alias("flagged"),
                        value.alias("feature_value"))

    entries = F.array(
        entry("rolling_volume_30d", F.col("rolling_30d_sum") >= _money(10000), F.col("rolling_30d_sum")),
        entry("large_single_txn", amount >= _money(5000), None),
        entry("income_ratio", income.isNotNull() & (income >= 0) & (amount > _money("0.25") * income),
              F.col("amount_to_income_ratio")),
        entry("velocity_24h", F.col("txn_count_24h") >= 5, F.col("txn_count_24h")),
        entry("unemployed_spend", (F.col("occupation") == "unemployed") & (amount >= _money(1000)), None),
        entry("withdrawal_spike_7d", F.col("withdrawal_sum_7d") >= _money(3000), F.col("withdrawal_sum_7d")),
        entry("senior_transfer", (F.col("user_age") >= 65) & (F.col("transaction_type") == "transfer")
              & (amount >= _money(2000)), None),
    )
    return (
        e.select("txn_id", "user_id", "txn_amount", "txn_timestamp", F.inline(entries))
        .where(F.col("flagged"))
        .select("txn_id", "user_id", "txn_amount", "txn_timestamp", "rule_name", "feature_value")
    )


def alert_counts_by_rule(alerts: DataFrame) -> DataFrame:
    """Flagged transactions and distinct users per rule; rules that flag nothing get zeros.

    The per-rule counts have one row per rule name, so they are broadcast to
    the fixed list of rule names.
    """
    spark = alerts.sparkSession
    names = spark.createDataFrame([(n, i) for i, n in enumerate(RULE_NAMES)], "rule_name string, ord int")
    per_user = alerts.groupBy("rule_name", "user_id").agg(F.count(F.lit(1)).alias("alerts"))
    counts = per_user.groupBy("rule_name").agg(
        F.sum("alerts").alias("flagged_rows"), F.count("user_id").alias("flagged_users"))
    return (
        names.join(F.broadcast(counts), "rule_name", "left")
        .select("rule_name",
                F.coalesce("flagged_rows", F.lit(0)).cast("long").alias("flagged_rows"),
                F.coalesce("flagged_users", F.lit(0)).cast("long").alias("flagged_users"), "ord")
        .orderBy("ord").drop("ord")
    )


def build_alerts(flagged: DataFrame, run_ts: datetime) -> DataFrame:
    """The alert table's columns and types, with one ``flagged_at`` per run."""
    return flagged.select(
        *JOINED_COLUMNS,
        F.col("rolling_30d_sum").cast(MONEY),
        ntz_literal(run_ts).alias("flagged_at"),
    )


@dataclass
class RunCounts:
    """Rows processed and rows flagged by one monitoring run."""

    rows_processed: int = 0
    rows_flagged: int = 0


def run_summary(scored: DataFrame, predicate: Column) -> DataFrame:
    """One row: rows processed and rows meeting ``predicate``, in one aggregation."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("rows_flagged"),
    )
