"""Monitoring queries over a store folder, and the daily monitoring run."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.parse import ntz_literal
from ledgerlens.operators.rolling import TrailingFeature
from ledgerlens.plans import monitoring as mon
from ledgerlens.plans import review, sequences, tuning
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table, written

# Run time used by the read-only queries that stamp alerts: midnight of the
# day after the stored history ends, the moment a daily run would start.
DEFAULT_RUN_TS = datetime(2026, 6, 1, 0, 0, 0)


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Transactions and users of the store, under their declared schemas."""
    txns = read_table(spark, data_dir, "transactions", schemas.TRANSACTIONS)
    users = read_table(spark, data_dir, "users", schemas.USERS)
    return txns, users


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.enrich_transactions(*load(spark, data_dir))


def rule_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.rule_rolling_volume(*load(spark, data_dir))


def rule_large_single(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.rule_large_single(*load(spark, data_dir))


def rule_income_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.rule_income_ratio(*load(spark, data_dir))


def rule_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.rule_velocity(*load(spark, data_dir))


def rule_occupation_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.rule_occupation_spend(*load(spark, data_dir))


def rule_withdrawal_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.rule_withdrawal_spike(*load(spark, data_dir))


def rule_senior_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.rule_senior_transfer(*load(spark, data_dir))


def frequent_withdrawals_rule(days: int = 7, min_count: int = 3, min_amount=1000) -> mon.Rule:
    """An analyst-defined rule: the third or later withdrawal of at least
    ``min_amount`` within ``days`` days, a pattern of draining an account."""
    is_large_withdrawal = (F.col("transaction_type") == "withdrawal") & (
        F.col("txn_amount") >= F.lit(min_amount).cast("decimal(12,2)"))
    return mon.Rule(
        name="frequent_large_withdrawals",
        prefilter=is_large_withdrawal,
        trailing=(TrailingFeature("large_withdrawals", timedelta(days=days)),),
        predicate=F.col("large_withdrawals") >= min_count,
        outputs=(F.col("large_withdrawals").alias(f"large_withdrawals_{days}d"),),
        output_table="frequent_withdrawal_alerts",
        description=f"{min_count}+ withdrawals of at least {min_amount} within {days} days",
    )


# Rules a scheduled run can be started with, by name.
RULES = {
    "rolling_volume_30d": mon.rolling_volume_rule,
    "large_single_txn": mon.large_single_rule,
    "income_ratio": mon.income_ratio_rule,
    "velocity_24h": mon.velocity_rule,
    "unemployed_spend": mon.occupation_spend_rule,
    "withdrawal_spike_7d": mon.withdrawal_spike_rule,
    "senior_transfer": mon.senior_transfer_rule,
    "frequent_large_withdrawals": frequent_withdrawals_rule,
}


def apply_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.apply_rule(*load(spark, data_dir), frequent_withdrawals_rule())


def all_rules_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.all_rules_alerts(*load(spark, data_dir))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.transaction_features(*load(spark, data_dir))


def alert_counts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.alert_counts_by_rule(mon.all_rules_alerts(*load(spark, data_dir)))


def monitor_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert rows a daily run at the default run time would write."""
    return mon.build_alerts(mon.rule_rolling_volume(*load(spark, data_dir)), DEFAULT_RUN_TS)


def monitor_rule_run(spark: SparkSession, data_dir: str, rule_name: str = "velocity_24h",
                     run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The alert rows that a daily run of one named rule would write to that rule's table."""
    alerts = mon.apply_rule(*load(spark, data_dir), RULES[rule_name]())
    return alerts.withColumn("flagged_at", ntz_literal(run_ts))


def tune_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.tune_rolling_volume(*load(spark, data_dir))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.alert_evidence(*load(spark, data_dir))


def drained_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.drained_deposits(load(spark, data_dir)[0])


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.rule_rolling_volume(*load(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, users = load(spark, data_dir)
    return review.table_counts(users, txns, mon.rule_rolling_volume(txns, users))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.recent_transactions(load(spark, data_dir)[0])


def recent_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.recent_with_names(*load(spark, data_dir))


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.top_alerts(_alerts(spark, data_dir))


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.alert_report(_alerts(spark, data_dir))


def flagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.flagged_users(_alerts(spark, data_dir))


def user_alert_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, users = load(spark, data_dir)
    return review.user_alert_profile(mon.all_rules_alerts(txns, users), users)


def customer_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.customer_alert_timeline(written(mon.all_rules_alerts(*load(spark, data_dir)), "rule-alerts"))


def audit_row(spark: SparkSession, run_ts: datetime, rule_name: str, window_days: int, threshold,
              rows_processed: int, rows_flagged: int) -> DataFrame:
    return spark.createDataFrame(
        [(run_ts, rule_name, window_days, rows_processed, rows_flagged)],
        "run_ts timestamp_ntz, rule_name string, window_days int, rows_processed bigint, rows_flagged bigint",
    ).select("run_ts", "rule_name", "window_days",
             F.lit(threshold).cast("decimal(14,2)").alias("threshold"), "rows_processed", "rows_flagged")


def monitoring_run_audit(spark: SparkSession, data_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                         days: int = 30, threshold=10000) -> DataFrame:
    """The audit record of a run: its parameters and counts, from one aggregation."""
    txns, users = load(spark, data_dir)
    rule = mon.rolling_volume_rule(days, threshold)
    counts = mon.run_summary(mon.score(txns, users, rule), rule.predicate)
    return counts.select(
        ntz_literal(run_ts).alias("run_ts"),
        F.lit(rule.name).alias("rule_name"),
        F.lit(days).cast("int").alias("window_days"),
        F.lit(threshold).cast("decimal(14,2)").alias("threshold"),
        "rows_processed", "rows_flagged",
    )


def run_monitoring(spark: SparkSession, store: TableStore, run_ts: datetime,
                   rule: mon.Rule | None = None, retries: int = 1) -> mon.RunCounts:
    """The daily monitoring run: score, replace the alert table, record the audit row.

    Transactions and users are read from ``store``. The alerts and the audit
    row are published in one commit, so readers never see a partly written
    alert table, and a table with no alerts is published too. When no
    transaction joins to a user nothing is committed and the previous alerts
    stay current. Counts come from observations on the alert write itself, so
    the data is read once. A failed attempt is retried ``retries`` times;
    every attempt with the same ``run_ts`` produces the same table.
    """
    rule = rule or mon.rolling_volume_rule()
    attempt = 0
    while True:
        try:
            return _run_once(spark, store, run_ts, rule)
        except Exception:
            attempt += 1
            if attempt > retries:
                raise


def _run_once(spark: SparkSession, store: TableStore, run_ts: datetime, rule: mon.Rule) -> mon.RunCounts:
    txns = store.read("transactions", schemas.TRANSACTIONS)
    users = store.read("users", schemas.USERS)
    processed, flagged_obs = Observation("processed"), Observation("flagged")
    scored = mon.score(txns, users, rule).observe(processed, F.count(F.lit(1)).alias("n"))
    flagged = scored.where(rule.predicate).select(*mon.JOINED_COLUMNS, *rule.outputs)
    flagged = flagged.observe(flagged_obs, F.count(F.lit(1)).alias("n"))
    alerts = flagged.withColumn("flagged_at", ntz_literal(run_ts))

    table = rule.output_table or rule.name
    folder = store.stage(table, alerts)
    counts = mon.RunCounts(int(processed.get["n"]), int(flagged_obs.get["n"]))
    # A rule's pre-filter may leave nothing of a day that has transactions; that day has no alerts.
    if counts.rows_processed == 0 and txns.join(users.select("user_id"), "user_id", "left_semi").isEmpty():
        store.discard(folder)
        return counts
    window = next((f.window for f in rule.trailing), None)
    days = -(-window // timedelta(days=1)) if window else 0  # a part of a day counts as one
    row = audit_row(spark, run_ts, rule.name, days, rule.threshold, counts.rows_processed, counts.rows_flagged)
    store.commit(replace={table: folder, AUDIT_TABLE: stage_audit(store, row)})
    return counts


def stage_audit(store: TableStore, rows: DataFrame) -> str:
    """Write the audit table with ``rows`` in it, in place of those of an earlier run at the same time."""
    if store.has(AUDIT_TABLE):
        kept = store.read(AUDIT_TABLE, rows.schema).join(rows.select("run_ts", "rule_name"), ["run_ts", "rule_name"],
                                                          "left_anti")
        rows = kept.unionByName(rows)
    return store.stage(AUDIT_TABLE, rows.coalesce(1))


AUDIT_TABLE = "monitoring_audit"
