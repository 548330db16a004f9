"""The business day as one job: load what is valid in both feeds, then monitor the merged store.

Loading and monitoring are a commit each, so readers see whole steps only. A run
that stopped in between is simply started again: what was loaded is found in the
store and skipped, and the alerts come out the same.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.jobs.loading import feeds_of, not_yet_quarantined, store_of
from ledgerlens.jobs.monitoring import AUDIT_TABLE, DEFAULT_RUN_TS, RULES, audit_row, stage_audit
from ledgerlens.plans import loading
from ledgerlens.plans import monitoring as mon
from ledgerlens.session import fresh_subdir
from ledgerlens.sources.store import TableStore

ALERTS = "rule_alerts"


@dataclass(frozen=True)
class LoadedRows:
    """What became of one feed."""

    table: str
    received: int
    rejected: int
    inserted: int


def run_day(user_feed: DataFrame, txn_feed: DataFrame, users: DataFrame, txns: DataFrame, store: TableStore,
            run_ts: datetime) -> list[LoadedRows]:
    """Load both feeds into ``store`` and replace its alerts with those of all seven rules.

    ``users`` and ``txns`` are the rows stored so far. Both feeds are validated before
    anything is written. Rejected rows go to the quarantine with their constraint
    names; new users, new transactions and the quarantine change in one commit.
    Only then are the rules run over stored and new rows together, as a late arrival
    can get a stored transaction flagged. The alerts and an audit row for each rule are
    the second commit.
    """
    feeds = loading.check_feeds(user_feed, txn_feed, users)
    rejected = [loading.quarantine_rows(checked.where(F.size("violations") > 0), feed, key, time) for checked, feed, key, time in (
        (feeds.users, "user_feed", "user_id", "received_at"), (feeds.txns, "txn_feed", "txn_id", "loaded_at"))]
    added = {"users": store.stage("users", feeds.new_users(users)),
             "transactions": store.stage("transactions", feeds.new_transactions(txns))}
    quarantine = store.stage("quarantine", not_yet_quarantined(store, rejected[0].unionByName(rejected[1])))
    store.commit(append={**added, "quarantine": quarantine})

    read = store.spark.read
    new_users = read.schema(schemas.USERS).parquet(f"{store.root}/{added['users']}")
    new_txns = read.schema(schemas.TRANSACTIONS).parquet(f"{store.root}/{added['transactions']}")
    _monitor(txns.select(new_txns.columns).union(new_txns), users.select(new_users.columns).union(new_users), store, run_ts)
    return [LoadedRows(name, feeds.received[name], feeds.violating[name], new.count())
            for name, new in (("users", new_users), ("transactions", new_txns))]


def _monitor(txns: DataFrame, users: DataFrame, store: TableStore, run_ts: datetime) -> None:
    folder = store.stage(ALERTS, mon.all_rules_alerts(txns, users))
    alerts = store.spark.read.parquet(f"{store.root}/{folder}")
    flagged = {r["rule_name"]: r["n"] for r in alerts.groupBy("rule_name").agg(F.count("*").alias("n")).collect()}
    processed = txns.join(users.select("user_id"), "user_id", "left_semi").count()
    audit = None
    for name in mon.RULE_NAMES:
        rule = RULES[name]()
        days = max((f.window.days for f in rule.trailing), default=0)
        row = audit_row(store.spark, run_ts, name, days, rule.threshold, processed, flagged.get(name, 0))
        audit = row if audit is None else audit.unionByName(row)
    store.commit(replace={ALERTS: folder, AUDIT_TABLE: stage_audit(store, audit)})


def run_daily(spark: SparkSession, feed_dir: str, store: TableStore, run_ts: datetime) -> list[LoadedRows]:
    """The business day over a store that holds users and transactions."""
    return run_day(*feeds_of(spark, feed_dir), store.read("users", schemas.USERS),
                   store.read("transactions", schemas.TRANSACTIONS), store, run_ts)


def daily_load_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts after a business day over a folder of tables and feeds.

    The folder stays as it is: what the day adds goes to a store of its own.
    """
    store = TableStore(spark, fresh_subdir(spark, "business-day"))
    run_day(*feeds_of(spark, data_dir), *store_of(spark, data_dir), store, DEFAULT_RUN_TS)
    return store.read(ALERTS)
