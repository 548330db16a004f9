"""Corrections of transactions and the alerts that follow from them, as one step."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.jobs.daily import ALERTS
from ledgerlens.jobs.loading import feeds_of, store_of
from ledgerlens.jobs.monitoring import DEFAULT_RUN_TS
from ledgerlens.plans.loading import upsert_transactions
from ledgerlens.plans.monitoring import all_rules_alerts
from ledgerlens.plans.restating import restated_alerts
from ledgerlens.session import fresh_subdir
from ledgerlens.sources.store import TableStore

CHANGES = "alert_changes"


def restate(txns: DataFrame, users: DataFrame, txn_feed: DataFrame, store: TableStore, run_ts: datetime) -> DataFrame:
    """Merge the feed's corrections into the transactions of ``store`` and restate all alerts.

    Returns the alerts that were added, withdrawn or changed. The corrected transactions, the new
    alerts and the log of changes become visible in one commit. A run that stopped before
    it left nothing behind that counts, and a second run over the same feed finds no change.
    """
    def kept(name: str, rows: DataFrame) -> tuple[str, DataFrame]:
        folder = store.stage(name, rows)
        return folder, store.spark.read.schema(rows.schema).parquet(f"{store.root}/{folder}")

    txn_folder, corrected = kept("transactions", upsert_transactions(txns, txn_feed, users)[0])
    alert_folder, alerts = kept(ALERTS, all_rules_alerts(corrected, users))
    changes = restated_alerts(txns, corrected, alerts, txn_feed, users)
    log_folder, logged = kept(CHANGES, changes.withColumn("run_ts", F.lit(run_ts.isoformat(" ")).cast("timestamp_ntz")))
    store.commit(replace={"transactions": txn_folder, ALERTS: alert_folder}, append={CHANGES: log_folder})
    return logged.drop("run_ts")


def run_restate(spark: SparkSession, feed_dir: str, store: TableStore, run_ts: datetime) -> DataFrame:
    """Restate a store that holds users and transactions."""
    return restate(store.read("transactions", schemas.TRANSACTIONS), store.read("users", schemas.USERS),
                   feeds_of(spark, feed_dir)[1], store, run_ts)


def restate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert changes of a folder's feed; the folder stays as it is."""
    users, txns = store_of(spark, data_dir)
    return restate(txns, users, feeds_of(spark, data_dir)[1], TableStore(spark, fresh_subdir(spark, "restated")), DEFAULT_RUN_TS)
