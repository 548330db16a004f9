"""Incremental daily monitoring after a feed load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.functions.parse import ntz_literal
from ledgerlens.plans import incremental, loading
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table

ALERTS = "high_value_monitored"


def incremental_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that the feed's new transactions create or change."""
    txns = read_table(spark, data_dir, "transactions", schemas.TRANSACTIONS)
    users = read_table(spark, data_dir, "users", schemas.USERS)
    feed = read_table(spark, data_dir, "txn_feed", schemas.TXN_FEED)
    new_rows, _ = loading.insert_new_transactions(feed, txns, users)
    # The accepted rows are feed-sized; checkpointing them to the shared
    # checkpoint folder keeps the later planning actions from re-validating the feed.
    ensure_checkpoint_dir(spark)
    return incremental.changed_alerts(txns, new_rows.checkpoint(), users)


def run_incremental_monitoring(spark: SparkSession, feed_dir: str, store: TableStore, run_ts: datetime) -> int:
    """Append the feed's new transactions and upsert changed alerts, in one commit.

    The new rows are staged first and the alerts are computed from the staged
    copy, so a rerun after a failure before the commit recomputes the same
    result, and a rerun after the commit finds no new rows and changes nothing.
    Changed alerts are stamped with ``run_ts``; the others keep their stamp.
    Returns the number of alert rows written or replaced.
    """
    txns = store.read("transactions", schemas.TRANSACTIONS)
    users = store.read("users", schemas.USERS)
    feed = read_table(spark, feed_dir, "txn_feed", schemas.TXN_FEED)
    new_rows, _ = loading.insert_new_transactions(feed, txns, users)
    new_folder = store.stage("transactions", new_rows)
    staged = spark.read.schema(schemas.TRANSACTIONS).parquet(f"{store.root}/{new_folder}")
    changes = incremental.changed_alerts(txns, staged, users).drop("is_new").withColumn("flagged_at", ntz_literal(run_ts))
    if store.has(ALERTS):
        current = store.read(ALERTS, changes.schema).select(*changes.columns)
        table = incremental.upsert_alerts(current, changes)
    else:
        table = changes
    alert_folder = store.stage(ALERTS, table)
    store.commit(append={"transactions": new_folder}, replace={ALERTS: alert_folder})
    return spark.read.parquet(f"{store.root}/{alert_folder}").join(changes.select("txn_id"), "txn_id",
                                                                   "left_semi").count()
