"""Feed validation and loading: read-only queries and the jobs that write the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.plans import loading
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table


def feeds_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "user_feed", schemas.USER_FEED),
            read_table(spark, data_dir, "txn_feed", schemas.TXN_FEED))


def store_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "users", schemas.USERS),
            read_table(spark, data_dir, "transactions", schemas.TRANSACTIONS))


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    user_feed, txn_feed = feeds_of(spark, data_dir)
    users, _ = store_of(spark, data_dir)
    return loading.feed_violations(user_feed, txn_feed, users)


def load_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    user_feed, txn_feed = feeds_of(spark, data_dir)
    users, txns = store_of(spark, data_dir)
    return loading.load_feeds(user_feed, txn_feed, users, txns)[0]


def insert_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, txn_feed = feeds_of(spark, data_dir)
    users, txns = store_of(spark, data_dir)
    return loading.insert_new_transactions(txn_feed, txns, users)[0]


def insert_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    user_feed, _ = feeds_of(spark, data_dir)
    users, _ = store_of(spark, data_dir)
    return loading.insert_new_users(user_feed, users)[0]


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, txn_feed = feeds_of(spark, data_dir)
    users, txns = store_of(spark, data_dir)
    return loading.upsert_transactions(txns, txn_feed, users)[0]


def cascade_delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    user_feed, _ = feeds_of(spark, data_dir)
    users, txns = store_of(spark, data_dir)
    return loading.cascade_delete_users(user_feed, users, txns)["removed"]


def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    _, txn_feed = feeds_of(spark, data_dir)
    _, txns = store_of(spark, data_dir)
    return loading.reconcile_feed_with_store(txns, txn_feed)


def cluster_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, txns = store_of(spark, data_dir)
    return loading.cluster_layout(txns)


# Jobs that write a store ------------------------------------------------------

def not_yet_quarantined(store: TableStore, rows: DataFrame) -> DataFrame:
    """The rows that no earlier run put into the quarantine table."""
    if not store.has("quarantine"):
        return rows
    known = store.read("quarantine", rows.schema).select("record_hash").distinct()
    return rows.join(known, "record_hash", "left_anti").select(rows.columns)


def run_insert_new_transactions(spark: SparkSession, feed_dir: str, store: TableStore) -> int:
    """Append the feed's new valid transactions and quarantine rejected rows, in one commit.

    Returns the number of rows appended; a rerun with the same feed appends none.
    """
    txn_feed = read_table(spark, feed_dir, "txn_feed", schemas.TXN_FEED)
    users, txns = store.read("users", schemas.USERS), store.read("transactions", schemas.TRANSACTIONS)
    accepted, rejected = loading.insert_new_transactions(txn_feed, txns, users)
    new_folder = store.stage("transactions", accepted)
    bad_folder = store.stage("quarantine", not_yet_quarantined(
        store, loading.quarantine_rows(rejected, "txn_feed", "txn_id", "loaded_at")))
    store.commit(append={"transactions": new_folder, "quarantine": bad_folder})
    return spark.read.parquet(f"{store.root}/{new_folder}").count()


def run_insert_new_users(spark: SparkSession, feed_dir: str, store: TableStore) -> int:
    """Append new valid sign-ups and quarantine rejected requests, in one commit."""
    user_feed = read_table(spark, feed_dir, "user_feed", schemas.USER_FEED)
    accepted, rejected = loading.insert_new_users(user_feed, store.read("users", schemas.USERS))
    new_folder = store.stage("users", accepted)
    bad_folder = store.stage("quarantine", not_yet_quarantined(
        store, loading.quarantine_rows(rejected, "user_feed", "user_id", "received_at")))
    store.commit(append={"users": new_folder, "quarantine": bad_folder})
    return spark.read.parquet(f"{store.root}/{new_folder}").count()


def run_load_feeds(spark: SparkSession, feed_dir: str, store: TableStore) -> list:
    """The all-or-nothing daily load; both tables change in one commit or neither does."""
    user_feed, txn_feed = feeds_of(spark, feed_dir)
    users, txns = store.read("users", schemas.USERS), store.read("transactions", schemas.TRANSACTIONS)
    report, new_users, new_txns = loading.load_feeds(user_feed, txn_feed, users, txns)
    rows = report.collect()
    if sum(r["rows_violating"] for r in rows) > 0:
        return rows
    store.commit(append={"users": store.stage("users", new_users),
                         "transactions": store.stage("transactions", new_txns)})
    return rows


def run_upsert_transactions(spark: SparkSession, feed_dir: str, store: TableStore) -> dict:
    """Replace transactions with the merged table in one commit; returns inserted and updated counts."""
    txn_feed = read_table(spark, feed_dir, "txn_feed", schemas.TXN_FEED)
    users, txns = store.read("users", schemas.USERS), store.read("transactions", schemas.TRANSACTIONS)
    table, counts = loading.upsert_transactions(txns, txn_feed, users)
    result = counts.collect()[0].asDict()
    store.replace("transactions", table)
    return result


def run_cascade_delete(spark: SparkSession, feed_dir: str, store: TableStore) -> None:
    """Remove closed users and their transactions; both tables change together."""
    user_feed = read_table(spark, feed_dir, "user_feed", schemas.USER_FEED)
    users, txns = store.read("users", schemas.USERS), store.read("transactions", schemas.TRANSACTIONS)
    out = loading.cascade_delete_users(user_feed, users, txns)
    store.commit(replace={"users": store.stage("users", out["users"]),
                          "transactions": store.stage("transactions", out["transactions"])})


def run_cluster_transactions(spark: SparkSession, store: TableStore, name: str = "transactions_by_day") -> str:
    """Rewrite transactions partitioned by date and sorted by user and time within each file."""
    txns = store.read("transactions", schemas.TRANSACTIONS)
    return store.replace(name, loading.cluster_layout(txns), partition_by=["txn_date"])
