"""Streaming jobs run to completion over the files present now (``availableNow``).

Each call uses a fresh sink, store and checkpoint folder below the cluster's
checkpoint root and returns what the stream produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.plans import monitoring
from ledgerlens.session import fresh_subdir
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.streaming import alerts, ingest, velocity


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path the file stream source accepts for table ``name``.

    The source watches a folder or a glob; a table kept as one file is
    watched through a glob that matches exactly that file.
    """
    path = table_path(data_dir, name)
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_single_txn_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_subdir(spark, "stream-single-rules")
    users = read_table(spark, data_dir, "users", schemas.USERS)
    query = alerts.start_single_txn_alerts(spark, stream_path(spark, data_dir, "transactions"), users,
                                           f"{root}/alerts", f"{root}/_checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/alerts")


def stream_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_subdir(spark, "stream-rolling-volume")
    store = TableStore(spark, f"{root}/store")
    users = read_table(spark, data_dir, "users", schemas.USERS)
    query = alerts.start_rolling_volume(spark, stream_path(spark, data_dir, "transactions"), users, store,
                                        f"{root}/_checkpoint")
    query.awaitTermination()
    if not store.has(alerts.ALERTS):  # no batch ran, as there were no transactions
        txns = spark.createDataFrame([], schemas.TRANSACTIONS)
        return monitoring.rule_rolling_volume(txns, users).select(*alerts.alert_columns())
    return alerts.current_alerts(store)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_subdir(spark, "stream-feed-ingest")
    store = TableStore(spark, f"{root}/store")
    users = read_table(spark, data_dir, "users", schemas.USERS)
    stored = read_table(spark, data_dir, "transactions", schemas.TRANSACTIONS)
    query = ingest.start_feed_ingest(spark, stream_path(spark, data_dir, "txn_feed"), users, stored, store,
                                     f"{root}/_checkpoint")
    query.awaitTermination()
    return ingest.accepted_transactions(store)


def stream_velocity_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_subdir(spark, "stream-velocity-cases")
    store = TableStore(spark, f"{root}/store")
    users = read_table(spark, data_dir, "users", schemas.USERS)
    query = velocity.start_velocity_cases(spark, stream_path(spark, data_dir, "transactions"), users, store,
                                          f"{root}/_checkpoint")
    query.awaitTermination()
    return velocity.current_cases(store)
