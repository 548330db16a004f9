"""Write-side guarantees: schema checks before loads, stream restarts and incremental reruns."""

from __future__ import annotations

from datetime import datetime

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.jobs import credit as credit_jobs
from ledgerlens.jobs import incremental as incremental_jobs
from ledgerlens.jobs.streaming import stream_path
from ledgerlens.plans import monitoring
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import alerts as stream_alerts
from ledgerlens.streaming import ingest


def test_ingest_fails_before_writing_on_schema_mismatch(spark, small_dir, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for name in schemas.CREDIT_TABLES:
        df = read_table(spark, small_dir, name)
        if name == "bureau":
            df = df.withColumn("prolongations", F.col("prolongations").cast("string"))
        df.write.parquet(os.path.join(source, f"{name}.parquet"))
    store = os.path.join(scratch, "store")
    with pytest.raises(ValueError, match="declared schema"):
        credit_jobs.ingest_tables(spark, source, store)
    assert not os.path.exists(store)


def test_ingest_round_trip(spark, small_dir, scratch):
    store = os.path.join(scratch, "store")
    counts = {r["table_name"]: (r["rows_read"], r["rows_written"])
              for r in credit_jobs.ingest_tables(spark, small_dir, store).collect()}
    assert all(a == b > 0 for a, b in counts.values()) and len(counts) == 4
    back = spark.read.parquet(os.path.join(store, "installments_payments.parquet"))
    original = read_table(spark, small_dir, "installments_payments")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_single_rule_stream_restart_emits_once(spark, small_dir, scratch):
    users = read_table(spark, small_dir, "users", schemas.USERS)
    source = stream_path(spark, small_dir, "transactions")
    sink, checkpoint = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    stream_alerts.start_single_txn_alerts(spark, source, users, sink, checkpoint).awaitTermination()
    first = spark.read.parquet(sink).count()
    stream_alerts.start_single_txn_alerts(spark, source, users, sink, checkpoint).awaitTermination()
    again = spark.read.parquet(sink)
    assert again.count() == first > 0
    assert again.select("txn_id", "rule_name").distinct().count() == first


def test_feed_ingest_in_batches_equals_batch_load(spark, small_dir, scratch):
    feed = read_table(spark, small_dir, "txn_feed", schemas.TXN_FEED)
    users = read_table(spark, small_dir, "users", schemas.USERS)
    stored = read_table(spark, small_dir, "transactions", schemas.TRANSACTIONS)
    source = os.path.join(scratch, "feed")
    # Later-loaded rows arrive first, so earlier versions of a txn_id come in a later batch.
    feed.where(F.col("loaded_at") >= "2026-06-01 12:00:00").write.parquet(os.path.join(source, "a"))
    feed.where(F.col("loaded_at") < "2026-06-01 12:00:00").write.parquet(os.path.join(source, "b"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "ckpt")
    for _ in range(2):
        ingest.start_feed_ingest(spark, os.path.join(source, "*"), users, stored, store, checkpoint,
                                 max_files_per_trigger=1).awaitTermination()
    from ledgerlens.plans.loading import insert_new_transactions
    want = sorted(insert_new_transactions(feed, stored, users)[0].collect())
    got = sorted(ingest.accepted_transactions(store).collect())
    assert got == want


def test_incremental_rerun_changes_nothing(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    users = read_table(spark, small_dir, "users", schemas.USERS)
    txns = read_table(spark, small_dir, "transactions", schemas.TRANSACTIONS)
    store.commit(replace={"users": store.stage("users", users), "transactions": store.stage("transactions", txns)})
    incremental_jobs.run_incremental_monitoring(spark, small_dir, store, datetime(2026, 6, 2))
    first_txns = store.read("transactions").count()
    first_alerts = sorted(store.read("high_value_monitored").collect())
    incremental_jobs.run_incremental_monitoring(spark, small_dir, store, datetime(2026, 6, 2))
    assert store.read("transactions").count() == first_txns > txns.count()
    assert sorted(store.read("high_value_monitored").collect()) == first_alerts
    merged = store.read("transactions", schemas.TRANSACTIONS)
    full = monitoring.rule_rolling_volume(merged, users)
    changed_ids = {r["txn_id"] for r in incremental_jobs.incremental_rolling_volume(spark, small_dir).collect()}
    assert changed_ids <= {r["txn_id"] for r in full.collect()}


def test_ingest_csv_files_under_declared_schema(spark, small_dir, scratch):
    source = os.path.join(scratch, "csv")
    for name in schemas.CREDIT_TABLES:
        read_table(spark, small_dir, name).coalesce(1).write.option("header", "true").csv(
            os.path.join(source, f"{name}.csv"))
    counts = {r["table_name"]: (r["rows_read"], r["rows_written"])
              for r in credit_jobs.ingest_files(spark, source, os.path.join(scratch, "store")).collect()}
    for name in schemas.CREDIT_TABLES:
        assert counts[name][0] == counts[name][1] == read_table(spark, small_dir, name).count()


def test_ingest_csv_fails_on_bad_value(spark, scratch):
    source = os.path.join(scratch, "bad")
    # A made-up row whose customer id is not a number.
    spark.createDataFrame([("x1", "1", "F", "Salaried", "10.00")],
                          "customer_id string, TARGET string, CODE_GENDER string, NAME_INCOME_TYPE string, "
                          "credit_amount string").write.option("header", "true").csv(
        os.path.join(source, "application_train.csv"))
    with pytest.raises(Exception):
        credit_jobs.ingest_files(spark, source, os.path.join(scratch, "store"),
                                 tables={"application_train": schemas.APPLICATION_TRAIN})
    assert not os.path.exists(os.path.join(scratch, "store"))


def test_reset_tables_and_type_checks(spark, scratch):
    from ledgerlens.plans.quality import check_types
    from ledgerlens.sources.store import reset_tables

    store = TableStore(spark, scratch)
    reset_tables(store, {"users": schemas.USERS, "transactions": schemas.TRANSACTIONS})
    assert store.read("users").count() == 0 and store.read("transactions").schema == schemas.TRANSACTIONS
    raw = spark.createDataFrame([("1", "12.5", "ok"), ("x", "123456789012.00", "y" * 21)], "a string, b string, c string")
    bad = sorted((r["a"], r["constraint_name"]) for r in check_types(
        raw, {"a": "int", "b": "decimal(12,2)"}, {"c": 20}).collect())
    assert bad == [("x", "bad_type:a"), ("x", "bad_type:b"), ("x", "too_long:c")]


def test_feed_ingest_replayed_batch_is_skipped(spark, small_dir, scratch):
    feed = read_table(spark, small_dir, "txn_feed", schemas.TXN_FEED)
    users = read_table(spark, small_dir, "users", schemas.USERS)
    stored = read_table(spark, small_dir, "transactions", schemas.TRANSACTIONS)
    store = TableStore(spark, os.path.join(scratch, "store"))
    process = ingest.feed_ingest_batch(store, users, stored)
    process(feed, 0)
    before = (store.read(ingest.ACCEPTED).count(), store.read(ingest.QUARANTINE).count())
    process(feed, 0)
    assert (store.read(ingest.ACCEPTED).count(), store.read(ingest.QUARANTINE).count()) == before
    process(feed, 1)
    assert store.read(ingest.ACCEPTED).count() == before[0]


def test_read_table_rejects_missing_declared_columns(spark, small_dir):
    from pyspark.sql import types as T

    wider = T.StructType(schemas.USERS.fields + [T.StructField("segment", T.StringType())])
    with pytest.raises(ValueError, match="segment"):
        read_table(spark, small_dir, "users", wider)
    assert read_table(spark, small_dir, "users", schemas.USERS).count() > 0
