"""Jobs that write: atomic store commits, the monitoring run, loads, streams and generators."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.jobs import loading as loading_jobs
from ledgerlens.jobs import monitoring as monitoring_jobs
from ledgerlens.plans import credit, monitoring, synthetic
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import alerts as stream_alerts

RUN = datetime(2026, 6, 1)


def seeded_store(spark, root, small_dir, users=None, txns=None):
    store = TableStore(spark, root)
    users = users if users is not None else read_table(spark, small_dir, "users", schemas.USERS)
    txns = txns if txns is not None else read_table(spark, small_dir, "transactions", schemas.TRANSACTIONS)
    store.commit(replace={"users": store.stage("users", users), "transactions": store.stage("transactions", txns)})
    return store


def test_monitoring_run_replaces_and_audits(spark, small_dir, scratch):
    store = seeded_store(spark, scratch, small_dir)
    counts = monitoring_jobs.run_monitoring(spark, store, RUN)
    expected = monitoring.rule_rolling_volume(*monitoring_jobs.load(spark, small_dir)).count()
    assert counts.rows_flagged == expected > 0
    alerts = store.read("high_value_monitored")
    assert alerts.count() == expected
    assert alerts.select(F.countDistinct("flagged_at")).collect()[0][0] == 1
    monitoring_jobs.run_monitoring(spark, store, RUN)
    audit = store.read(monitoring_jobs.AUDIT_TABLE).collect()
    assert len(audit) == 1 and audit[0]["rows_flagged"] == expected


def test_monitoring_run_edge_cases(spark, small_dir, scratch):
    users = read_table(spark, small_dir, "users", schemas.USERS)
    store = seeded_store(spark, scratch, small_dir)
    monitoring_jobs.run_monitoring(spark, store, RUN)
    before = store.read("high_value_monitored").count()
    # No transaction joins a user: nothing is committed, old alerts stay.
    empty = spark.createDataFrame([], schemas.TRANSACTIONS)
    store.commit(replace={"transactions": store.stage("transactions", empty)})
    assert monitoring_jobs.run_monitoring(spark, store, RUN).rows_processed == 0
    assert store.read("high_value_monitored").count() == before
    # Rows that flag nothing: the alert table is replaced by an empty one.
    small = spark.createDataFrame([("t1", "U0000000001", Decimal("1.00"), "purchase", RUN)], schemas.TRANSACTIONS)
    store.commit(replace={"transactions": store.stage("transactions", small)})
    counts = monitoring_jobs.run_monitoring(spark, store, RUN)
    assert (counts.rows_processed, counts.rows_flagged) == (1, 0)
    assert store.read("high_value_monitored", schemas.ALERTS).count() == 0
    assert users.count() > 0


def test_insert_new_transactions_twice_inserts_nothing_more(spark, small_dir, scratch):
    store = seeded_store(spark, scratch, small_dir)
    first = loading_jobs.run_insert_new_transactions(spark, small_dir, store)
    second = loading_jobs.run_insert_new_transactions(spark, small_dir, store)
    assert first > 0 and second == 0
    txns = store.read("transactions")
    assert txns.count() == txns.select("txn_id").distinct().count()


def test_cascade_delete_changes_both_tables(spark, small_dir, scratch):
    store = seeded_store(spark, scratch, small_dir)
    loading_jobs.run_cascade_delete(spark, small_dir, store)
    closed = {r.user_id for r in read_table(spark, small_dir, "user_feed").where("request_type = 'close'").collect()}
    for name in ("users", "transactions"):
        before = [r.user_id for r in read_table(spark, small_dir, name).collect()]
        left = sorted(r.user_id for r in store.read(name).collect())
        assert left == sorted(u for u in before if u not in closed)
    assert closed.intersection(r.user_id for r in read_table(spark, small_dir, "users").collect())


def test_clustered_layout_prunes_dates(spark, small_dir, scratch):
    store = seeded_store(spark, scratch, small_dir)
    folder = loading_jobs.run_cluster_transactions(spark, store)
    path = f"{store.root}/{folder}"
    back = spark.read.parquet(path)
    assert back.count() == read_table(spark, small_dir, "transactions").count()
    day = back.where(F.col("txn_date") == "2026-04-15")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_date" in plan
    assert all(d.startswith("txn_date=") for d in os.listdir(path) if not d.startswith(("_", ".")))
    # Each file is sorted by user and time and keeps the declared types.
    files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    for file in files:
        rows = spark.read.parquet(file)
        assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in schemas.TRANSACTIONS]
        order = [(r.user_id, r.txn_timestamp) for r in rows.coalesce(1).collect()]
        assert order == sorted(order)


def test_streaming_rolling_volume_with_late_rows_and_restart(spark, small_dir, scratch):
    txns = read_table(spark, small_dir, "transactions", schemas.TRANSACTIONS)
    users = read_table(spark, small_dir, "users", schemas.USERS)
    source = os.path.join(scratch, "incoming")
    # Later rows arrive first: the second file holds the earliest month.
    txns.where(F.col("txn_timestamp") >= "2026-04-15").write.parquet(os.path.join(source, "part1"))
    txns.where(F.col("txn_timestamp") < "2026-04-15").write.parquet(os.path.join(source, "part2"))
    store = TableStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    pattern = os.path.join(source, "*")
    stream_alerts.start_rolling_volume(spark, pattern, users, store, checkpoint,
                                       max_files_per_trigger=1).awaitTermination()
    # A restart from the same checkpoint finds nothing new and changes nothing.
    stream_alerts.start_rolling_volume(spark, pattern, users, store, checkpoint).awaitTermination()
    got = sorted((r["txn_id"], r["rolling_30d_sum"]) for r in stream_alerts.current_alerts(store).collect())
    want = sorted((r["txn_id"], r["rolling_30d_sum"]) for r in monitoring.rule_rolling_volume(txns, users).collect())
    assert got == want


def test_generated_transactions_are_reproducible_and_valid(spark):
    users = synthetic.generate_users(spark, 700, seed=3)
    a = synthetic.generate_transactions(users, seed=9)
    b = synthetic.generate_transactions(users.repartition(7), seed=9)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("txn_id").alias("ids"),
        F.avg((F.col("txn_amount") >= 2500).cast("int")).alias("high"),
        F.min("txn_timestamp").alias("lo"), F.max("txn_timestamp").alias("hi")).collect()[0]
    assert stats.n == stats.ids and stats.n >= 10_000
    assert abs(stats.high - 0.10) < 0.01
    assert abs(stats.n / 700 - 15) < 0.3
    assert stats.lo >= synthetic.START and stats.hi <= synthetic.END
    per_user = a.groupBy("user_id").count().agg(F.min("count"), F.max("count")).collect()[0]
    assert per_user[0] >= 10 and per_user[1] <= 20
    bursts = synthetic.inject_bursts(users, seed=9)
    flagged = monitoring.rule_rolling_volume(a.unionByName(bursts), users).select("user_id").distinct()
    assert {r[0] for r in flagged.collect()} >= {"U0001", "U0002", "U0003"}


def test_credit_edges(spark):
    app = spark.createDataFrame(
        [(1, 1, "F", "A", Decimal("1")), (2, 0, "F", "A", Decimal("2")), (3, 1, "M", "A", Decimal("3")),
         (4, 0, "M", "B", Decimal("4")), (5, 1, "M", "B", None)], schemas.APPLICATION_TRAIN)
    q = credit.credit_quantile(app).collect()[0]["q"]
    assert q == 3.25
    inst = spark.createDataFrame(
        [(4, 1, 1, -100, -60, Decimal("1"), Decimal("1")), (4, 1, 2, -100, None, Decimal("1"), None),
         (3, 1, 1, -100, -70, Decimal("1"), Decimal("1")), (5, 1, 1, -50, -60, Decimal("1"), Decimal("1"))],
        schemas.INSTALLMENTS_PAYMENTS)
    # Customer 4 pays 40 days late, above both bars; customer 3 is exactly 30 late and not selected.
    rows = credit.high_risk_late_payers(app, inst).collect()
    assert [(r["CODE_GENDER"], r["customers"], r["avg_days_late"]) for r in rows] == [("M", 1, 40.0)]
    bureau = spark.createDataFrame([(10, 1, True, 730, None), (11, 1, True, 731, 2)], schemas.BUREAU)
    top = {r["customer_id"]: r for r in credit.instability_score(app, bureau, inst).collect()}
    assert top[1]["active_last_2y"] == 1 and top[1]["total_prolongations"] == 2
    assert top[5]["avg_payment_delay"] == 0.0 and top[5]["active_last_2y"] == 0


def test_generated_user_ids_stay_unique_past_four_digits(spark):
    users = synthetic.generate_users(spark, 12_000, seed=1)
    assert users.select("user_id").distinct().count() == 12_000
    assert users.where(F.col("user_id") == "U12000").count() == 1
    assert users.agg(F.min("user_age"), F.max("user_age")).collect()[0] == (18, 75)


def test_store_compaction_keeps_rows(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    txns = read_table(spark, small_dir, "transactions", schemas.TRANSACTIONS)
    for part in range(3):
        store.append("transactions", txns.where(F.pmod(F.hash("txn_id"), F.lit(3)) == part))
    assert len(store.manifest()["transactions"]) == 3
    store.compact("transactions", files=2)
    assert len(store.manifest()["transactions"]) == 1
    back = store.read("transactions")
    assert back.exceptAll(txns).count() == 0 and txns.exceptAll(back).count() == 0


def test_upsert_twice_changes_nothing_and_reports_counts(spark, small_dir, scratch):
    store = seeded_store(spark, scratch, small_dir)
    first = loading_jobs.run_upsert_transactions(spark, small_dir, store)
    table = sorted(store.read("transactions").collect())
    second = loading_jobs.run_upsert_transactions(spark, small_dir, store)
    assert sorted(store.read("transactions").collect()) == table
    assert first["rows_inserted"] > 0 and first["rows_updated"] > 0
    assert second["rows_inserted"] == 0
    assert len(table) == len({r["txn_id"] for r in table})


def test_insert_new_users_quarantines_and_rerun_inserts_nothing(spark, small_dir, scratch):
    store = seeded_store(spark, scratch, small_dir)
    first = loading_jobs.run_insert_new_users(spark, small_dir, store)
    assert first > 0 and loading_jobs.run_insert_new_users(spark, small_dir, store) == 0
    quarantine = store.read("quarantine")
    assert quarantine.where(F.size("violations") == 0).count() == 0 and quarantine.count() > 0
    users = store.read("users")
    assert users.count() == users.select("user_id").distinct().count()


def test_inject_bursts_on_stored_users(spark, data_root):
    from datetime import timedelta as td

    from ledgerlens.jobs import synthetic as synthetic_jobs
    from ledgerlens.operators.rolling import TrailingFeature, add_trailing_features

    folder = os.path.join(data_root, "sf0.01")
    bursts = synthetic_jobs.inject_bursts(spark, folder)
    users = sorted(r[0] for r in read_table(spark, folder, "users").select("user_id").collect())
    rows = bursts.collect()
    assert {r["user_id"] for r in rows} == set(users[:3]) and len(rows) == 24
    assert len({r["txn_id"] for r in rows}) == 24 and all(r["txn_id"].startswith("TXNHV") for r in rows)
    for r in rows:
        assert Decimal("1400.00") <= r["txn_amount"] <= Decimal("2200.00") and r["transaction_type"] == "transfer"
        offset = r["txn_timestamp"] - synthetic.BURST_START
        assert offset.seconds % 3600 == 0 and (offset - td(days=offset.days - offset.days % 2)).total_seconds() <= 12 * 3600
    sums = add_trailing_features(bursts, [TrailingFeature("s", td(days=30), F.col("txn_amount"))])
    last = sums.groupBy("user_id").agg(F.max("s").alias("s")).collect()
    assert all(r["s"] >= 10000 for r in last)
