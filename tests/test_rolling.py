"""Trailing windows: exact edges, ties and long histories against a brute force."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.latest import add_latest
from ledgerlens.operators.rolling import TrailingFeature, add_trailing_features
from ledgerlens.plans.incremental import changed_alerts
from ledgerlens.plans.review import customer_alert_timeline


def brute_force(rows, window, pred=lambda r: True):
    """Sum, count and masked sum per row by comparing every pair of the same user."""
    out = {}
    for a in rows:
        s, n = Decimal("0"), 0
        for b in rows:
            if b[1] != a[1] or not pred(b):
                continue
            if b[4] > a[4] - window and (b[4] < a[4] or (b[4] == a[4] and b[0] <= a[0])):
                s += b[2]
                n += 1
        out[a[0]] = (s, n)
    return out


EDGE_ROWS = [
    ("tx1", "U1", Decimal("6000.00"), "purchase", datetime(2026, 4, 1)),
    ("tx2", "U1", Decimal("3999.99"), "purchase", datetime(2026, 4, 30, 23, 59, 59, 999999)),
    ("tx3", "U1", Decimal("0.01"), "purchase", datetime(2026, 5, 1)),
    ("tx4", "U1", Decimal("3000.00"), "purchase", datetime(2026, 5, 10)),
    ("tx5", "U1", Decimal("3000.00"), "purchase", datetime(2026, 5, 10)),
    ("tx6", "U1", Decimal("10000.00"), "purchase", datetime(2026, 7, 1)),
]
EDGE_EXPECTED = {"tx1": "6000.00", "tx2": "9999.99", "tx3": "4000.00", "tx4": "7000.00", "tx5": "10000.00",
                 "tx6": "10000.00"}


def test_edges_and_ties(spark):
    df = spark.createDataFrame(EDGE_ROWS, schemas.TRANSACTIONS)
    out = add_trailing_features(df, [TrailingFeature("s", timedelta(days=30), F.col("txn_amount"))])
    got = {r["txn_id"]: r["s"] for r in out.collect()}
    assert got == {k: Decimal(v) for k, v in EDGE_EXPECTED.items()}


def _random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    base = datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        user = rnd.choice(["U1", "U1", "U1", "U2", "U3"])
        # Whole days and hours make exact 24-hour and 7-day gaps and same-time ties common.
        ts = base + timedelta(days=rnd.randint(0, 40), hours=rnd.choice([0, 0, 12]))
        kind = rnd.choice(["withdrawal", "purchase", "WITHDRAWAL", None])
        rows.append((f"t{i:04d}", user, Decimal(rnd.randint(0, 500000)) / 100, kind, ts))
    return rows


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_matches_brute_force(spark, seed):
    rows = _random_rows(seed, 240)
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS).repartition(5)
    feats = [
        TrailingFeature("s30", timedelta(days=30), F.col("txn_amount")),
        TrailingFeature("c24", timedelta(hours=24)),
        TrailingFeature("c36", timedelta(hours=36)),
        TrailingFeature("w7", timedelta(days=7),
                        F.when(F.col("transaction_type") == "withdrawal", F.col("txn_amount"))),
    ]
    out = {r["txn_id"]: r for r in add_trailing_features(df, feats).collect()}
    s30 = brute_force(rows, timedelta(days=30))
    c24 = brute_force(rows, timedelta(hours=24))
    c36 = brute_force(rows, timedelta(hours=36))
    w7 = brute_force(rows, timedelta(days=7), lambda r: r[3] == "withdrawal")
    for r in rows:
        got = out[r[0]]
        assert got["s30"] == s30[r[0]][0]
        assert got["c24"] == c24[r[0]][1]
        assert got["c36"] == c36[r[0]][1]
        if r[3] == "withdrawal":
            assert got["w7"] == w7[r[0]][0]


def test_empty_window_value_is_null(spark):
    rows = [("a", "U1", None, "x", datetime(2026, 1, 1)), ("b", "U1", Decimal("5.00"), "x", datetime(2026, 3, 1))]
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    out = {r["txn_id"]: r["s"] for r in add_trailing_features(
        df, [TrailingFeature("s", timedelta(days=30), F.col("txn_amount"))]).collect()}
    assert out == {"a": None, "b": Decimal("5.00")}


def test_other_users_do_not_change_sums(spark):
    rows = _random_rows(5, 80)
    extra = [(f"x{i}", "U9", Decimal("100.00"), "purchase", datetime(2026, 3, 10)) for i in range(20)]
    feats = [TrailingFeature("s", timedelta(days=30), F.col("txn_amount"))]
    a = {r["txn_id"]: r["s"] for r in add_trailing_features(
        spark.createDataFrame(rows, schemas.TRANSACTIONS), feats).collect()}
    b = {r["txn_id"]: r["s"] for r in add_trailing_features(
        spark.createDataFrame(rows + extra, schemas.TRANSACTIONS), feats).collect()}
    assert all(a[k] == b[k] for k in a)


def test_plan_shuffles_rows_once_and_has_no_python(spark, small_dir):
    from ledgerlens.jobs import monitoring as jobs

    df = jobs.rule_rolling_volume(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    windows = add_trailing_features(
        spark.read.parquet(f"{small_dir}/transactions.parquet"),
        [TrailingFeature("s", timedelta(days=30), F.col("txn_amount"))])
    text = windows._jdf.queryExecution().executedPlan().toString()
    # The rows move once, by user and day; the other two move one total per user and day.
    assert text.count("Exchange hashpartitioning") == 3


def test_all_features_share_one_sort_of_the_rows(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/transactions.parquet")
    feats = [
        TrailingFeature("a", timedelta(days=30), F.col("txn_amount")),
        TrailingFeature("b", timedelta(hours=24)),
        TrailingFeature("c", timedelta(days=7), F.col("txn_amount")),
    ]
    plan = add_trailing_features(df, feats)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2  # the rows, and one total per user and day


def test_busy_account_is_spread_over_tasks(spark):
    """One account holds every row; its windows are still computed in many partitions."""
    start = datetime(2025, 1, 1)
    rows = [(f"t{i:04d}", "U1", Decimal(1), "x", start + timedelta(hours=8 * i)) for i in range(900)]
    out = add_trailing_features(spark.createDataFrame(rows, schemas.TRANSACTIONS),
                                [TrailingFeature("n", timedelta(days=30))])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(sizes) == 900 and max(sizes) < 300
    assert max(r["n"] for r in out.collect()) == 90


def test_bucketed_tables_join_without_a_shuffle(spark, small_dir):
    from ledgerlens.plans.loading import write_bucketed
    from ledgerlens.plans.monitoring import enrich_transactions, transaction_features

    txns = spark.read.parquet(f"{small_dir}/transactions.parquet")
    users = spark.read.parquet(f"{small_dir}/users.parquet")
    write_bucketed(txns, "bucketed_transactions", 8)
    write_bucketed(users, "bucketed_users", 8, sort_by=("user_id",))
    table, people = spark.table("bucketed_transactions"), spark.table("bucketed_users")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = enrich_transactions(table, people)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    expected = {tuple(r) for r in transaction_features(txns, users).collect()}
    assert {tuple(r) for r in transaction_features(table, people).collect()} == expected


def test_long_history_and_a_stray_old_date(spark):
    rows = [(f"t{i:03d}", "U1", Decimal(i % 9 + 1), "x", datetime(2024, 1, 1) + timedelta(days=5 * i)) for i in range(150)]
    rows.append(("old", "U1", Decimal("7"), "x", datetime(1970, 1, 2)))
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    want = {k: v[0] for k, v in brute_force(rows, timedelta(days=30)).items()}
    out = add_trailing_features(df, [TrailingFeature("s", timedelta(days=30), F.col("txn_amount"))])
    assert {r["txn_id"]: r["s"] for r in out.collect()} == want


def test_rows_without_key_or_time_stay_with_null_features(spark):
    rows = [("a", None, Decimal("5.00"), "x", datetime(2026, 1, 1)), ("b", "U1", Decimal("5.00"), "x", None),
            ("c", "U1", Decimal("5.00"), "x", datetime(2026, 1, 1))]
    out = add_trailing_features(spark.createDataFrame(rows, schemas.TRANSACTIONS), [
        TrailingFeature("s", timedelta(days=30), F.col("txn_amount")), TrailingFeature("n", timedelta(days=1))])
    assert {r["txn_id"]: (r["s"], r["n"]) for r in out.collect()} == {
        "a": (None, None), "b": (None, None), "c": (Decimal("5.00"), 1)}


def test_a_busy_day_of_one_account_is_spread_over_tasks(spark):
    # 2,400 rows of one account within a day: no group that is sorted together holds more than an hour.
    start = datetime(2026, 5, 1)
    rows = [("busy", f"t{i:05d}", start + timedelta(seconds=36 * i), Decimal(1)) for i in range(2400)]
    df = spark.createDataFrame(rows, "user_id string, txn_id string, txn_timestamp timestamp_ntz, txn_amount decimal(12,2)")
    spread = add_trailing_features(df, [TrailingFeature("n", timedelta(days=7))]).withColumn("task", F.spark_partition_id())
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        got = spread.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sorted(r.n for r in got) == list(range(1, 2401))
    sizes = Counter(r.task for r in got)
    assert len(sizes) > 4 and max(sizes.values()) < 1000


def test_leading_windows_and_latest_values_equal_brute_force(spark):
    rng = random.Random(3)
    start = datetime(2026, 5, 1)
    rows = [(rng.choice(["a", "b", None]), f"t{i:03d}", start + timedelta(minutes=30 * rng.randrange(200)), rng.choice([None, i])) for i in range(300)]
    df = spark.createDataFrame(rows, "user_id string, txn_id string, txn_timestamp timestamp_ntz, v int")
    ahead = add_trailing_features(df, [TrailingFeature("n", timedelta(hours=5), F.col("v"))], ahead=True)
    order, hour = [F.col("txn_timestamp"), F.col("txn_id")], F.date_trunc("hour", "txn_timestamp")
    latest = add_latest(ahead, F.col("v"), "last", key="user_id", order=order, part=hour)
    both = add_latest(latest, F.col("v"), "next", key="user_id", order=[c.desc() for c in order], part=hour, ahead=True)
    got = {r.txn_id: (r.n, r["last"], r["next"]) for r in both.collect()}
    for user, txn, at, _ in rows:
        own = sorted((r[2], r[1], r[3]) for r in rows if user is not None and r[0] == user and r[3] is not None)
        later, earlier = [r for r in own if r[:2] >= (at, txn)], [r for r in own if r[:2] <= (at, txn)]
        near = [v for t, _, v in later if t < at + timedelta(hours=5)]
        assert got[txn] == (sum(near) if near else None, earlier[-1][2] if earlier else None, later[0][2] if later else None)


def test_rows_that_lie_together_by_account_are_spread_over_tasks(spark):
    start = datetime(2026, 5, 1)
    rows = [("busy", f"t{i:05d}", start + timedelta(seconds=360 * i), Decimal(1)) for i in range(500)]
    df = spark.createDataFrame(rows, "user_id string, txn_id string, txn_timestamp timestamp_ntz, txn_amount decimal(12,2)")
    joined = df.join(df.select("user_id").distinct().hint("merge"), "user_id")
    spread = add_trailing_features(joined, [TrailingFeature("n", timedelta(days=7))]).withColumn("task", F.spark_partition_id())
    before = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        got = spread.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sorted(r.n for r in got) == list(range(1, 501))
    assert len({r.task for r in got}) > 1


def joins_of_large_tables(spark, build) -> str:
    """The plan of what ``build`` returns, as if no table were small enough to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_alerts_of_busy_accounts_are_not_sorted_to_count_rules(spark, small_dir):
    alerts = spark.read.parquet(f"{small_dir}/transactions.parquet").select(
        "user_id", "txn_timestamp", "txn_id", F.lit("rule").alias("rule_name"), F.lit(1.0).alias("feature_value"))
    assert "SortMergeJoin" not in joins_of_large_tables(spark, lambda: customer_alert_timeline(alerts))


def test_rows_of_busy_accounts_are_not_sorted_to_find_changes(spark, small_dir):
    txns, users = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("transactions", "users"))
    assert "SortMergeJoin" not in joins_of_large_tables(spark, lambda: changed_alerts(txns, txns.limit(5), users))
