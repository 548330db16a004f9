"""The business day, single rules after quiet days, and the all-or-nothing load of clean feeds."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlens import schemas
from ledgerlens.jobs import loading, monitoring
from ledgerlens.sources import TableStore, read_table

RUN = datetime(2026, 6, 2)


def seeded(spark, folder, data_dir) -> TableStore:
    store = TableStore(spark, folder)
    store.commit(replace={name: store.stage(name, read_table(spark, data_dir, name)) for name in ("users", "transactions")})
    return store


def plain_new_rows(user_feed, txn_feed, users: set, txn_ids: set) -> tuple[dict, dict]:
    """The first valid version of every new key in both feeds, checked row by row."""
    def text(v):
        return v.strip() if v and v.strip() else None

    new_users, new_txns = {}, {}
    for r in sorted((r for r in user_feed if r.request_type == "open"), key=lambda r: r.received_at):
        age, income, job = text(r.user_age), text(r.user_income), text(r.occupation)
        good = (text(r.user_id) and text(r.first_name) and text(r.last_name) and len(r.user_id) <= 20
                and len(r.first_name) <= 50 and len(r.last_name) <= 50 and (job is None or r.occupation in schemas.OCCUPATIONS)
                and (age is None or re.fullmatch(r"[+-]?[0-9]+", age) and int(age) >= 18)
                and (income is None or re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", income) and abs(Decimal(income)) < 10**10))
        if good and r.user_id not in users:
            new_users.setdefault(r.user_id, r)
    known = users | set(new_users)
    for r in sorted(txn_feed, key=lambda r: r.loaded_at):
        good = (r.user_id in known and r.txn_id and len(r.txn_id) <= 50 and r.txn_timestamp and r.txn_amount is not None
                and 0 <= r.txn_amount < 10**10 and len(r.transaction_type or "") <= 20)
        if good and r.txn_id not in txn_ids:
            new_txns.setdefault(r.txn_id, r)
    return new_users, new_txns


def test_a_day_without_matching_rows_clears_the_alerts(spark, small_dir, scratch):
    store = seeded(spark, scratch, small_dir)
    rule = monitoring.RULES["withdrawal_spike_7d"]
    assert monitoring.run_monitoring(spark, store, RUN, rule()).rows_flagged > 0
    quiet = store.read("transactions").where("transaction_type = 'purchase'")
    store.replace("transactions", quiet)
    monitoring.run_monitoring(spark, store, datetime(2026, 6, 3), rule())
    assert store.read("withdrawal_spike_7d").count() == 0
    assert sorted(r.rows_flagged > 0 for r in store.read(monitoring.AUDIT_TABLE).collect()) == [False, True]


def test_clean_feeds_fill_both_tables_once(spark, small_dir, scratch):
    store = seeded(spark, f"{scratch}/store", small_dir)
    before = store.read("transactions").count()
    # Made-up feeds without a fault: one sign-up, and a transaction of that user sent twice.
    day = datetime(2026, 6, 1, 8)
    spark.createDataFrame([("U9999999999", "Ada", "Example", "40", "50000", "employee", "Oslo", "open", day)],
                          schemas.USER_FEED).write.parquet(f"{scratch}/feeds/user_feed.parquet")
    spark.createDataFrame([("new-1", "U9999999999", Decimal("7.50"), "purchase", day, day)] * 2,
                          schemas.TXN_FEED).write.parquet(f"{scratch}/feeds/txn_feed.parquet")
    rows = {r["table_name"]: r["rows_inserted"] for r in loading.run_load_feeds(spark, f"{scratch}/feeds", store)}
    assert rows == {"users": 1, "transactions": 1}
    assert store.read("transactions").count() == before + 1
    assert store.read("users").where(F.col("user_id") == "U9999999999").count() == 1
    rows = {r["table_name"]: r["rows_inserted"] for r in loading.run_load_feeds(spark, f"{scratch}/feeds", store)}
    assert rows == {"users": 0, "transactions": 0}
