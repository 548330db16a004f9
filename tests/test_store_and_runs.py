"""Commits that race, alert tables that keep their columns, and runs of single rules."""

from __future__ import annotations

from datetime import datetime

import pytest

from ledgerlens.jobs import incremental as incremental_jobs
from ledgerlens.jobs import monitoring as monitoring_jobs
from ledgerlens.operators.quantile import exact_quantiles
from ledgerlens.plans import quality
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table


@pytest.fixture()
def store(spark, small_dir, scratch) -> TableStore:
    made = TableStore(spark, f"{scratch}/store")
    for name in ("users", "transactions"):
        made.replace(name, read_table(spark, small_dir, name))
    return made


def test_a_commit_between_listing_and_publishing_is_not_lost(spark, store):
    rows = spark.range(3)
    ours, theirs = store.stage("ours", rows), store.stage("theirs", rows)
    listed = store._sequences()
    store.commit(append={"theirs": theirs})
    store._sequences = lambda: listed  # what a slower writer has seen
    with pytest.raises(RuntimeError, match="concurrently"):
        store.commit(append={"ours": ours})
    del store._sequences
    assert store.has("theirs") and not store.has("ours")


def test_alert_table_keeps_its_columns(spark, small_dir, store):
    columns = []
    for day, run in enumerate((monitoring_jobs.run_monitoring, None, monitoring_jobs.run_monitoring)):
        when = datetime(2026, 6, 1 + day)
        if run:
            run(spark, store, when)
        else:
            incremental_jobs.run_incremental_monitoring(spark, small_dir, store, when)
        columns.append(store.read("high_value_monitored").columns)
    assert columns[0][-1] == "flagged_at" and columns[0] == columns[1] == columns[2]


def test_each_rule_replaces_its_own_table_only(spark, small_dir, store):
    tables = {}
    for name in ("velocity_24h", "large_single_txn"):
        rule = monitoring_jobs.RULES[name]()
        before = {t: f for t, f in store.manifest().items() if t != "monitoring_audit"}
        monitoring_jobs.run_monitoring(spark, store, datetime(2026, 6, 1), rule)
        tables[name] = rule.output_table or rule.name
        after = store.manifest()
        assert all(after[t] == f for t, f in before.items())
        got = {r["txn_id"] for r in store.read(tables[name]).collect()}
        assert got == {r["txn_id"] for r in monitoring_jobs.monitor_rule_run(spark, small_dir, name).collect()}
    assert len(set(tables.values())) == 2
    assert store.read("monitoring_audit").count() == 2


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quantiles_do_not_depend_on_exchange_reuse(spark, small_dir, reuse):
    amounts = read_table(spark, small_dir, "transactions")
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = exact_quantiles(amounts, "txn_amount", [0.25, 0.5, 0.75]).first()
        want = amounts.selectExpr("percentile(txn_amount, array(0.25, 0.5, 0.75)) p").first().p
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert list(got) == pytest.approx(want)


def test_check_unique_names_repeated_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "id int")
    assert {tuple(r) for r in quality.check_unique(df, ["id"]).collect()} == {(2, 2), (None, 2)}
