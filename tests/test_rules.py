"""Monitoring rules at their thresholds, on hand-built rows (all made up for the test)."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from ledgerlens import schemas
from ledgerlens.plans import monitoring as mon

D = Decimal
T0 = datetime(2026, 5, 1, 10, 0, 0)
USERS = [
    ("U1", "Ann", "Lee", 65, D("20000.00"), "unemployed", "x"),
    ("U2", "Bo", "Ng", 64, D("0.00"), "employee", None),
    ("U3", "Cy", "O'Neil", None, None, "retired", "y"),
    ("U4", "Di", "Ro", 30, D("-5.00"), None, "z"),
    ("U5", "Ed", "Su", 40, D("8000.00"), "Unemployed", "z"),
]
TXNS = [
    ("a1", "U1", D("5000.00"), "transfer", T0),
    ("a2", "U1", D("4999.99"), "transfer", T0 + timedelta(hours=1)),
    ("a3", "U1", D("1000.00"), "purchase", T0 + timedelta(hours=2)),
    ("a4", "U1", D("999.99"), "purchase", T0 + timedelta(hours=3)),
    ("a5", "U1", D("1999.99"), "transfer", T0 + timedelta(days=1)),
    ("b1", "U2", D("0.00"), "payment", T0),
    ("b2", "U2", D("0.01"), "payment", T0),
    ("c1", "U3", D("9000.00"), "transfer", T0),
    ("d1", "U4", D("1.00"), "payment", T0),
    ("e1", "U5", D("2000.00"), "purchase", T0),
    ("e2", "U5", D("2000.01"), "purchase", T0 + timedelta(seconds=1)),
    ("z1", "U404", D("9000.00"), "transfer", T0),
]


def frames(spark, txns=TXNS):
    return spark.createDataFrame(txns, schemas.TRANSACTIONS), spark.createDataFrame(USERS, schemas.USERS)


def ids(df):
    return sorted(r["txn_id"] for r in df.collect())


def test_enrich_drops_unknown_users(spark):
    assert "z1" not in ids(mon.enrich_transactions(*frames(spark)))
    assert len(ids(mon.enrich_transactions(*frames(spark)))) == len(TXNS) - 1


def test_large_single_at_threshold(spark):
    assert ids(mon.rule_large_single(*frames(spark))) == ["a1", "c1"]


def test_income_ratio_edges(spark):
    out = {r["txn_id"]: r["amount_to_income_ratio"] for r in mon.rule_income_ratio(*frames(spark)).collect()}
    # 2000.00 is exactly a quarter of 8000.00 (not flagged); zero income flags positive amounts only.
    assert sorted(out) == ["b2", "e2"]
    assert out["b2"] is None


def test_occupation_spend_exact_match(spark):
    assert ids(mon.rule_occupation_spend(*frames(spark))) == ["a1", "a2", "a3", "a5"]


def test_senior_transfer(spark):
    assert ids(mon.rule_senior_transfer(*frames(spark))) == ["a1", "a2"]


def test_velocity_fifth_exactly_24h_later_is_not_flagged(spark):
    rows = [(f"v{i}", "U1", D("1.00"), "purchase", T0 + timedelta(hours=6 * i)) for i in range(4)]
    rows.append(("v4", "U1", D("1.00"), "purchase", T0 + timedelta(hours=24)))
    rows.append(("v5", "U1", D("1.00"), "purchase", T0 + timedelta(hours=24)))
    out = {r["txn_id"]: r["txn_count_24h"] for r in mon.rule_velocity(*frames(spark, rows)).collect()}
    assert out == {"v5": 5}


def test_withdrawal_spike_ignores_other_types(spark):
    rows = [
        ("w1", "U2", D("1500.00"), "withdrawal", T0),
        ("p1", "U2", D("5000.00"), "purchase", T0 + timedelta(hours=1)),
        ("w2", "U2", D("1499.99"), "WITHDRAWAL", T0 + timedelta(hours=2)),
        ("w3", "U2", D("1500.00"), "withdrawal", T0 + timedelta(days=7)),
        ("w4", "U2", D("1500.00"), "withdrawal", T0 + timedelta(days=7, seconds=1)),
    ]
    out = {r["txn_id"]: r["withdrawal_sum_7d"] for r in mon.rule_withdrawal_spike(*frames(spark, rows)).collect()}
    assert out == {"w4": D("3000.00")}


def test_all_rules_equal_single_rules(spark):
    txns, users = frames(spark)
    alerts = mon.all_rules_alerts(txns, users)
    got = sorted((r["txn_id"], r["rule_name"]) for r in alerts.collect())
    expected = []
    for name, df in [("large_single_txn", mon.rule_large_single(txns, users)),
                     ("income_ratio", mon.rule_income_ratio(txns, users)),
                     ("unemployed_spend", mon.rule_occupation_spend(txns, users)),
                     ("senior_transfer", mon.rule_senior_transfer(txns, users)),
                     ("rolling_volume_30d", mon.rule_rolling_volume(txns, users)),
                     ("velocity_24h", mon.rule_velocity(txns, users)),
                     ("withdrawal_spike_7d", mon.rule_withdrawal_spike(txns, users))]:
        expected += [(i, name) for i in ids(df)]
    assert got == sorted(expected)
    counts = {r["rule_name"]: (r["flagged_rows"], r["flagged_users"]) for r in mon.alert_counts_by_rule(alerts).collect()}
    assert len(counts) == 7 and counts["velocity_24h"] == (0, 0)
