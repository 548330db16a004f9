"""The credit review job and the analyst-defined rule, against independent answers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from ledgerlens.jobs import credit as credit_jobs
from ledgerlens.jobs import monitoring as monitoring_jobs


def test_credit_review_styles_agree(spark, small_dir):
    rows = credit_jobs.credit_risk_review(spark, small_dir).collect()
    assert {r["question"] for r in rows} == {
        "default_rate_by_segment", "approval_rate_by_gender", "top_previous_credit",
        "high_risk_late_payers", "instability_score"}
    for r in rows:
        assert r["mismatched_rows"] == 0 and r["dataframe_rows"] == r["sql_rows"] > 0


def test_custom_rule_matches_brute_force(spark, small_dir):
    txns, users = monitoring_jobs.load(spark, small_dir)
    known = {r[0] for r in users.select("user_id").collect()}
    big = [r for r in txns.where((F.col("transaction_type") == "withdrawal") & (F.col("txn_amount") >= 1000))
           .collect() if r["user_id"] in known]
    expected = set()
    for a in big:
        n = sum(1 for b in big if b["user_id"] == a["user_id"]
                and a["txn_timestamp"] - timedelta(days=7) < b["txn_timestamp"]
                and (b["txn_timestamp"] < a["txn_timestamp"]
                     or (b["txn_timestamp"] == a["txn_timestamp"] and b["txn_id"] <= a["txn_id"])))
        if n >= 3:
            expected.add((a["txn_id"], n))
    got = {(r["txn_id"], r["large_withdrawals_7d"]) for r in monitoring_jobs.apply_custom_rule(spark, small_dir).collect()}
    assert got == expected
