"""Approximate variants stay within their stated tolerances of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import rows_of
from ledgerlens import schemas
from ledgerlens.jobs import credit as credit_jobs
from ledgerlens.jobs import wrangling as wrangling_jobs
from ledgerlens.operators.quantile import exact_quantiles
from ledgerlens.plans import credit
from ledgerlens.sources.tables import read_table


def test_approximate_late_payers_equal_exact_rows_for_their_threshold(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    app = read_table(spark, folder, "application_train", schemas.APPLICATION_TRAIN)
    inst = read_table(spark, folder, "installments_payments", schemas.INSTALLMENTS_PAYMENTS)
    t = credit.credit_quantile(app, 0.75, approx=True).collect()[0]["q"]
    lo, hi = exact_quantiles(app, "credit_amount", [0.74, 0.76]).collect()[0]
    assert lo <= t <= hi
    selected = (app.where(F.col("credit_amount") > F.lit(t))
                .join(credit.customer_mean_delay(inst), "customer_id").where(F.col("avg_payment_delay") > 30))
    want = selected.groupBy("CODE_GENDER").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.lit(100.0) * F.count_if(F.col("TARGET") == 1).cast("double") / F.count(F.lit(1)).cast("double"))
        .alias("default_rate_pct"),
        F.avg("avg_payment_delay").alias("avg_days_late"))
    got = credit_jobs.high_risk_late_payers_approx(spark, folder)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_approximate_describe_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = {r["statistic"]: r["value"] for r in wrangling_jobs.describe_numeric_approx(spark, folder).collect()}
    exact = {r["statistic"]: r["value"] for r in wrangling_jobs.describe_numeric(spark, folder).collect()}
    for name in ("count", "min", "max"):
        assert approx[name] == exact[name]
    for name in ("mean", "std"):
        assert abs(approx[name] - exact[name]) <= 1e-9 * abs(exact[name])
    txns = read_table(spark, folder, "transactions", schemas.TRANSACTIONS)
    for name, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        lo, hi = exact_quantiles(txns, "txn_amount", [p - 0.01, p + 0.01]).collect()[0]
        assert lo <= approx[name] <= hi
