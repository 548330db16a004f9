"""Default scores: quality on the loan tables, independence from an applicant's own outcome, odd applicants."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import credit
from ledgerlens.plans.default_model import default_risk_scores


def auc(label: np.ndarray, score: np.ndarray) -> float:
    """Share of (defaulter, other) pairs in the right order, ties counting half."""
    _, place, count = np.unique(score, return_inverse=True, return_counts=True)
    rank = (np.cumsum(count) - (count - 1) / 2)[place]
    ones = label == 1
    return (rank[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())


def test_scores_tell_defaulters_apart(spark, data_root):
    rows = credit.default_risk_scores(spark, os.path.join(data_root, "sf0.1")).collect()
    label, score = np.array([r.TARGET for r in rows]), np.array([r.default_probability for r in rows])
    assert len(rows) >= 4000 and len({r.customer_id for r in rows}) == len(rows)
    assert ((score >= 0) & (score <= 1)).all()
    assert auc(label, score) > 0.55
    assert abs(score.mean() - label.mean()) < 0.01


def test_own_outcome_does_not_matter(spark, small_dir):
    tables = credit.load(spark, small_dir)
    app, others = tables["application_train"], [tables[n] for n in ("previous_application", "bureau", "installments_payments")]
    one = app.orderBy("customer_id").first().customer_id
    changed = app.withColumn("TARGET", F.when(F.col("customer_id") == one, 1 - F.col("TARGET")).otherwise(F.col("TARGET")))

    def score(rows):
        return default_risk_scores(rows, *others).where(F.col("customer_id") == one).first().default_probability

    assert score(app) == pytest.approx(score(changed), abs=1e-9)


def test_applicants_with_nothing_known(spark, small_dir):
    tables = credit.load(spark, small_dir)
    others = [tables[n].where("false") for n in ("previous_application", "bureau", "installments_payments")]
    # Made-up applicants: no amount, an unknown income type, and hardly any outcome to learn from.
    rows = [(i, int(i == 3), "F", "other", None) for i in range(6)]
    app = spark.createDataFrame(rows, tables["application_train"].schema)
    got = default_risk_scores(app, *others).collect()
    assert len(got) == 6 and all(0 <= r.default_probability <= 1 for r in got)
    assert default_risk_scores(app.where("false"), *others).count() == 0
