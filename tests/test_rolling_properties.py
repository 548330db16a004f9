"""Property test: trailing features equal a brute force for any rows and partitioning."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.rolling import TrailingFeature, add_trailing_features

BASE = datetime(2026, 4, 1)

row = st.tuples(
    st.sampled_from(["U1", "U2", "U3"]),
    st.integers(min_value=0, max_value=96),  # hours from BASE, so exact 24-hour gaps and ties are common
    st.integers(min_value=0, max_value=500_00),
)


def brute(rows, window):
    out = {}
    for a in rows:
        hits = [b for b in rows if b[1] == a[1] and a[4] - window < b[4]
                and (b[4] < a[4] or (b[4] == a[4] and b[0] <= a[0]))]
        out[a[0]] = (sum(b[2] for b in hits), len(hits))
    return out


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40), st.integers(min_value=1, max_value=6))
def test_trailing_features_property(spark, raw, partitions):
    rows = [(f"t{i:03d}", u, Decimal(c) / 100, "x", BASE + timedelta(hours=h)) for i, (u, h, c) in enumerate(raw)]
    df = spark.createDataFrame(rows, schemas.TRANSACTIONS).repartition(partitions)
    feats = [TrailingFeature("s", timedelta(hours=24), F.col("txn_amount")), TrailingFeature("n", timedelta(hours=24))]
    got = {r["txn_id"]: (r["s"], r["n"]) for r in add_trailing_features(df, feats).collect()}
    assert got == brute(rows, timedelta(hours=24))
