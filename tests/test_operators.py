"""Exact quantiles, top-n after a join and first-row deduplication against brute forces."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import first_per_key
from ledgerlens.operators.quantile import exact_quantiles
from ledgerlens.operators.topk import top_n_joined


@pytest.mark.parametrize("n,parts", [(1, 3), (2, 2), (57, 4), (400, 7)])
def test_exact_quantiles_match_numpy(spark, n, parts):
    rnd = random.Random(n)
    values = [float(rnd.choice([rnd.randint(-50, 50), 4500, 4500, 9000])) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    probs = [0.0, 0.25, 0.5, 0.74, 0.75, 0.76, 1.0]
    row = exact_quantiles(df, "x", probs, partitions=parts).collect()[0]
    for i, p in enumerate(probs):
        assert row[f"q{i}"] == pytest.approx(float(np.percentile(values, p * 100)), rel=1e-12, abs=1e-9)


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]).collect()[0]["q0"] is None


def test_top_n_joined_skips_unknown_keys(spark):
    # The latest rows belong to keys missing on the right, forcing more candidates.
    left = spark.createDataFrame([(i, "ghost" if i > 80 else f"k{i % 5}") for i in range(100)], "t int, key string")
    right = spark.createDataFrame([(f"k{i}", f"name{i}") for i in range(5)], "key string, name string")
    order = [F.col("t").desc()]
    got = [r["t"] for r in top_n_joined(left, right, "key", order, 7).collect()]
    assert got == list(range(80, 73, -1))
    # Fewer matches than asked for: the whole left side is searched.
    few = right.where("key = 'k3'")
    assert [r["t"] for r in top_n_joined(left, few, "key", order, 50).collect()] == list(range(78, 2, -5))


def test_first_per_key_is_deterministic(spark):
    rows = [("a", 2, "x"), ("a", 1, "z"), ("a", 1, "y"), ("b", None, "q"), ("b", 5, "p")]
    df = spark.createDataFrame(rows, "k string, t int, v string").repartition(3)
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], [F.col("t").asc_nulls_first(), F.col("v").asc()]).collect())
    assert got == [("a", 1, "y"), ("b", None, "q")]


def test_ntz_literal_ignores_process_and_session_zones(spark):
    from datetime import datetime

    from ledgerlens.functions.parse import ntz_literal

    value = datetime(2026, 3, 8, 2, 30, 0, 5)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark.range(1).select(ntz_literal(value)).collect()[0][0] == value
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
