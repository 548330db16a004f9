"""Reproducible synthetic users and transactions for exercising the monitoring rules.

Every random draw is ``xxhash64(seed, field, id...)`` of the row's own
identity, so the output depends only on the inputs and the seed, never on
partitioning, task order or retries: a lost executor recomputes exactly the
same rows. Rows are produced on the executors from ``spark.range`` or by
exploding each user into its transactions, so generation scales with the
number of users.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parse import ntz_literal

# The six transaction types of generated data.
TRANSACTION_TYPES = ["purchase", "withdrawal", "transfer", "deposit", "payment", "refund"]
# The three occupations of generated users.
OCCUPATIONS = ["employee", "unemployed", "retired"]
# Name parts combined into invented first and last names.
FIRST_NAMES = ["Ada", "Ben", "Chloe", "Dmitri", "Elif", "Farah", "Goran", "Hana", "Ines", "Jonas",
               "Kofi", "Lena", "Mateo", "Nadia", "Omar", "Priya", "Quinn", "Rosa", "Sven", "Tomas"]
LAST_NAMES = ["Abbott", "Brennan", "Castillo", "Dubois", "Eriksen", "Fischer", "Garcia", "Horvat",
              "Ivanova", "Jensen", "Kowalski", "Lindqvist", "Moreau", "Novak", "O'Neil", "Petrov",
              "Quintero", "Rossi", "Santos", "Van der Berg"]

START = datetime(2026, 4, 1)
END = datetime(2026, 5, 31)
BURST_START = datetime(2026, 5, 1)


def _draw(seed: int, field: str, *ids: Column) -> Column:
    """A non-negative 63-bit pseudo-random number fixed by the seed, a field name and row ids."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(field), *ids) % F.lit(1 << 62))


def _uniform_int(seed: int, field: str, lo: int, hi: int, *ids: Column) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo) + _draw(seed, field, *ids) % F.lit(hi - lo + 1)).cast("long")


def _cents(value: Column) -> Column:
    return (value / F.lit(100)).cast("decimal(12,2)")


def _ts(start: datetime) -> Column:
    return ntz_literal(start)


def generate_users(spark: SparkSession, n: int = 50, seed: int = 0) -> DataFrame:
    """``n`` users ``U0001``... with names, age 18-75, income 25,000-180,000 and an occupation.

    Ids are zero-padded to at least four digits (``format_string`` widens
    instead of truncating like ``lpad``), so they stay unique for any ``n``.
    """
    i = F.col("id") + 1
    return spark.range(n).select(
        F.format_string("U%04d", i).alias("user_id"),
        F.element_at(F.array(*map(F.lit, FIRST_NAMES)), (_uniform_int(seed, "first", 1, len(FIRST_NAMES), i)).cast("int"))
        .alias("first_name"),
        F.element_at(F.array(*map(F.lit, LAST_NAMES)), (_uniform_int(seed, "last", 1, len(LAST_NAMES), i)).cast("int"))
        .alias("last_name"),
        _uniform_int(seed, "age", 18, 75, i).cast("int").alias("user_age"),
        _cents(_uniform_int(seed, "income", 2_500_000, 18_000_000, i)).alias("user_income"),
        F.element_at(F.array(*map(F.lit, OCCUPATIONS)), _uniform_int(seed, "occupation", 1, 3, i).cast("int"))
        .alias("occupation"),
        F.lit(None).cast("string").alias("city"),
    )


def generate_transactions(users: DataFrame, per_user: int = 15, start: datetime = START, end: datetime = END,
                          seed: int = 0) -> DataFrame:
    """Between ``per_user - 5`` and ``per_user + 5`` transactions per user at uniform whole seconds.

    One in ten amounts is drawn from 2,500-9,500, the rest from 5-1,200; the
    type is one of six. ``txn_id`` is ``TXN``, the user id, ``-`` and a
    four-digit sequence number, unique because user ids are.
    """
    span = int((end - start).total_seconds())
    uid = F.col("user_id")
    n = _uniform_int(seed, "count", max(0, per_user - 5), per_user + 5, uid)
    rows = users.select("user_id").where(uid.isNotNull()).select(
        "user_id", F.explode(F.sequence(F.lit(0), (n - 1).cast("int"))).alias("j"))
    j = F.col("j")
    high = _draw(seed, "band", uid, j) % F.lit(100) < 10
    amount = F.when(high, _uniform_int(seed, "high", 250_000, 950_000, uid, j)).otherwise(
        _uniform_int(seed, "low", 500, 120_000, uid, j))
    return rows.select(
        F.format_string("TXN%s-%04d", uid, j).alias("txn_id"),
        uid,
        _cents(amount).alias("txn_amount"),
        F.element_at(F.array(*map(F.lit, TRANSACTION_TYPES)), _uniform_int(seed, "type", 1, 6, uid, j).cast("int"))
        .alias("transaction_type"),
        (_ts(start) + F.make_dt_interval(secs=_uniform_int(seed, "second", 0, span, uid, j))).alias("txn_timestamp"),
    )


def inject_bursts(users: DataFrame, n_users: int = 3, n: int = 8, start: datetime = BURST_START,
                  seed: int = 0) -> DataFrame:
    """Planted transfers for the first ``n_users`` users (ascending id): ``n`` of 1,400-2,200,
    two days apart plus 0-12 hours, from ``start``.

    Eight such transfers span at most 14.5 days and total at least 11,200, so
    every chosen user's rolling 30-day total passes 10,000 by its eighth row.
    """
    chosen = users.select("user_id").where(F.col("user_id").isNotNull()).orderBy("user_id").limit(n_users)
    rows = chosen.select("user_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("j"))
    uid, j = F.col("user_id"), F.col("j")
    return rows.select(
        F.format_string("TXNHV%s-%03d", uid, j).alias("txn_id"),
        uid,
        _cents(_uniform_int(seed, "burst_amount", 140_000, 220_000, uid, j)).alias("txn_amount"),
        F.lit("transfer").alias("transaction_type"),
        (_ts(start) + F.make_dt_interval(days=j * 2, hours=_uniform_int(seed, "burst_hour", 0, 12, uid, j).cast("int")))
        .alias("txn_timestamp"),
    )


def inject_rows(txns: DataFrame, extra: DataFrame, shuffle_seed: int | None = None) -> DataFrame:
    """All rows of ``txns`` and ``extra`` as a multiset union, optionally in a seeded shuffled order.

    The shuffled order sorts by a hash of the seed and the row's values, so it
    is the same permutation on every run and partitioning.
    """
    cols = ["txn_id", "user_id", "txn_amount", "transaction_type", "txn_timestamp"]
    both = txns.select(*cols).unionByName(extra.select(*cols))
    if shuffle_seed is None:
        return both
    return both.orderBy(F.xxhash64(F.lit(shuffle_seed), *[F.col(c) for c in cols]), *cols)
