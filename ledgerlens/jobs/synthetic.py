"""Set-up jobs: generated transactions and planted bursts for the store's users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.plans import quality, synthetic
from ledgerlens.session import fresh_subdir
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table

SEED = 42


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "users", schemas.USERS)


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return synthetic.generate_transactions(_users(spark, data_dir), seed=SEED)


def inject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return synthetic.inject_bursts(_users(spark, data_dir), seed=SEED)


def store_violations(users: DataFrame, txns: DataFrame) -> DataFrame:
    """Constraint violations of a users and transactions pair, one row per violation."""
    u = users.withColumn("__row", F.lit("users"))
    t = txns.withColumn("__row", F.lit("transactions"))
    parts = [
        quality.check_not_null(u, ["user_id", "first_name", "last_name"]).select("__row", "constraint_name"),
        quality.check_lengths(u, {c: schemas.MAX_LEN[c] for c in ["user_id", "first_name", "last_name",
                                                                  "occupation"]}).select("__row", "constraint_name"),
        quality.check_predicates(u, {
            "check:user_age": F.col("user_age") >= schemas.MIN_USER_AGE,
            "check:occupation": F.col("occupation").isin(*schemas.OCCUPATIONS),
        }).select("__row", "constraint_name"),
        quality.check_not_null(t, ["txn_id", "user_id", "txn_amount", "txn_timestamp"]).select(
            "__row", "constraint_name"),
        quality.check_lengths(t, {c: schemas.MAX_LEN[c] for c in ["txn_id", "user_id", "transaction_type"]}).select(
            "__row", "constraint_name"),
        quality.check_predicates(t, {"check:txn_amount": F.col("txn_amount") >= 0}).select(
            "__row", "constraint_name"),
        quality.check_unique(u, ["user_id"]).select(F.lit("users").alias("__row"),
                                                    F.lit("unique:user_id").alias("constraint_name")),
        quality.check_unique(t, ["txn_id"]).select(F.lit("transactions").alias("__row"),
                                                   F.lit("unique:txn_id").alias("constraint_name")),
        quality.check_foreign_key(t, u, "user_id").select(
            F.lit("transactions").alias("__row"), F.lit("foreign_key:user_id").alias("constraint_name")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("__row", "table_name")


def run_generate_monitoring_data(spark: SparkSession, users: DataFrame, store: TableStore,
                                 seed: int = SEED, per_user: int = 15) -> DataFrame:
    """Generate transactions and planted bursts for ``users``, validate, and reset both tables.

    Nothing is written when a generated row violates a constraint. The two
    tables are replaced in one commit. Returns row counts per table.
    """
    txns = synthetic.generate_transactions(users, per_user=per_user, seed=seed).unionByName(
        synthetic.inject_bursts(users, seed=seed))
    bad = store_violations(users, txns).limit(1).collect()
    if bad:
        raise ValueError(f"generated data violates {bad[0]['constraint_name']}")
    store.commit(replace={"users": store.stage("users", users.select(*schemas.USERS.fieldNames())),
                          "transactions": store.stage("transactions", txns)})
    counts = [store.read(name).agg(F.count(F.lit(1)).alias("rows_loaded"))
              .select(F.lit(name).alias("table_name"), "rows_loaded") for name in ("users", "transactions")]
    return counts[0].unionByName(counts[1])


def generate_monitoring_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many users as the store holds, their transactions and planted bursts,
    and load them into a fresh store below the checkpoint root."""
    store = TableStore(spark, fresh_subdir(spark, "monitoring-store"))
    users = synthetic.generate_users(spark, _users(spark, data_dir).count(), seed=SEED)
    return run_generate_monitoring_data(spark, users, store)
