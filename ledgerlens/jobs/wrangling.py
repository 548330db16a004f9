"""Cleaning, summary and log jobs over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.plans import logs, wrangling
from ledgerlens.sources.tables import read_table


def _txns(spark, data_dir):
    return read_table(spark, data_dir, "transactions", schemas.TRANSACTIONS)


def _users(spark, data_dir):
    return read_table(spark, data_dir, "users", schemas.USERS)


def word_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.word_features(read_table(spark, data_dir, "documents"))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.clean_records(read_table(spark, data_dir, "user_feed", schemas.USER_FEED))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.customer_orders(_users(spark, data_dir), _txns(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.city_summary(_users(spark, data_dir), _txns(spark, data_dir))


def mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.mean_by_key(_txns(spark, data_dir))


def best_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.best_key(wrangling.mean_by_key(_txns(spark, data_dir)))


def keys_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.keys_by_mean(wrangling.mean_by_key(_txns(spark, data_dir)))


def set_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who withdraw against users who transfer (exact type values)."""
    kind = F.col("transaction_type")
    return wrangling.set_compare(_txns(spark, data_dir), "user_id", kind == "withdrawal", kind == "transfer")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of signed payment delays (paid day minus due day) of paid installments."""
    inst = read_table(spark, data_dir, "installments_payments", schemas.INSTALLMENTS_PAYMENTS)
    delays = inst.where(F.col("paid_day").isNotNull()).select(
        (F.col("paid_day") - F.col("due_day")).alias("delay"))
    return wrangling.numeric_profile(delays, "delay")


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.inventory_value(read_table(spark, data_dir, "part"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.describe_numeric(_txns(spark, data_dir), "txn_amount")


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.describe_numeric(_txns(spark, data_dir), "txn_amount", approx=True)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.column_info(_users(spark, data_dir))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrangling.sales_summary(read_table(spark, data_dir, "lineitem"))


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_logs(read_table(spark, data_dir, "app_logs", schemas.APP_LOGS))


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_summary(parse_logs(spark, data_dir))
