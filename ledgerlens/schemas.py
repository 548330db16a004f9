"""Declared schemas of the store's tables and the raw feeds.

The store mirrors a constrained relational design: keys are unique, some
columns are required, and a few checks bound values. Spark's Parquet tables do
not enforce these, so ``ledgerlens.plans.quality`` checks them as jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("user_age", T.IntegerType()),
    T.StructField("user_income", T.DecimalType(12, 2)),
    T.StructField("occupation", T.StringType()),
    T.StructField("city", T.StringType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("txn_amount", T.DecimalType(12, 2)),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("txn_timestamp", T.TimestampNTZType()),
])

TXN_FEED = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("txn_amount", T.DecimalType(16, 2)),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("txn_timestamp", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

USER_FEED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("user_age", T.StringType()),
    T.StructField("user_income", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("request_type", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

APPLICATION_TRAIN = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("TARGET", T.IntegerType()),
    T.StructField("CODE_GENDER", T.StringType()),
    T.StructField("NAME_INCOME_TYPE", T.StringType()),
    T.StructField("credit_amount", T.DecimalType(14, 2)),
])

PREVIOUS_APPLICATION = T.StructType([
    T.StructField("prev_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("credit_amount", T.DecimalType(14, 2)),
    T.StructField("decision_day", T.IntegerType()),
])

BUREAU = T.StructType([
    T.StructField("bureau_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("opened_days_ago", T.IntegerType()),
    T.StructField("prolongations", T.IntegerType()),
])

INSTALLMENTS_PAYMENTS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("prev_id", T.LongType()),
    T.StructField("installment_no", T.IntegerType()),
    T.StructField("due_day", T.IntegerType()),
    T.StructField("paid_day", T.IntegerType()),
    T.StructField("amount_due", T.DecimalType(14, 2)),
    T.StructField("amount_paid", T.DecimalType(14, 2)),
])

APP_LOGS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The alert table written by the daily monitoring run.
ALERTS = T.StructType(
    [
        T.StructField("txn_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("user_age", T.IntegerType()),
        T.StructField("user_income", T.DecimalType(12, 2)),
        T.StructField("occupation", T.StringType()),
        T.StructField("txn_amount", T.DecimalType(12, 2)),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("txn_timestamp", T.TimestampNTZType()),
        T.StructField("rolling_30d_sum", T.DecimalType(14, 2)),
        T.StructField("flagged_at", T.TimestampNTZType()),
    ]
)

# Declared schemas of the four loan tables, by table name.
CREDIT_TABLES = {
    "application_train": APPLICATION_TRAIN,
    "previous_application": PREVIOUS_APPLICATION,
    "bureau": BUREAU,
    "installments_payments": INSTALLMENTS_PAYMENTS,
}

# Constraints of the store, as declared for users and transactions.
OCCUPATIONS = ("employee", "unemployed", "retired")
MAX_LEN = {
    "user_id": 20,
    "first_name": 50,
    "last_name": 50,
    "occupation": 20,
    "txn_id": 50,
    "transaction_type": 20,
}
MIN_USER_AGE = 18
