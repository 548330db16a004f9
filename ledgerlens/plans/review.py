"""Review queries an analyst runs after a monitoring run.

Top-n lists use ``orderBy(...).limit(n)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own n best rows and only those
reach the final merge, so the cost stays one scan however large the table.
Every ordering ends in the unique ``txn_id`` so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.topk import top_n_joined
from ledgerlens.plans.monitoring import RULE_NAMES, TXN_COLUMNS


def table_counts(users: DataFrame, txns: DataFrame, alerts: DataFrame) -> DataFrame:
    """Row counts of users, transactions and the current alerts, one row each."""
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count"))

    return one("users", users).unionByName(one("transactions", txns)).unionByName(
        one("high_value_monitored", alerts))


def _latest_first() -> list:
    return [F.col("txn_timestamp").desc(), F.col("txn_id").asc()]


def recent_transactions(txns: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest transactions, all five columns, ties by ``txn_id``."""
    rows = txns.select(*TXN_COLUMNS)
    return rows.orderBy(*_latest_first()).limit(n)


def recent_with_names(txns: DataFrame, users: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest transactions of known users, with the users' names.

    Only the latest transactions are joined (see ``top_n_joined``), so the
    report never joins the whole transaction table to users.
    """
    rows = txns.select(*TXN_COLUMNS)
    top = top_n_joined(rows, users.select("user_id", "first_name", "last_name"), "user_id",
                       _latest_first(), n)
    return top.select("txn_id", "first_name", "last_name", "txn_amount", "transaction_type", "txn_timestamp")


def top_alerts(alerts: DataFrame, n: int = 20, feature: str = "rolling_30d_sum") -> DataFrame:
    """The ``n`` alerts with the largest feature value, ties by ``txn_id``."""
    return alerts.orderBy(F.col(feature).desc(), F.col("txn_id").asc()).limit(n).select(
        "user_id", "txn_amount", feature, "txn_timestamp", "txn_id")


def alert_report(alerts: DataFrame, feature: str = "rolling_30d_sum") -> DataFrame:
    """All alerts with the customer's full name, largest totals first.

    ``concat`` keeps SQL semantics: a NULL name part gives a NULL customer.
    """
    return alerts.select(
        "user_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer"),
        "txn_amount", feature, "txn_timestamp", "transaction_type", "txn_id",
    ).orderBy(F.col(feature).desc(), F.col("txn_timestamp").asc(), F.col("txn_id").asc())


def flagged_users(alerts: DataFrame, feature: str = "rolling_30d_sum") -> DataFrame:
    """One case row per user with at least one alert.

    Grouping by the user id alone keeps the shuffle key small and lets the
    partial aggregation collapse a hot account's alerts inside each task.
    """
    return alerts.groupBy("user_id").agg(
        F.first("first_name").alias("first_name"),
        F.first("last_name").alias("last_name"),
        F.count(F.lit(1)).alias("flagged_count"),
        F.min("txn_timestamp").alias("first_flagged_ts"),
        F.max("txn_timestamp").alias("last_flagged_ts"),
        F.max(feature).alias(f"max_{feature}"),
    )



def user_alert_profile(alerts: DataFrame, users: DataFrame, rules: tuple[str, ...] = RULE_NAMES) -> DataFrame:
    """Per user with at least one alert: the user's names, flagged transactions per rule, and the total.

    The pivot names its rule values up front, so Spark needs no extra pass to
    find them and aggregates each rule's count in the same partial
    aggregation; the (few) profile rows are then joined to the user names.
    """
    counts = alerts.groupBy("user_id").pivot("rule_name", list(rules)).agg(F.count(F.lit(1)))
    counts = counts.fillna(0, subset=list(rules))
    total = sum((F.col(r) for r in rules), F.lit(0))
    return counts.join(users.select("user_id", "first_name", "last_name"), "user_id", "left").select(
        "user_id", "first_name", "last_name", *[F.col(r).cast("long").alias(r) for r in rules],
        total.cast("long").alias("total_alerts"))


def customer_alert_timeline(alerts: DataFrame) -> DataFrame:
    """Every alert in time order per user, with how many distinct rules the user has hit so far.

    ``rules_hit_so_far`` counts the rules whose first alert for the user comes
    at or before this alert (by time, then transaction id). It is computed
    without a window per user: the first hits of a user are one short row, and
    the join keeps only these rows in memory while the alerts pass through, so a
    very active account is never held whole. Equal alerts become one row, which
    counts every repeat. The final ordering is a range-partitioned sort.
    """
    at = F.struct(F.col("txn_timestamp"), F.col("txn_id"))
    firsts = alerts.groupBy("user_id", "rule_name").agg(F.min(at).alias("first_hit")).groupBy("user_id").agg(
        F.collect_list("first_hit").alias("first_hits"))
    distinct = alerts.groupBy("user_id", "txn_timestamp", "txn_id", "rule_name", "feature_value").agg(
        F.count(F.lit(1)).alias("repeats"))
    hits = F.size(F.filter("first_hits", lambda first: first <= at))
    counted = distinct.join(firsts.hint("shuffle_hash"), "user_id").withColumn(
        "rules_hit_so_far", F.col("repeats") * hits)
    return counted.select("user_id", "txn_timestamp", "txn_id", "rule_name", "feature_value",
                          "rules_hit_so_far").orderBy("user_id", "txn_timestamp", "txn_id", "rule_name")
