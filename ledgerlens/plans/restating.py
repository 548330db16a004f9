"""What corrections of transactions change among the alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.monitoring import all_rules_alerts
from ledgerlens.sources.tables import written

ALERT = ["txn_id", "rule_name"]
DETAILS = ["user_id", "txn_amount", "txn_timestamp", "feature_value"]


def alert_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Alerts that were ``added``, ``withdrawn`` or ``changed`` between two sets, with both feature values.

    Null equals null. Alerts that are equal in both sets are left out. Each set must hold an alert
    of a transaction and rule once, so transaction ids must be unique.
    """
    def side(alerts: DataFrame, name: str) -> DataFrame:
        return alerts.select(*ALERT, F.struct(*DETAILS).alias(name))

    both = side(old, "old").join(side(new, "new"), ALERT, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *ALERT, change.alias("change"), F.col("old.feature_value").alias("old_feature_value"),
        F.col("new.feature_value").alias("new_feature_value"))


def restated_alerts(txns: DataFrame, corrected: DataFrame, alerts: DataFrame, txn_feed: DataFrame, users: DataFrame) -> DataFrame:
    """Changes between the alerts over ``txns`` and ``alerts``, those over ``corrected``.

    A correction can alter alerts of other transactions too, but only within the accounts that
    it takes money from or gives it to. So the old alerts are computed for these alone.
    """
    fed = written(txn_feed.select("txn_id").where("txn_id IS NOT NULL").distinct(), "fed-transactions")
    moved = [rows.join(fed, "txn_id", "left_semi").select("user_id") for rows in (txns, corrected)]
    accounts = written(moved[0].union(moved[1]).distinct(), "corrected-accounts")
    old = all_rules_alerts(txns.join(accounts, "user_id", "left_semi"), users)
    return alert_changes(old, alerts.join(accounts, "user_id", "left_semi"))
