"""Application log lines: parsing ``key=value`` text into typed columns, and a summary.

Each field is extracted with one regular expression, so parsing is a plain
projection that runs inside whole-stage code generation; no Python runs per
line. Malformed values become NULL and are flagged, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parse import kv_field, strict_number_double
from ledgerlens.functions.text import strip_ws

_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_logs(logs: DataFrame, line: str = "line", key: str = "log_id") -> DataFrame:
    """One typed row per log line.

    ``event_time`` accepts ``yyyy-MM-dd HH:mm:ss`` or a bare date (midnight) and
    must be a real calendar time; ``amount`` must be an optional minus, digits
    and an optional fraction. ``has_error`` marks rows missing a user, an
    action or a valid time, or holding an amount that does not parse.
    """
    text = strip_ws(F.col(line))
    fields = logs.select(
        F.col(key),
        kv_field(text, "user").alias("user"),
        kv_field(text, "action").alias("action"),
        kv_field(text, "timestamp").alias("__ts"),
        kv_field(text, "amount").alias("__amount"),
        kv_field(text, "item").alias("item"),
        kv_field(text, "ip").alias("ip"),
    )
    ts = F.col("__ts")
    parsed = fields.select(
        key, "user", "action",
        F.when(ts.rlike(_TIMESTAMP_TEXT), ts.try_cast("timestamp_ntz")).alias("event_time"),
        strict_number_double(F.col("__amount")).alias("amount"),
        "item", "ip", "__amount",
    )
    return parsed.select(
        key, "user", "action", "event_time", "amount", "item", "ip",
        F.coalesce(F.col("action") == "purchase", F.lit(False)).alias("is_purchase"),
        (F.col("user").isNull() | F.col("action").isNull() | F.col("event_time").isNull()
         | (F.col("__amount").isNotNull() & F.col("amount").isNull())).alias("has_error"),
    )


def revenue_per_user(purchases: DataFrame) -> DataFrame:
    """``user, revenue``: sums that do not depend on the order of rows, for amounts of any size.

    Amounts with up to six decimals are added exactly, so equal revenues tie. Others
    are added by magnitude: within five powers of ten, decimals of 15 places hold
    all digits that a double has, and the few totals of a user are added largest first.
    """
    amount = F.col("amount")
    plain = amount.try_cast("decimal(21,6)")
    exact = F.coalesce(plain.cast("double") == amount, F.lit(False))
    power = F.when(~exact, 5 * F.floor(F.log10(F.abs(amount)) / 5))
    # In two steps, as 10 ** 320 and more is no double.
    scaled = amount / F.pow(F.lit(10.0), power / 2) / F.pow(F.lit(10.0), power / 2)
    parts = (purchases.where(F.col("user").isNotNull()).select("user", power.alias("power"), F.when(exact, plain).alias("plain"),
                                                               F.when(~exact, scaled).cast("decimal(22,15)").alias("scaled"))
             .groupBy("user", "power").agg(F.sum("plain").cast("double").alias("plain"), F.sum("scaled").cast("double").alias("scaled")))
    whole = F.coalesce("plain", F.col("scaled") * F.pow(F.lit(10.0), F.col("power") / 2) * F.pow(F.lit(10.0), F.col("power") / 2))
    ordered = F.sort_array(F.collect_list(whole), asc=False)
    return parts.groupBy("user").agg(F.aggregate(ordered, F.lit(0.0), lambda total, x: total + x).alias("revenue"))


def log_summary(parsed: DataFrame) -> DataFrame:
    """One row: unique users, purchase revenue, top user by revenue, commonest action, errors.

    Each part is a global aggregate or a top-1 over a grouped aggregate, so
    every input is reduced inside its tasks before anything is combined; the
    one-row parts are then joined side by side.
    """
    purchases = parsed.where(F.col("is_purchase") & F.col("amount").isNotNull())
    totals = parsed.agg(
        F.countDistinct("user").alias("unique_users"),
        F.count_if("has_error").alias("error_count"),
    )
    revenue = purchases.agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_revenue"))
    top_user = (
        revenue_per_user(purchases).withColumnRenamed("revenue", "r")
        .orderBy(F.col("r").desc(), F.col("user").asc()).limit(1).select(F.col("user").alias("top_user"))
    )
    top_action = (
        parsed.where(F.col("action").isNotNull()).groupBy("action").count()
        .orderBy(F.col("count").desc(), F.col("action").asc()).limit(1)
        .select(F.col("action").alias("most_common_action"))
    )
    one = totals.crossJoin(revenue)
    with_user = one.join(top_user, F.lit(True), "left")
    with_action = with_user.join(top_action, F.lit(True), "left")
    return with_action.select("unique_users", "total_revenue", "top_user", "most_common_action", "error_count")
