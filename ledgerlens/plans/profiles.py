"""Dated versions of user profiles, and the profile a user had at a given moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import blank_to_null, lower_text
from ledgerlens.operators.latest import add_latest
from ledgerlens.plans.loading import user_feed_checked
from ledgerlens.sources.tables import written

TEXTS = ["first_name", "last_name", "occupation", "city"]
PROFILE = ["first_name", "last_name", "user_age", "user_income", "occupation", "city"]
LOOKED_UP = ["version_no", "user_age", "user_income", "occupation"]


def profile_requests(user_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests that can change a profile, each once, and the rejected sign-ups.

    These are sign-ups without violations and closures with a user id. ``raw`` keeps the values
    as received, which order the requests of one moment; age and income are parsed.
    """
    raw = F.struct(*PROFILE).alias("raw")
    checked = user_feed_checked(user_feed)
    opened = checked.where(F.size("violations") == 0).select(
        "user_id", "received_at", F.lit(False).alias("closes"), raw, "first_name", "last_name",
        F.col("__age").alias("user_age"), F.col("__income").alias("user_income"), "occupation", "city")
    closed = user_feed.where((F.col("request_type") == "close") & F.col("user_id").isNotNull()).select(
        "user_id", "received_at", F.lit(True).alias("closes"),
        *[F.lit(None).cast(opened.schema[c].dataType).alias(c) for c in ("raw", *PROFILE)])
    rejected = checked.where(F.size("violations") > 0).drop("__age", "__income")
    return opened.union(closed).distinct(), rejected


def user_history(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Every version of every user's profile: ``user_id, version_no``, the profile, ``valid_from, valid_to``.

    ``users`` holds the first versions, one row per user; they have no ``valid_from``. A sign-up
    starts a version if the user has none or a value differs, leaving aside case and outer white
    space. A closure ends the current version. Requests of one moment apply sign-ups first.

    What a sign-up is compared with is always the request before it: either that one
    changed the profile to its values, or it had the values of the profile already. So no
    state is carried along. Users without requests, nearly all of them, are not shuffled.
    """
    changed = written(requests.select("user_id").distinct(), "changed-users")
    no_time = F.lit(None).cast("timestamp_ntz")
    untouched = users.join(changed, "user_id", "left_anti").select(
        "user_id", F.lit(1).alias("version_no"), *PROFILE, no_time.alias("valid_from"), no_time.alias("valid_to"))

    first = users.join(changed, "user_id", "left_semi").select(
        "user_id", no_time.alias("received_at"), F.lit(False).alias("closes"),
        F.lit(None).cast(requests.schema["raw"].dataType).alias("raw"), *PROFILE, F.lit(0).alias("turn"))
    events = first.union(requests.select(*first.columns[:-1], F.lit(1)))
    by_time = Window.partitionBy("user_id").orderBy("turn", "received_at", "closes", "raw")
    values = F.struct(*[lower_text(blank_to_null(c)) if c in TEXTS else F.col(c) for c in PROFILE])
    numbered = events.withColumns({"values": F.when(~F.col("closes"), values), "place": F.row_number().over(by_time)})
    in_place = Window.partitionBy("user_id").orderBy("place")
    repeated = F.lag("values").over(in_place).eqNullSafe(F.col("values"))
    effective = numbered.withColumn("repeated", repeated).where(F.col("closes") | ~F.col("repeated"))
    dated = effective.withColumn("valid_to", F.lead("received_at").over(in_place)).where(~F.col("closes"))
    versions = dated.select("user_id", F.row_number().over(in_place).alias("version_no"), *PROFILE,
                            F.col("received_at").alias("valid_from"), "valid_to")
    return untouched.unionByName(versions)


def _hour(time: Column) -> Column:
    """Hours since 1970, whatever the session's time zone."""
    return F.datediff(time, F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)


def profile_at_transaction(txn_feed: DataFrame, users: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Each incoming transaction with the profile that its user had at that moment.

    All rows of ``txn_feed`` are returned, repeats included, with ``version_no, user_age,
    user_income, occupation``; these are null if the user was unknown, not yet signed up or
    closed. A later request never changes them, so features built from them do not leak
    what became known afterwards.
    """
    seen = written(txn_feed.select("user_id").distinct(), "users-in-feed")
    requests, _ = profile_requests(user_feed.join(seen, "user_id", "left_semi"))
    history = user_history(users.join(seen, "user_id", "left_semi"), requests)
    txn = ["user_id", "txn_id", "txn_amount", "txn_timestamp"]
    begins = F.coalesce("valid_from", F.lit("0001-01-01").cast("timestamp_ntz"))
    versions = history.select(
        "user_id", *[F.lit(None).cast(txn_feed.schema[c].dataType).alias(c) for c in txn[1:]],
        begins.alias("at"), F.col("version_no").alias("turn"), F.struct(*LOOKED_UP, "valid_to").alias("version"))
    asked = txn_feed.select(*txn, F.col("txn_timestamp").alias("at"), F.lit(None).cast("int").alias("turn"),
                            F.lit(None).cast(versions.schema["version"].dataType).alias("version"))
    found = add_latest(versions.union(asked), F.col("version"), "last", key="user_id",
                       order=[F.asc("at"), F.asc_nulls_last("turn")], part=_hour(F.col("at")))
    # Versions do not overlap: if the last one to begin has ended, no earlier one holds.
    holds = F.col("last.valid_to").isNull() | (F.col("last.valid_to") > F.col("at"))
    return found.where(F.col("version").isNull()).select(
        "txn_id", "user_id", "txn_amount", "txn_timestamp", *[F.when(holds, F.col(f"last.{c}")).alias(c) for c in LOOKED_UP])
