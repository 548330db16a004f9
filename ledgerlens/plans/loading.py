"""Validating and loading the daily raw feeds into the store.

The store declares keys, required columns, lengths and checks (see
``ledgerlens.schemas``). Feed rows are validated against them with one
projection per feed that collects the names of all violated constraints into
an array, so a row with several problems is reported once per problem and the
feed is read once. Keys already stored are found with a semi join of the
stored key column against the feed's keys. These are written first, so that
Spark knows their real size: it sends a small key set to the stored table and
shuffles the table only for a set too large for that.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.parse import lenient_decimal, lenient_int
from ledgerlens.functions.text import blank_to_null
from ledgerlens.operators.dedup import first_per_key
from ledgerlens.sources.tables import written

TXN_AMOUNT_LIMIT = Decimal("10000000000")
TXN_COLUMNS = ["txn_id", "user_id", "txn_amount", "transaction_type", "txn_timestamp"]


def _violations(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names of the checks whose condition is true for the row."""
    return F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def _too_long(col: Column, name: str) -> tuple[str, Column]:
    return f"too_long:{name}", F.length(col) > schemas.MAX_LEN[name]


def open_requests(user_feed: DataFrame) -> DataFrame:
    return user_feed.where(F.col("request_type") == "open")


def user_feed_checked(user_feed: DataFrame) -> DataFrame:
    """Open sign-up rows with parsed age and income and their violations.

    Text that is NULL or blank counts as NULL. Age must be an integer and
    income a number with at most 10 integer digits and 2 decimals, after
    trimming; both checks let NULL pass.
    """
    uid, first, last = blank_to_null("user_id"), blank_to_null("first_name"), blank_to_null("last_name")
    age_text, income_text = blank_to_null("user_age"), blank_to_null("user_income")
    occupation = blank_to_null("occupation")
    age, income = lenient_int("user_age"), lenient_decimal("user_income", 12, 2)
    checks = [
        ("not_null:user_id", uid.isNull()),
        ("not_null:first_name", first.isNull()),
        ("not_null:last_name", last.isNull()),
        *[_too_long(F.when(text.isNotNull(), F.col(name)), name) for name, text in
          (("user_id", uid), ("first_name", first), ("last_name", last), ("occupation", occupation))],
        ("bad_type:user_age", age_text.isNotNull() & age.isNull()),
        ("bad_type:user_income", income_text.isNotNull() & income.isNull()),
        ("check:user_age", age < schemas.MIN_USER_AGE),
        ("check:occupation", occupation.isNotNull() & ~F.col("occupation").isin(*schemas.OCCUPATIONS)),
    ]
    return open_requests(user_feed).select(
        "*", age.alias("__age"), income.alias("__income"), _violations(checks).alias("violations"))


def txn_feed_checked(txn_feed: DataFrame, known_users: DataFrame) -> DataFrame:
    """Transaction feed rows with their violations.

    ``known_users`` holds the user ids a transaction may reference (column
    ``user_id``); a non-null id outside it violates the foreign key.
    """
    referenced = keys_present(known_users, txn_feed, "user_id")
    known = referenced.select(F.col("user_id").alias("__known")).withColumn("__ok", F.lit(True))
    amount = F.col("txn_amount")
    checks = [
        ("not_null:user_id", F.col("user_id").isNull()),
        ("not_null:txn_id", F.col("txn_id").isNull()),
        ("not_null:txn_amount", amount.isNull()),
        ("not_null:txn_timestamp", F.col("txn_timestamp").isNull()),
        _too_long(F.col("user_id"), "user_id"),
        _too_long(F.col("txn_id"), "txn_id"),
        _too_long(F.col("transaction_type"), "transaction_type"),
        ("bad_type:txn_amount", F.abs(amount) >= F.lit(TXN_AMOUNT_LIMIT)),
        ("check:txn_amount", amount < 0),
        ("foreign_key:user_id", F.col("user_id").isNotNull() & F.col("__ok").isNull()),
    ]
    joined = txn_feed.join(known, F.col("user_id") == F.col("__known"), "left")
    return joined.select(*txn_feed.columns, _violations(checks).alias("violations"))


def valid_signup_ids(checked_users: DataFrame) -> DataFrame:
    return checked_users.where(F.size("violations") == 0).select("user_id")


def feed_violations(user_feed: DataFrame, txn_feed: DataFrame, users: DataFrame) -> DataFrame:
    """Every (feed row, violated constraint), repeats kept.

    A transaction's user must be stored or sign up without violations in the
    same feed.
    """
    checked_users = user_feed_checked(user_feed)
    known = users.select("user_id").unionByName(valid_signup_ids(checked_users))
    checked_txns = txn_feed_checked(txn_feed, known)
    u = checked_users.select(F.lit("user_feed").alias("feed"), F.col("user_id").alias("record_key"),
                             F.col("received_at").alias("arrived_at"),
                             F.explode("violations").alias("constraint_name"))
    t = checked_txns.select(F.lit("txn_feed").alias("feed"), F.col("txn_id").alias("record_key"),
                            F.col("loaded_at").alias("arrived_at"),
                            F.explode("violations").alias("constraint_name"))
    return u.unionByName(t)


def keys_present(stored: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values of ``candidates`` that ``stored`` holds."""
    keys = written(candidates.select(key).where(F.col(key).isNotNull()).distinct(), "candidate-keys")
    return stored.select(key).join(keys, key, "left_semi").distinct()


def insert_new(existing: DataFrame, incoming: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Rows of ``incoming`` whose ``key`` is not in ``existing``, the first under ``order`` per key.

    The same semantics as an insert that skips conflicting keys: stored keys
    win, and among incoming rows of one key the first one is kept.
    """
    stored = keys_present(existing, incoming, key)
    return first_per_key(incoming.join(stored, key, "left_anti"), [key], order)


def quarantine_rows(rejected: DataFrame, feed: str, key: str, time_col: str) -> DataFrame:
    """Rejected feed rows as the quarantine keeps them: with their constraint names, the record as JSON, and its hash."""
    fields = [c for c in rejected.columns if c != "violations" and not c.startswith("__")]
    rows = rejected.select(F.lit(feed).alias("feed"), F.col(key).alias("record_key"), F.col(time_col).alias("arrived_at"),
                           "violations", F.to_json(F.struct(*fields)).alias("record"))
    return rows.withColumn("record_hash", F.md5(F.concat_ws(" ", "feed", "record")))


def _version_order(time_col: str, value_cols: list[str]) -> list[Column]:
    """Earliest arrival first, then smallest values, NULLs first."""
    return [F.col(time_col).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in value_cols]]


def _valid(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("violations") == 0)


def _new_transactions(checked: DataFrame, txns: DataFrame, order: list[str]) -> DataFrame:
    """Valid rows of a checked feed whose txn_id is new, the first version of each."""
    firsts = insert_new(txns, _valid(checked), "txn_id", _version_order("loaded_at", order))
    return firsts.select("txn_id", "user_id", F.col("txn_amount").cast("decimal(12,2)").alias("txn_amount"),
                         "transaction_type", "txn_timestamp")


def _new_users(checked: DataFrame, users: DataFrame) -> DataFrame:
    """Valid sign-ups of a checked feed whose user_id is new, the first version of each."""
    firsts = insert_new(users, _valid(checked), "user_id", _version_order(
        "received_at", ["first_name", "last_name", "user_age", "user_income", "occupation", "city", "request_type"]))
    return firsts.select("user_id", "first_name", "last_name", F.col("__age").alias("user_age"),
                         F.col("__income").alias("user_income"), "occupation", "city")


def insert_new_transactions(txn_feed: DataFrame, txns: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to append to transactions, and the rejected rows with their constraint names.

    Accepted rows have no violation (their user must be stored), a txn_id not
    yet stored, and are the first version of their txn_id: earliest
    ``loaded_at``, then smallest (time, amount, user, type), NULLs first.
    """
    checked = written(txn_feed_checked(txn_feed, users.select("user_id")), "checked-transactions")
    accepted = _new_transactions(checked, txns, ["txn_timestamp", "txn_amount", "user_id", "transaction_type"])
    return accepted, checked.where(F.size("violations") > 0)


def insert_new_users(user_feed: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users to append, and rejected open requests with their constraint names.

    Accepted rows are violation-free open requests whose user_id is not
    stored, one per user_id: earliest ``received_at``, then smallest raw values
    in column order, NULLs first.
    """
    checked = user_feed_checked(user_feed)
    rejected = checked.where(F.size("violations") > 0).drop("__age", "__income")
    return _new_users(checked, users), rejected


@dataclass(frozen=True)
class CheckedFeeds:
    """Both feeds with the violations of each row, and how many rows have any."""

    users: DataFrame
    txns: DataFrame
    received: dict[str, int]
    violating: dict[str, int]

    def new_users(self, users: DataFrame) -> DataFrame:
        return _new_users(self.users, users)

    def new_transactions(self, txns: DataFrame) -> DataFrame:
        return _new_transactions(self.txns, txns, ["user_id", "txn_amount", "transaction_type", "txn_timestamp"])


def check_feeds(user_feed: DataFrame, txn_feed: DataFrame, users: DataFrame) -> CheckedFeeds:
    """Validate both feeds once, with the results written for the steps that follow.

    A transaction's user must be stored or sign up without violations in the same feed.
    """
    checked_users = written(user_feed_checked(user_feed), "checked-users")
    known = users.select("user_id").unionByName(valid_signup_ids(checked_users))
    checked_txns = written(txn_feed_checked(txn_feed, known), "checked-transactions")
    received, violating = {}, {}
    for table, checked in (("users", checked_users), ("transactions", checked_txns)):
        received[table], violating[table] = checked.agg(F.count("*"), F.count_if(F.size("violations") > 0)).first()
    return CheckedFeeds(checked_users, checked_txns, received, violating)


def load_feeds(user_feed: DataFrame, txn_feed: DataFrame, users: DataFrame,
               txns: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The all-or-nothing daily load: (report, new users, new transactions).

    Any violation in either feed blocks both inserts; the report then shows
    zero rows inserted. Otherwise new sign-ups load first and transactions may
    reference them.
    """
    feeds = check_feeds(user_feed, txn_feed, users)
    new_users, new_txns = feeds.new_users(users), feeds.new_transactions(txns)
    if sum(feeds.violating.values()):
        new_users, new_txns = new_users.where(F.lit(False)), new_txns.where(F.lit(False))

    def line(table: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.count("*").alias("rows_inserted")).select(
            F.lit(table).alias("table_name"), F.lit(feeds.received[table]).cast("long").alias("rows_received"),
            F.lit(feeds.violating[table]).cast("long").alias("rows_violating"), "rows_inserted")

    return line("users", new_users).unionByName(line("transactions", new_txns)), new_users, new_txns


def upsert_transactions(txns: DataFrame, txn_feed: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged transactions table and the (inserted, updated) counts.

    For each txn_id with valid feed rows the latest version wins (latest
    ``loaded_at``, then largest values, NULLs smallest); it replaces the stored
    row. Stored rows without feed rows pass through unchanged.
    """
    checked = txn_feed_checked(txn_feed, users.select("user_id"))
    valid = checked.where(F.size("violations") == 0)
    order = [F.col("loaded_at").desc_nulls_last(),
             *[F.col(c).desc_nulls_last() for c in ["txn_timestamp", "txn_amount", "user_id", "transaction_type"]]]
    winners = written(first_per_key(valid, ["txn_id"], order).select(
        "txn_id", "user_id", F.col("txn_amount").cast("decimal(12,2)").alias("txn_amount"),
        "transaction_type", "txn_timestamp"), "latest-versions")
    kept = txns.select(*TXN_COLUMNS).join(winners.select("txn_id"), "txn_id", "left_anti")
    table = kept.unionByName(winners)
    stored_ids = txns.select("txn_id").join(winners.select("txn_id"), "txn_id", "left_semi").distinct().withColumn("stored", F.lit(True))
    counts = winners.join(stored_ids, "txn_id", "left").agg(
        F.count_if(F.col("stored").isNull()).alias("rows_inserted"),
        F.count_if(F.col("stored").isNotNull()).alias("rows_updated"))
    return table, counts


def cascade_delete(parent: DataFrame, children: dict[str, DataFrame], closed_keys: DataFrame, key: str) -> dict[str, DataFrame]:
    """Remove parent rows with a key in ``closed_keys`` and every child row referencing them.

    Returns the remaining ``parent`` and each remaining child under its name,
    and ``removed_parent`` and ``removed_<child>`` with the deleted rows. The
    key set is distinct, so semi and anti joins never multiply rows.
    """
    keys = written(closed_keys.select(key).where(F.col(key).isNotNull()).distinct(), "closed-keys")
    out = {"parent": parent.join(keys, key, "left_anti"), "removed_parent": parent.join(keys, key, "left_semi")}
    for name, child in children.items():
        out[name] = child.join(keys, key, "left_anti")
        out[f"removed_{name}"] = child.join(keys, key, "left_semi")
    return out


def cascade_delete_users(user_feed: DataFrame, users: DataFrame, txns: DataFrame) -> dict[str, DataFrame]:
    """Closing requests applied: removed rows, and the remaining users and transactions.

    Closed ids are the distinct non-null user_id of ``close`` requests,
    matched exactly.
    """
    closing = user_feed.where(F.col("request_type") == "close")
    out = cascade_delete(users, {"transactions": txns}, closing, "user_id")
    removed = out["removed_parent"].select(
        F.lit("users").alias("source_table"), F.col("user_id").alias("record_key"), "user_id").unionByName(
        out["removed_transactions"].select(
            F.lit("transactions").alias("source_table"), F.col("txn_id").alias("record_key"), "user_id"))
    return {"removed": removed, "users": out["parent"], "transactions": out["transactions"]}


def reconcile_feed_with_store(txns: DataFrame, txn_feed: DataFrame) -> DataFrame:
    """Disagreements between re-sent feed rows and stored rows of the same txn_id.

    Rows compare on all five columns with NULL equal to NULL. Only txn_ids in
    both tables are considered; identical re-sends give nothing.
    """
    cols = ["txn_id", "user_id", "txn_amount", "transaction_type", "txn_timestamp"]
    feed = txn_feed.select(*[F.col(c).cast("decimal(16,2)") if c == "txn_amount" else F.col(c)
                             for c in cols]).where(F.col("txn_id").isNotNull()).distinct()
    store = txns.select(*[F.col(c).cast("decimal(16,2)") if c == "txn_amount" else F.col(c) for c in cols])
    common_store = store.join(feed.select("txn_id").distinct(), "txn_id", "left_semi")
    common_feed = feed.join(common_store.select("txn_id"), "txn_id", "left_semi")
    feed_only = common_feed.subtract(common_store).withColumn("side", F.lit("feed_only"))
    store_only = common_store.subtract(common_feed).withColumn("side", F.lit("store_only"))
    return feed_only.unionByName(store_only).select("side", *cols)


def cluster_layout(txns: DataFrame) -> DataFrame:
    """Transactions with ``txn_date`` (the written calendar date), ready for a partitioned write.

    Rows are range-partitioned on (date, user, time): Spark samples the keys
    and cuts even ranges, so a busy day or a hot account is split over several
    tasks instead of landing in one, and each task writes into the one or two
    date folders its range covers. Sorting inside each task leaves every file
    ordered by user and time, which keeps Parquet min/max statistics tight for
    reads by user and time.
    """
    return (
        txns.select(*TXN_COLUMNS, F.to_date("txn_timestamp").alias("txn_date"))
        .repartitionByRange("txn_date", "user_id", "txn_timestamp")
        .sortWithinPartitions("txn_date", "user_id", "txn_timestamp")
    )


def write_bucketed(txns: DataFrame, table: str, buckets: int, key: str = "user_id",
                   sort_by: tuple[str, ...] = ("user_id", "txn_timestamp")) -> None:
    """Save transactions as a catalog table bucketed by ``key`` and sorted within buckets.

    A later scan of the table reports hash partitioning on ``key``, so a join on
    ``key`` to a table with the same buckets (users) runs without a shuffle. The bucket count is fixed at write time;
    choose it so one bucket is a few hundred megabytes.
    """
    (txns.write.mode("overwrite").bucketBy(buckets, key).sortBy(*sort_by)
     .format("parquet").saveAsTable(table))
