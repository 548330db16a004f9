"""Jobs about who the customers are: profile histories, profiles at a moment, double registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.jobs.loading import feeds_of, insert_new_users, not_yet_quarantined, store_of
from ledgerlens.plans import duplicates, loading, profiles
from ledgerlens.session import fresh_subdir
from ledgerlens.sources.store import TableStore

HISTORY, REQUESTS = "user_history", "profile_requests"


def update_history(users: DataFrame, user_feed: DataFrame, store: TableStore) -> None:
    """Apply a day's requests to the profile histories in ``store``.

    ``users`` gives the first versions when the store has no history yet. Every request is
    kept, once, and the histories of the users concerned follow from all their requests. So
    a feed that is loaded again changes nothing, and one that arrives late still takes its
    place in time. Rejected sign-ups go to the quarantine in the same commit.
    """
    requests, rejected = profiles.profile_requests(user_feed)
    if store.has(HISTORY):
        users = store.read(HISTORY).where("valid_from IS NULL")
        requests = store.read(REQUESTS, requests.schema).union(requests).distinct()
    staged = store.stage(REQUESTS, requests)
    kept = store.spark.read.schema(requests.schema).parquet(f"{store.root}/{staged}")
    quarantine = not_yet_quarantined(store, loading.quarantine_rows(rejected, "user_feed", "user_id", "received_at"))
    store.commit(replace={REQUESTS: staged, HISTORY: store.stage(HISTORY, profiles.user_history(users, kept))},
                 append={"quarantine": store.stage("quarantine", quarantine)})


def run_update_history(spark: SparkSession, feed_dir: str, store: TableStore) -> None:
    """The daily update of a store that holds users."""
    update_history(store.read("users", schemas.USERS), feeds_of(spark, feed_dir)[0], store)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile histories after the day's requests, written to a store of their own."""
    store = TableStore(spark, fresh_subdir(spark, "profile-history"))
    update_history(store_of(spark, data_dir)[0], feeds_of(spark, data_dir)[0], store)
    return store.read(HISTORY)


def profile_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    user_feed, txn_feed = feeds_of(spark, data_dir)
    return profiles.profile_at_transaction(txn_feed, store_of(spark, data_dir)[0], user_feed)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.similar_customers(store_of(spark, data_dir)[0], insert_new_users(spark, data_dir))
