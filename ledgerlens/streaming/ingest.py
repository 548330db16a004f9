"""Continuous ingestion of the transaction feed, exactly once per txn_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schemas
from ledgerlens.operators.dedup import first_per_key
from ledgerlens.plans.loading import keys_present, quarantine_rows, txn_feed_checked

# Accepted rows go to the transactions; their feed rows are kept to tell which version came first.
TRANSACTIONS, ACCEPTED, QUARANTINE = "transactions", "feed_accepted", "quarantine"
_VERSION_ORDER = ["loaded_at", "txn_timestamp", "txn_amount", "user_id", "transaction_type"]


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TXN_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _as_transactions(feed_rows: DataFrame) -> DataFrame:
    return feed_rows.select("txn_id", "user_id", F.col("txn_amount").cast("decimal(12,2)").alias("txn_amount"),
                            "transaction_type", "txn_timestamp")


def _without(store, name: str, schema, ids: DataFrame, tag: str) -> list[str]:
    """The folders of a table without the rows of ``ids``; only folders that hold some are rewritten."""
    folders = store.manifest()[name]
    rows = store.read(name, schema).withColumn("__file", F.col("_metadata.file_path"))
    files = [r[0] for r in rows.join(ids, "txn_id", "left_semi").select("__file").distinct().collect()]
    held = [f for f in folders if any(f"/{f}/" in file for file in files)]
    kept = store.spark.read.schema(schema).parquet(*[f"{store.root}/{f}" for f in held]).join(ids, "txn_id", "left_anti")
    return [f for f in folders if f not in held] + [store.stage(name, kept.select(schema.fieldNames()), tag=tag)]


def feed_ingest_batch(store, users: DataFrame, stored: DataFrame):
    """A ``foreachBatch`` function: validate, skip stored keys, keep the first version per txn_id.

    Each batch appends its first versions to the store's transactions, and rejected
    rows to the quarantine with their constraint names, in one commit. A version
    that was loaded earlier than an accepted one but arrives in a later batch takes its
    place; then only the folders that hold such rows are rewritten. ``stored`` are the
    transactions from before the stream. Every commit is tagged with the batch
    id, so a batch replayed after a restart is recognised and skipped.
    """
    order = [F.col(c).asc_nulls_first() for c in _VERSION_ORDER]

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id:012d}"
        if store.has_tag(QUARANTINE, tag):
            return
        checked = txn_feed_checked(batch, users.select("user_id"))
        valid = checked.where(F.size("violations") == 0).drop("violations")
        fresh = first_per_key(valid.join(keys_present(stored, batch, "txn_id"), "txn_id", "left_anti"), ["txn_id"], order)
        rejected = quarantine_rows(checked.where(F.size("violations") > 0), "txn_feed", "txn_id", "loaded_at")
        quarantine = store.stage(QUARANTINE, rejected, tag=tag)
        replace, known = {}, store.has(ACCEPTED)
        if known:
            current = store.read(ACCEPTED, schemas.TXN_FEED)
            rivals = current.join(keys_present(current, fresh, "txn_id"), "txn_id", "left_semi")
            old, new = (df.select(*schemas.TXN_FEED.fieldNames(), F.lit(n).alias("new")) for n, df in enumerate((rivals, fresh)))
            fresh = first_per_key(old.unionByName(new), ["txn_id"], [*order, F.col("new")]).where("new = 1").drop("new")
        folder = store.stage(ACCEPTED, fresh.select(schemas.TXN_FEED.fieldNames()), tag=tag)
        accepted = store.spark.read.schema(schemas.TXN_FEED).parquet(f"{store.root}/{folder}")
        added = {ACCEPTED: folder, TRANSACTIONS: store.stage(TRANSACTIONS, _as_transactions(accepted), tag=tag), QUARANTINE: quarantine}
        if known:
            revised = keys_present(current, accepted, "txn_id")
            if not revised.isEmpty():
                replace = {name: _without(store, name, schema, revised, tag) for name, schema in
                           ((ACCEPTED, schemas.TXN_FEED), (TRANSACTIONS, schemas.TRANSACTIONS))}
        store.commit(replace=replace, append=added)

    return process


def start_feed_ingest(spark: SparkSession, source: str, users: DataFrame, stored: DataFrame, store,
                      checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    writer = (feed_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(feed_ingest_batch(store, users, stored))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def accepted_transactions(store) -> DataFrame:
    """The store's transactions; none if no batch has run."""
    if not store.has(TRANSACTIONS):
        return store.spark.createDataFrame([], schemas.TRANSACTIONS)
    return store.read(TRANSACTIONS, schemas.TRANSACTIONS)
