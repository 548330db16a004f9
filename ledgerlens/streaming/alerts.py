"""Streaming monitoring: single-transaction rules and rolling 30-day volume."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schemas
from ledgerlens.operators.dedup import first_per_key
from ledgerlens.plans import incremental
from ledgerlens.plans.loading import keys_present
from ledgerlens.plans.monitoring import JOINED_COLUMNS, TXN_COLUMNS, USER_PROFILE
from ledgerlens.sources.store import TableStore

SEEN, ALERTS = "transactions_seen", "high_value_monitored"


def transaction_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transactions arriving as Parquet files under ``path``, read with the declared schema."""
    reader = spark.readStream.schema(schemas.TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def single_txn_alerts(stream: DataFrame, users: DataFrame) -> DataFrame:
    """Per arriving transaction, one row per history-free rule it meets.

    A stream-static inner join attaches the user profile; each row then
    carries an array of (rule, flagged) entries turned into rows and filtered.
    """
    joined = stream.select(*TXN_COLUMNS).join(users.select(*USER_PROFILE), "user_id")
    amount, income = F.col("txn_amount"), F.col("user_income")

    def entry(name, cond):
        return F.struct(F.lit(name).alias("rule_name"), F.coalesce(cond, F.lit(False)).alias("hit"))

    rules = F.array(
        entry("large_single_txn", amount >= F.lit(Decimal("5000"))),
        entry("income_ratio", income.isNotNull() & (income >= 0) & (amount > F.lit(Decimal("0.25")) * income)),
        entry("unemployed_spend", (F.col("occupation") == "unemployed") & (amount >= F.lit(Decimal("1000")))),
        entry("senior_transfer", (F.col("user_age") >= 65) & (F.col("transaction_type") == "transfer")
              & (amount >= F.lit(Decimal("2000")))),
    )
    return joined.select("txn_id", "user_id", "txn_amount", "txn_timestamp", F.inline(rules)).where(
        F.col("hit")).select("txn_id", "user_id", "txn_amount", "txn_timestamp", "rule_name")


def start_single_txn_alerts(spark: SparkSession, source: str, users: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Write single-transaction alerts to a Parquet sink; the checkpoint makes them exactly-once."""
    writer = (single_txn_alerts(transaction_stream(spark, source), users).writeStream
              .format("parquet").option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def rolling_volume_batch(store: TableStore, users: DataFrame, days: int = 30, threshold=10000):
    """A ``foreachBatch`` function keeping rolling-volume alerts up to date.

    Rows already seen are skipped, so replaying a batch after a restart
    changes nothing. New rows are staged first and alerts are recomputed only
    for users with new rows, from the staged copy; a late row updates the
    alerts of that user's later rows. Seen rows and alerts commit together.
    New and changed alerts are appended with their batch; ``current_alerts`` reads
    the latest of each. Merging the appended folders is left to ``TableStore.compact``,
    run from time to time while the stream rests.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*TXN_COLUMNS).dropDuplicates(["txn_id"])
        if store.has(SEEN):
            seen = store.read(SEEN, schemas.TRANSACTIONS)
            rows = rows.join(keys_present(seen, rows, "txn_id"), "txn_id", "left_anti")
        else:
            seen = spark.createDataFrame([], schemas.TRANSACTIONS)
        folder = store.stage(SEEN, rows.select(*TXN_COLUMNS))
        staged = spark.read.schema(schemas.TRANSACTIONS).parquet(f"{store.root}/{folder}")
        if staged.isEmpty():
            store.discard(folder)
            return
        changes = incremental.changed_alerts(seen, staged, users, days, threshold).drop("is_new")
        changes = changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
        store.commit(append={SEEN: folder, ALERTS: store.stage(ALERTS, changes)})

    return process


def current_alerts(store: TableStore) -> DataFrame:
    """The alerts as the last batch left them, one row per transaction."""
    return first_per_key(store.read(ALERTS), ["txn_id"], [F.desc("batch_id")]).select(*alert_columns())


def start_rolling_volume(spark: SparkSession, source: str, users: DataFrame, store: TableStore, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``store``'s alert table equal to the rolling-volume rule over all rows seen."""
    writer = (transaction_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(rolling_volume_batch(store, users))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def alert_columns() -> list[str]:
    return [*JOINED_COLUMNS, "rolling_30d_sum"]
