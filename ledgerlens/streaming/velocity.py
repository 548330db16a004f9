"""Velocity monitoring on a stream: one case per user and burst of transactions.

A transaction is flagged when it is at least the user's fifth within 24 hours.
Flagged transactions that follow each other within 24 hours are one case. All
flagged rows of one user and day belong to the same case, so their totals are
kept per day, and cases are put together from these totals: a burst that goes on for
months costs one row a day, and no batch reads it again transaction by transaction.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.dedup import first_per_key
from ledgerlens.operators.rolling import TrailingFeature, add_trailing_features
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import written
from ledgerlens.streaming.alerts import transaction_stream

SEEN, DAYS, CASES = "velocity_transactions", "velocity_days", "velocity_cases"
WINDOW, MIN_COUNT = timedelta(hours=24), 5  # a window reaches back into the day before, never further

TOTALS = ["first_flagged_at", "last_flagged_at", "flagged_count", "max_txn_count_24h", "flagged_amount"]
CASE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("first_flagged_at", T.TimestampNTZType()),
    T.StructField("last_flagged_at", T.TimestampNTZType()), T.StructField("flagged_count", T.LongType()),
    T.StructField("max_txn_count_24h", T.LongType()), T.StructField("flagged_amount", T.DecimalType(24, 2))])
_SEEN_COLUMNS = ["txn_id", "user_id", "txn_amount", "txn_timestamp"]


def _flagged_days(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """Totals of the flagged rows for each user and day in ``touched``."""
    day = F.to_date("txn_timestamp")
    needed = touched.select("user_id", F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct()
    near = rows.withColumn("day", day).join(needed, ["user_id", "day"], "left_semi")
    flagged = add_trailing_features(near, [TrailingFeature("n", WINDOW)]).where(F.col("n") >= MIN_COUNT)
    return flagged.join(touched, ["user_id", "day"], "left_semi").groupBy("user_id", "day").agg(
        F.min("txn_timestamp").alias("first_flagged_at"), F.max("txn_timestamp").alias("last_flagged_at"),
        F.count("*").alias("flagged_count"), F.max("n").alias("max_txn_count_24h"),
        F.sum("txn_amount").cast("decimal(24,2)").alias("flagged_amount"))


def join_days(days: DataFrame) -> DataFrame:
    """Cases from the totals per user and day; ``batch_id`` is the last batch that changed one of its days."""
    by_day = Window.partitionBy("user_id").orderBy("day")
    apart = F.col("first_flagged_at") > F.lag("last_flagged_at").over(by_day) + F.lit(WINDOW)
    numbered = days.withColumn("starts", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("case", F.sum("starts").over(by_day))
    return numbered.groupBy("user_id", "case").agg(
        F.min("first_flagged_at").alias("first_flagged_at"), F.max("last_flagged_at").alias("last_flagged_at"),
        F.sum("flagged_count").alias("flagged_count"), F.max("max_txn_count_24h").alias("max_txn_count_24h"),
        F.sum("flagged_amount").cast("decimal(24,2)").alias("flagged_amount"), F.max("batch_id").alias("batch_id")).drop("case")


def _latest(table: DataFrame, second_key: str) -> DataFrame:
    return first_per_key(table, ["user_id", second_key], [F.desc("batch_id")])


def velocity_batch(store: TableStore, users: DataFrame):
    """A ``foreachBatch`` function that keeps the cases up to date.

    A new row can flag rows up to 24 hours after it, so the totals of its day and the next
    one are computed again, from the stored rows of that user and these days. Then
    the cases that hold a changed day are appended. A case whose first row moved to an earlier time,
    or that became part of another one, is appended as withdrawn. All tables
    change in one commit tagged with the batch id; a batch that is replayed after a restart is skipped.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id:012d}"
        if store.has_tag(SEEN, tag):
            return
        spark = batch.sparkSession
        known = batch.join(users.select("user_id"), "user_id", "left_semi").select(_SEEN_COLUMNS)
        added = {SEEN: store.stage(SEEN, known, tag=tag)}
        new = spark.read.schema(known.schema).parquet(f"{store.root}/{added[SEEN]}")
        day = F.to_date("txn_timestamp")
        touched = written(new.select("user_id", F.explode(F.array(day, F.date_add(day, 1))).alias("day")).distinct(), "touched-days")
        first, last = touched.agg(F.min("day"), F.max("day")).first()
        if first is None:
            store.commit(append=added)
            return
        rows = new.union(_between(store.read(SEEN, known.schema), first - timedelta(days=1), last)) if store.has(SEEN) else new
        changed = _flagged_days(rows, touched).withColumn("batch_id", F.lit(batch_id).cast("long"))
        added[DAYS] = store.stage(DAYS, changed, tag=tag)
        changed = spark.read.schema(changed.schema).parquet(f"{store.root}/{added[DAYS]}")
        affected = changed.select("user_id").distinct()
        days = changed
        if store.has(DAYS):
            days = _latest(store.read(DAYS, changed.schema).join(affected, "user_id", "left_semi").unionByName(changed), "day")
        cases = written(join_days(days), "velocity-cases")
        out = cases.where(F.col("batch_id") == batch_id).withColumn("withdrawn", F.lit(False))
        if store.has(CASES):
            held = _latest(store.read(CASES, out.schema).join(affected, "user_id", "left_semi"), "first_flagged_at").where("not withdrawn")
            gone = held.join(cases, ["user_id", "first_flagged_at"], "left_anti")
            out = out.unionByName(gone.withColumns({"batch_id": F.lit(batch_id).cast("long"), "withdrawn": F.lit(True)}))
        added[CASES] = store.stage(CASES, out, tag=tag)
        store.commit(append=added)

    return process


def _between(rows: DataFrame, first: date, last: date) -> DataFrame:
    """Rows from the first to the last day, by a time range that lets the scan skip files."""
    time = F.col("txn_timestamp")
    return rows.where((time >= F.lit(first).cast("timestamp_ntz")) & (time < F.lit(last + timedelta(days=1)).cast("timestamp_ntz")))


def current_cases(store: TableStore) -> DataFrame:
    """The cases as the last batch left them."""
    if not store.has(CASES):
        return store.spark.createDataFrame([], CASE_SCHEMA)
    return _latest(store.read(CASES), "first_flagged_at").where("not withdrawn").select("user_id", *TOTALS)


def start_velocity_cases(spark: SparkSession, source: str, users: DataFrame, store: TableStore, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``store``'s cases equal to those of all transactions that arrived, in whatever order."""
    writer = (transaction_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(velocity_batch(store, users)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
