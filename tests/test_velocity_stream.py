"""Velocity cases from a stream in many batches, out of order, with a stop in between."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import duck_views
from helpers import rows_of
from ledgerlens import schemas
from ledgerlens.plans import reference_sql
from ledgerlens.sources.store import TableStore
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming import velocity


def test_shuffled_batches_and_a_restart(spark, small_dir, scratch):
    txns = read_table(spark, small_dir, "transactions", schemas.TRANSACTIONS)
    users = read_table(spark, small_dir, "users", schemas.USERS)
    store = TableStore(spark, f"{scratch}/store")
    shuffled = txns.withColumn("part", F.pmod(F.xxhash64("txn_id"), F.lit(3)))
    for part in range(3):  # each start resumes from the checkpoint and finds one more file
        shuffled.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        velocity.start_velocity_cases(spark, f"{scratch}/in", users, store, f"{scratch}/checkpoint").awaitTermination()
    want = duck_views(small_dir).execute(reference_sql("velocity_burst_cases")).fetchall()
    assert want and rows_of(velocity.current_cases(store).collect()) == rows_of(want)


def test_a_late_row_merges_cases_and_a_replay_changes_nothing(spark, scratch):
    def rows(name, *hours):  # transactions made up for the test, at hours after the start
        return spark.createDataFrame([(f"{name}{i}", "u", Decimal(1), "deposit", datetime(2026, 1, 1) + timedelta(hours=h))
                                      for i, h in enumerate(hours)], schemas.TRANSACTIONS)

    store = TableStore(spark, f"{scratch}/store")
    process = velocity.velocity_batch(store, spark.createDataFrame([("u",)], "user_id string"))
    process(rows("a", 0, 1, 2, 3, 4, 40, 41, 42, 43, 44), 0)  # flagged at hours 4 and 44
    assert [r["flagged_count"] for r in velocity.current_cases(store).orderBy("first_flagged_at").collect()] == [1, 1]
    late = rows("b", 22, 23, 23, 23.5)  # flagged from hour 22 on
    process(late, 1)
    merged = velocity.current_cases(store).collect()
    assert len(merged) == 1 and merged[0]["first_flagged_at"] == datetime(2026, 1, 1, 4)
    process(late, 1)
    assert velocity.current_cases(store).collect() == merged
    process(rows("c"), 2)
    process(rows("d", 500), 3)  # flags nothing
    assert velocity.current_cases(store).collect() == merged
    assert store.read(velocity.CASES).where("batch_id > 1").isEmpty()
