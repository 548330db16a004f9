"""Exact quantiles by linear interpolation, without gathering the values in one task.

Spark's ``percentile`` aggregate keeps a map of every distinct value and
merges all of them in a single final task. Here the distinct values and their
counts are range-partitioned by value instead; each range computes running
counts on its own, and the ranges are shifted by the totals of the ranges
before them (one row per range, broadcast). The value at any rank is then the
smallest value whose running count passes it. The largest unit of work is one
value range, and only one row per range is ever combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def exact_quantiles(df: DataFrame, col: str | Column, probs: list[float], partitions: int | None = None,
                    prefix: str = "q") -> DataFrame:
    """One row with ``{prefix}0..`` holding the ``probs`` quantiles of the non-null values.

    The p quantile sits at position ``p * (n - 1)`` (from 0) of the sorted
    values and interpolates linearly between its neighbours, so on 1, 2, 3, 4
    the 0.75 quantile is 3.25. All are NULL when there are no values.
    """
    value = (F.col(col) if isinstance(col, str) else col).cast("double")
    freq = df.select(value.alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(
        F.count(F.lit(1)).alias("c"))
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are cut from a sample, so both uses below must read the same cut.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = freq.repartitionByRange(parts, "v").withColumn("pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("pid").agg(F.sum("c").alias("t"))
    by_pid = Window.orderBy("pid")
    offsets = totals.select(
        "pid",
        F.coalesce(F.sum("t").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off"),
        F.sum("t").over(by_pid.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    )
    running = ranged.withColumn("cum", F.sum("c").over(
        Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ranked = running.join(F.broadcast(offsets), "pid").select(
        "v", (F.col("off") + F.col("cum")).alias("cum"), "n")

    picks, outs = [], []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        picks += [F.min(F.when(F.col("cum") >= lo_rank + 1, F.col("v"))).alias(f"__lo{i}"),
                  F.min(F.when(F.col("cum") >= hi_rank + 1, F.col("v"))).alias(f"__hi{i}"),
                  F.max(pos - lo_rank).alias(f"__f{i}")]
        lo, hi, frac = F.col(f"__lo{i}"), F.col(f"__hi{i}"), F.col(f"__f{i}")
        outs.append(F.when(hi == lo, lo).otherwise(lo + (hi - lo) * frac).alias(f"{prefix}{i}"))
    agg = ranked.agg(*picks)
    return agg.select(*outs)
