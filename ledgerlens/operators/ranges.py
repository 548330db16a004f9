"""Running totals over one global order, without one task that reads everything."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def add_total_before(df: DataFrame, amount: str, output: str, *, group: str, order: str) -> DataFrame:
    """Add ``output``: the sum of ``amount`` over the group's rows that come earlier in ``order``.

    ``order`` must be unique within a group, and both without nulls. Rows are cut into ranges
    of group and order. Each range sums on its own and starts from the totals of
    those before it, of which there is one row per range and group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are cut from a sample, so both uses below must read the same cut.
    ranged = df.repartitionByRange(partitions, group, order).withColumn("__range", F.spark_partition_id()).checkpoint()

    def before(col: str, window: Window):
        return F.coalesce(F.sum(col).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = ranged.groupBy(group, "__range").agg(F.sum(amount).alias("__total"))
    starts = totals.select(group, "__range", before("__total", Window.partitionBy(group).orderBy("__range")).alias("__start"))
    within = before(amount, Window.partitionBy(group, "__range").orderBy(order))
    return ranged.withColumn("__within", within).join(starts, [group, "__range"]).select(
        *df.columns, (F.col("__start") + F.col("__within")).alias(output))
