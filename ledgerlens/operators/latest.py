"""The latest value known at each row, per key, safe under skew.

What an as-of join looks up: rows that carry a value and rows that ask for one
are put into one table, and every row gets the last value at or before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_latest(df: DataFrame, value: Column, output: str, *, key: str, order: list[Column], part: Column,
               ahead: bool = False) -> DataFrame:
    """Add ``output``: the last non-null ``value`` of the key at or before each row in ``order``.

    With ``ahead`` the order runs backwards, so that each row gets the next value at or
    after it; pass descending columns then. ``part`` cuts the order of a key into
    parts, such as hours of its time. Each part opens with the last value of those
    before it, so a key with very many rows is spread over tasks. Rows with a null key
    or part get null.
    """
    rows = df.withColumns({"__value": F.when(F.col(key).isNotNull() & part.isNotNull(), value), "__part": part})
    in_part = Window.partitionBy(key, "__part").orderBy(*order)
    running = F.last("__value", ignorenulls=True).over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.last("__value", ignorenulls=True).over(in_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = rows.withColumns({"__running": running})
    # One row per key and part that holds a value; these are few next to the rows.
    ends = (rows.where(F.col("__value").isNotNull()).withColumns({"__last": last})
            .groupBy(key, "__part").agg(F.first("__last").alias("__last")))
    parts = rows.select(key, "__part").distinct().join(ends, [key, "__part"], "left")
    turn = F.desc("__part") if ahead else F.asc("__part")
    before = Window.partitionBy(key).orderBy(turn).rowsBetween(Window.unboundedPreceding, -1)
    opening = parts.select(key, "__part", F.last("__last", ignorenulls=True).over(before).alias("__opening"))
    return (found.join(opening, [key, "__part"], "left")
            .select(*df.columns, F.coalesce("__running", "__opening").alias(output)))
