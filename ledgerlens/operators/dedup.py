"""Keep one row per key by an explicit order.

Spark rows have no inherent order, so "the first version" of a key needs an
order column list; ``dropDuplicates`` would keep an arbitrary row. A
``row_number`` window partitioned by the key plans as one shuffle by key and a
sort per partition; Spark 3.5+ turns ``row_number() == 1`` into a
``WindowGroupLimit`` that discards losers before the window is evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (a list of sort expressions)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
