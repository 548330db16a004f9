"""Small helpers for multi-step jobs: cutting lineage and collision-free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import fresh_subdir


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the cluster's shared checkpoint folder and read it back.

    Later steps then start from replicated files instead of recomputing, also
    when executors are lost, and Spark knows the table's real size.
    """
    path = fresh_subdir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Only the named columns of ``df``, each under the working name it is given."""
    return df.select([F.col(f"`{name}`").alias(alias) for alias, name in columns.items()])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any letter case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
